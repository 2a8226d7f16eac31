"""Purchase documents: parsing, flattening, schemaless paths, schema inference, bronze/silver."""

from __future__ import annotations

import datetime as dt
import json
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest
from strata.plans import purchase_files as pf
from tests.helpers import bag

FILES = "file_path string, payload string, landed_at timestamp, data_source string"
T = dt.datetime

# Made-up landed files: a normal one, a pretty-printed one with new fields, a truncated one,
# one with odd field types and missing baskets, and a path landed twice.
DOC_A = [
    {"compra_id": "a1", "id_pessoa": 10000000007, "nome": "Badi", "endereço": "Rua Ç, 1",
     "compras": [{"id_product": 7, "nome_do_produto": "meia", "preço": 1.005, "peso": 0.375},
                 {"id_product": 7, "nome_do_produto": "meia", "preço": 1.005, "peso": 0.375}]},
    {"compra_id": "a2", "id_pessoa": 8, "nome": "Zé", "endereço": "Rua B", "compras": []},
]
DOC_B = [
    {"compra_id": "b1", "id_pessoa": "9", "nome": "Lia", "endereço": "Av. São João", "cupom": "PROMO",
     "compras": [{"id_product": 8, "nome_do_produto": "cinto", "preço": "12.345", "peso": 2, "desconto": 0.5},
                 {"id_product": "x9", "nome_do_produto": "bola", "preço": "abc", "peso": None}]},
    {"compra_id": "b2", "id_pessoa": None, "nome": "Sem", "endereço": None, "compras": None},
    {"compra_id": "b3", "id_pessoa": 11, "nome": "Nada", "endereço": "Rua C"},
]
ROWS = [
    ("/landing/compras/2024-01-01/a.json", json.dumps(DOC_A, ensure_ascii=False), T(2024, 1, 1), "app"),
    ("/landing/compras/2024-01-02/b.json", json.dumps(DOC_B, ensure_ascii=False, indent=2), T(2024, 1, 2), "loja"),
    ("/landing/compras/2024-01-03/c.json", '[{"compra_id": "c1", "compras": [', T(2024, 1, 3), "app"),
    ("/landing/compras/2024-01-01/a.json", json.dumps(DOC_A, ensure_ascii=False), T(2024, 1, 5), "app"),
]


def _dec(v, places):
    if v is None:
        return None
    try:
        d = Decimal(str(v))
    except Exception:
        return None
    return d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def expected_items(rows, with_position=True, p_scale=2, w_scale=2):
    out = []
    for path, text, _, _ in rows:
        try:
            docs = json.loads(text)
        except ValueError:
            continue
        for d in docs:
            for i, it in enumerate(d.get("compras") or []):
                def s(x):
                    return None if x is None else str(x)
                row = [path, s(d.get("compra_id")), s(d.get("id_pessoa")), s(d.get("nome")), s(d.get("endereço"))]
                if with_position:
                    row.append(i)
                row += [s(it.get("id_product")), s(it.get("nome_do_produto")), _dec(it.get("preço"), p_scale), _dec(it.get("peso"), w_scale)]
                out.append(tuple(row))
    return out


@pytest.fixture()
def landed(spark, tables):
    return tables(purchase_files=spark.createDataFrame(ROWS, FILES))


def test_explode_items_counts_every_landing(spark, landed):
    got = pf.explode_purchase_items(spark, landed).collect()
    assert bag(got) == bag(expected_items(ROWS, with_position=False))


def test_keep_empty_and_variant_route(spark, landed):
    distinct = ROWS[:3]
    kept = pf.purchase_items_keep_empty(spark, landed).collect()
    assert len([r for r in kept if r["item_position"] is None]) == 3
    assert len({(r["file_path"], r["compra_id"]) for r in kept}) == 5
    var = pf.flatten_purchases_by_variant(spark, landed).collect()
    assert bag(var) == bag(expected_items(distinct, p_scale=2, w_scale=3))


def test_parse_keeps_purchases_and_nulls_malformed(spark, landed):
    rows = {r["file_path"]: r["purchases"] for r in pf.parse_purchase_json(spark, landed).collect()}
    assert rows["/landing/compras/2024-01-03/c.json"] is None
    b = rows["/landing/compras/2024-01-02/b.json"]
    assert [p["compra_id"] for p in b] == ["b1", "b2", "b3"]
    assert b[0]["compras"][0]["preço"] == Decimal("12.35") and b[0]["compras"][1]["preço"] is None
    assert b[1]["compras"] is None and b[2]["compras"] is None


def test_item_array_text_to_rows(spark):
    texts = spark.createDataFrame([('[{"id_produto": 1, "id_product": 5, "preço": 10.0, "peso": "1.5"}, {"id_product": 6}]',), (None,), ("[]",)], "t string")
    got = pf.item_rows_from_text(texts, "t").collect()
    assert bag(got) == bag([("5", None, Decimal("10.00"), Decimal("1.50")), ("6", None, None, None)])


def test_text_read_is_exact(spark, landed):
    got = {r["file_path"]: r["value"] for r in pf.purchase_text_read(spark, landed).collect()}
    assert got == {p: t for p, t, _, _ in ROWS}


def test_schema_inference(spark, landed):
    got = {r["path"]: r["data_type"] for r in pf.purchase_json_schema_infer(spark, landed).collect()}
    assert got == {
        "compra_id": "string", "id_pessoa": "string", "nome": "string", "endereço": "string", "cupom": "string",
        "compras.id_product": "string", "compras.nome_do_produto": "string", "compras.preço": "string",
        "compras.peso": "double", "compras.desconto": "double",
    }


def test_silver_pipeline_rerun_adds_nothing(spark, landed):
    silver = pf.json_purchases_to_silver(spark, landed)
    rows = silver.collect()
    want = {(r[1], r[5]) for r in expected_items(ROWS[:3])}
    assert {(r["compra_id"], r["item_position"]) for r in rows} == want
    assert len(rows) == len(want)


def test_silver_merge_is_repeatable(spark, landed):
    import datetime as _dt

    from strata.session import run_id, work_dir
    from strata.sources import catalog

    root = work_dir(spark, "test-silver")
    pf.land_purchase_files(spark.read.parquet(f"{landed}/purchase_files.parquet"), f"{root}/landing")
    ns = f"t_silver_{run_id()[:8]}"
    catalog.ensure_namespace(spark, ns, f"{root}/wh")
    now = _dt.datetime(2024, 1, 9)
    for run in ("run1", "run2"):
        pf.load_bronze(spark, f"{root}/landing", f"{ns}.bronze", "app", run, now)
        pf.merge_silver(spark, f"{ns}.bronze", f"{ns}.silver", run)
    assert spark.table(f"{ns}.bronze").count() == 3
    want = len(expected_items(ROWS[:3]))
    assert spark.table(f"{ns}.silver").count() == want
    # reloading the whole bronze table merges on the keys and still adds nothing
    pf.merge_silver(spark, f"{ns}.bronze", f"{ns}.silver")
    assert spark.table(f"{ns}.silver").count() == want
    # a purchase landed again under a new path replaces its items in place
    again = [("/landing/compras/2024-02-01/z.json", json.dumps(DOC_A[:1], ensure_ascii=False), T(2024, 2, 1), "app")]
    pf.land_purchase_files(spark.createDataFrame(again, FILES), f"{root}/landing")
    pf.load_bronze(spark, f"{root}/landing", f"{ns}.bronze", "app", "run3", now)
    pf.merge_silver(spark, f"{ns}.bronze", f"{ns}.silver", "run3")
    rows = spark.table(f"{ns}.silver").collect()
    assert len(rows) == want
    assert {r["input_file_path"] for r in rows if r["compra_id"] == "a1"} == {"/landing/compras/2024-02-01/z.json"}


def test_gold_profile_and_schema_check(spark, landed):
    gold = {r["id_pessoa"]: tuple(r)[1:] for r in pf.gold_purchase_profile(spark, landed).collect()}
    assert gold["10000000007"] == (1, 2, 1, Decimal("1.01"))
    assert gold["9"] == (1, 2, 2, Decimal("12.35"))
    from strata.sources import catalog

    with pytest.raises(catalog.SchemaMismatchError):
        t = f"{catalog.scratch_namespace(spark, 'goldcheck')}.g"
        catalog.overwrite(spark.range(1), t)
        catalog.overwrite(spark.range(1).selectExpr("id", "1 AS x"), t)


def test_a_price_that_is_no_number_is_null_on_both_routes(spark, tables):
    items = [{"id_product": i, "nome_do_produto": "p", "preço": v, "peso": 1} for i, v in enumerate([True, "3,5", " 2.5 ", 1e2])]  # made up
    doc = json.dumps([{"compra_id": "c", "id_pessoa": 1, "nome": "n", "endereço": "e", "compras": items}])
    d = tables(purchase_files=spark.createDataFrame([("/x/a.json", doc, T(2024, 1, 1), "app")], FILES))
    for job in (pf.flatten_purchases_by_variant, pf.json_purchases_to_silver):
        prices = {r["item_position"]: r["preco"] for r in job(spark, d).collect()}
        assert prices == {0: None, 1: None, 2: Decimal("2.50"), 3: Decimal("100.00")}


def test_ids_written_as_numbers_read_alike_on_both_routes(spark, tables):
    items = '[{"id_product": 7.0, "preço": 1}, {"id_product": 8}, {"id_product": "9.50"}]'  # made up
    doc = f'[{{"compra_id": 1.0, "id_pessoa": 12345678901234567890, "nome": null, "compras": {items}}}, {{"compra_id": "x", "compras": "none"}}]'
    d = tables(purchase_files=spark.createDataFrame([("/x/a.json", doc, T(2024, 1, 1), "app")], FILES))
    for job in (pf.flatten_purchases_by_variant, pf.json_purchases_to_silver):
        got = bag((r.compra_id, r.id_pessoa, r.nome, r.item_position, r.id_product) for r in job(spark, d).collect())
        assert got == bag([("1.0", "12345678901234567890", None, i, p) for i, p in enumerate(["7.0", "8", "9.50"])])


def test_a_stray_number_among_purchases_loses_no_item(spark, tables):
    doc = '[5, {"compra_id": 3, "compras": [{"id_product": "a"}, 6]}]'  # made up
    d = tables(purchase_files=spark.createDataFrame([("/x/a.json", doc, T(2024, 1, 1), "app")], FILES))
    got = [(r.compra_id, r.item_position, r.id_product) for r in pf.flatten_purchases_by_variant(spark, d).collect()]
    assert bag(got) == bag([("3", 0, "a"), ("3", 1, None)])
