"""Landed purchase files: strict JSON checks, re-landed paths, growing columns and what refers to nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from strata.plans import purchase_files as pf
from strata.plans import references
from strata.sources import catalog, files
from tests.helpers import bag

FILES = "file_path string, payload string, landed_at timestamp, data_source string"
T = dt.datetime


@pytest.fixture()
def landed(spark, tables):
    """Made-up landings: a path whose second text has another field, a repeated one, a broken one and odd baskets."""
    first = [{"compra_id": "k1", "id_pessoa": 1.0, "endereço": "Rua A", "compras": [{"id_product": " 5 "}, {"id_product": 6}]}]
    second = [{"compra_id": "k1", "cupom": "MAIS", "compras": []}]
    rows = [
        ("/a.json", json.dumps(first, ensure_ascii=False), T(2024, 1, 1), "app"),
        ("/a.json", json.dumps(second), T(2024, 1, 3), "app"),
        ("/b.json", json.dumps([{"compra_id": "k2", "Compra_id": "other", "input_file_path": "x", "compras": [7]}]), T(2024, 1, 2), "app"),
        ("/b.json", json.dumps([{"compra_id": "k2", "Compra_id": "other", "input_file_path": "x", "compras": [7]}]), T(2024, 1, 4), "app"),
        ("/c.json", '[{"compra_id": "k3"', T(2024, 1, 2), "app"),
    ]
    people = spark.createDataFrame([(1,), (2,)], "id_pessoa bigint")
    sales = spark.createDataFrame([(" 2\t",), ("02",), ("",), (None,)], "user_id string")
    lines = spark.createDataFrame([(2, 5), (9, None), (9, 8)], "id_pessoa bigint, id_product bigint")
    products = spark.createDataFrame([(5,)], "id_product bigint")
    groups, members = (spark.createDataFrame(g, "group_name string") for g in ([("admin",)], [("admin",), ("Admin",)]))
    commits, written = (spark.createDataFrame(v, "version bigint") for v in ([(0,)], [(0,), (1,), (1,)]))
    return tables(
        purchase_files=spark.createDataFrame(rows, FILES), people=people, sale_csv=sales, purchase_lines=lines, products=products, product_suppliers=products,
        group_countries=groups, group_members=members, order_commits=commits, order_commit_rows=written,
    )


def test_every_landing_is_accounted_for(spark, landed):
    report = pf.purchase_file_load_report(spark, landed)
    got = [(r.file_path, r.landings, r.first_landed_at.day, r.path_changed, r.malformed, r.purchases, r.empty_purchases, r["items"]) for r in report.collect()]
    assert bag(got) == bag([("/a.json", 1, 1, True, False, 1, 0, 2), ("/a.json", 1, 3, True, False, 1, 1, 0), ("/b.json", 2, 2, False, False, 1, 0, 1), ("/c.json", 1, 2, False, True, 0, 0, 0)])
    quarantine = [t for n in spark.catalog.listDatabases("strata_report_*") for t in spark.catalog.listTables(n.name) if t.name == "purchase_files_quarantine"]
    assert ("/c.json", '[{"compra_id": "k3"') in [tuple(r)[:2] for t in quarantine for r in spark.table(f"{t.namespace[0]}.{t.name}").collect()]


def test_silver_takes_the_first_text_of_a_path(spark, landed):
    got = pf.first_landings(pf.read_files(spark, landed)).where("file_path = '/a.json'").first()
    assert "Rua A" in got.payload and got.landed_at == T(2024, 1, 1)


def test_broken_references_and_their_missing_keys(spark, landed):
    missing = f"{catalog.scratch_namespace(spark, 'refs')}.missing"
    got = {(r.table_name, r.column_name): tuple(r)[3:] for r in references.broken_references(spark, landed, missing).collect()}
    assert got == {
        ("purchase_lines", "id_pessoa"): (3, 0, 2, 1), ("purchase_lines", "id_product"): (3, 1, 1, 1), ("sale_csv", "user_id"): (4, 1, 2, 2),
        ("purchase_files", "id_pessoa"): (3, 2, 1, 1), ("purchase_files", "id_product"): (3, 1, 1, 1), ("product_suppliers", "id_product"): (1, 0, 0, 0),
        ("group_members", "group_name"): (2, 0, 1, 1), ("order_commit_rows", "version"): (3, 0, 2, 1),
    }
    assert ("purchase_lines", "id_pessoa", "9", 2) in [tuple(r) for r in spark.table(missing).collect()]


def test_one_reading_of_the_files_gives_both_keys(spark, landed):
    keys = references.purchase_file_keys(pf.read_files(spark, landed))
    assert bag(keys.collect()) == bag([("id_pessoa", "people", k) for k in ("1.0", None, None)] + [("id_product", "products", k) for k in ("5", "6", None)])
