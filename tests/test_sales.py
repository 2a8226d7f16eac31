"""Sales jobs: sentinels, CSV landing and reads, bronze and typed silver."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from strata.plans import sales
from strata.sources import files
from tests.helpers import bag

RAW = "file_name string, line_no bigint, id string, user_id string, product_id string, product_qt string, value string, country string"

# Made-up dirty sales rows, as landed CSV fields.
SALES = [
    ("compras/f1.csv", 2, "1", "10", "1", "3", "150.0", "BR"),
    ("compras/f1.csv", 3, "1", "11", "2", "dois", " 150 ", "br"),
    ("compras/f1.csv", 4, "2", "12", "3", "1", "", "None"),
    ("compras/f2.csv", 2, "3", " 13 ", "4", "2", "n/a", " None"),
    ("compras/f2.csv", 3, "4", "x", "5", "1", None, None),
    ("compras/f3.csv", 2, "5", "15", "1", "4", "1e2", "Açaí, \"quoted\""),
]


@pytest.fixture()
def sold(spark, tables):
    return tables(sale_csv=spark.createDataFrame(SALES, RAW))


def test_load_date(spark, sold):
    rows = sales.sale_load_date(spark, sold, "2024-03-05").select("load_date").distinct().collect()
    assert [r[0] for r in rows] == ["2024-03-05"]
    today = sales.sale_load_date(spark, sold).select("load_date").distinct().collect()
    assert today[0][0] == dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def test_dedup_keeps_whole_rows(spark, sold):
    got = sales.sale_dedup_by_id(spark, sold).collect()
    assert sorted(r["id"] for r in got) == ["1", "2", "3", "4", "5"]
    assert all(tuple(r) in SALES for r in got)


def test_raw_and_typed_reads(spark, sold):
    raw = sales.sale_csv_raw_read(spark, sold).collect()
    want = [tuple(None if v == "" else v for v in r[2:]) for r in SALES]
    assert bag(raw) == bag(want)
    typed = {r["id"]: r for r in sales.sale_csv_typed_read(spark, sold).collect() if r["id"] != 1}
    assert typed[3]["user_id"] == 13 and typed[3]["value"] is None
    assert typed[5]["value"] == Decimal("100.00") and typed[5]["country"] == 'Açaí, "quoted"'
    assert typed[4]["user_id"] is None


def test_typed_read_rejects_other_headers(spark, tmp_path):
    spark.createDataFrame([("1", "2")], "a string, b string").write.option("header", True).csv(str(tmp_path / "bad"))
    with pytest.raises(Exception):
        files.read_csv_checked(spark, str(tmp_path / "bad"), ["a", "c"]).collect()


def test_landing_batches_keep_earlier_files(spark, sold):
    out = sales.sale_csv_landing(spark, sold, batches=2).collect()
    assert len(out) == len(SALES)


def test_silver_pipeline_types_and_lineage(spark, sold):
    silver = sales.csv_sales_to_silver(spark, sold)
    rows = silver.collect()
    assert len(rows) == len(SALES)
    assert len({(r["batch_id"], r["ingestion_ts"]) for r in rows}) == 1
    assert all(r["input_file_path"].endswith(("compras/f1.csv", "compras/f2.csv", "compras/f3.csv")) for r in rows)
    by = {(r["input_file_path"][-6:], r["id"], r["user_id"]): r for r in rows}
    assert by[("f1.csv", 1, 11)]["product_qt"] is None and by[("f1.csv", 1, 11)]["value"] == Decimal("150.00")
    assert by[("f1.csv", 2, 12)]["country"] is None
    again = sales.silver_rows(silver)
    assert bag(again.collect()) == bag(rows)


def test_silver_is_documented_and_writes_are_logged(spark, sold):
    from strata.session import read_table, run_id, work_dir
    from strata.sources import catalog

    root = work_dir(spark, "test-sales")
    sales.land_sales(read_table(spark, sold, "sale_csv"), f"{root}/landing")
    ns = f"t_sales_{run_id()[:8]}"
    catalog.ensure_namespace(spark, ns, f"{root}/wh")
    now = dt.datetime(2024, 5, 1)
    sales.load_sales_bronze(spark, f"{root}/landing/*/*.csv", f"{ns}.bronze", "csv", "b1", now)
    sales.publish_sales_silver(spark, f"{ns}.bronze", f"{ns}.silver", "b1", now)
    desc = {r["col_name"]: r["comment"] for r in catalog.describe(spark, f"{ns}.silver").collect()}
    assert desc["value"] == sales.SILVER_COMMENTS["value"]
    hist = [(r["table_name"], r["operation"]) for r in catalog.write_history(spark, f"{ns}.silver").collect()]
    assert hist == [(f"{ns}.silver", "CREATE")]
    assert [r["rows_written"] for r in catalog.write_history(spark, f"{ns}.bronze").collect()] == [len(SALES)]


def test_every_run_is_in_the_write_history(spark, sold):
    got = sales.sales_silver_write_history(spark, sold, runs=4).collect()  # three files, so the last run has none
    sizes = [sum(s[0] == f"compras/f{i}.csv" for s in SALES) for i in (1, 2, 3)]
    want = [("bronze", i, "APPEND" if i else "CREATE", i + 1, n) for i, n in enumerate(sizes)]
    want += [("silver", i, "OVERWRITE" if i else "CREATE", i + 1, sum(sizes[: i + 1])) for i in range(3)]
    assert bag(r[:5] for r in got) == bag(want) and all(r.written_at and r.written_by for r in got)


def test_columns_are_read_by_name(spark, tmp_path):
    for name, text in {"a.csv": "id,country\n1,BR\n", "b 2.csv": 'country,id\n"M,X",2\n', "c.csv": ""}.items():
        (tmp_path / name).write_text(text)
    rows = files.read_csv_checked(spark, str(tmp_path), ["id", "country"], file_col="file").collect()
    assert bag(r[:2] for r in rows) == bag([("1", "BR"), ("2", "M,X")])
    assert {r.file[-5:] for r in rows} == {"a.csv", "2.csv"}
    (tmp_path / "d.csv").write_text("id,city\n3,Lima\n")
    with pytest.raises(files.HeaderMismatchError):
        files.read_csv_checked(spark, str(tmp_path), ["id", "country"])


def test_country_product_totals(spark, sold):
    got = {(r["country"], r["product_id"]): tuple(r)[2:] for r in sales.sale_country_product_totals(spark, sold).collect()}
    assert got[("BR", 1)] == (1, 3, Decimal("150.00"))
    assert got[("br", 2)] == (1, 0, Decimal("150.00"))
    assert got[(None, 3)] == (1, 1, None)


def test_each_landing_batch_adds_files(spark, sold):
    from strata.session import read_table, work_dir

    sales_df = read_table(spark, sold, "sale_csv")
    root = work_dir(spark, "test-landing")
    seen = 0
    for name in ["compras/f1.csv", "compras/f2.csv", "compras/f3.csv"]:
        batch = sales_df.where(sales_df.file_name == name)
        assert sales.land_sales(batch, root) == 1
        seen += batch.count()
        assert files.read_csv_raw(spark, f"{root}/*/*.csv").count() == seen


def test_files_at_any_depth_and_unnamed_rows_are_kept(spark, tables):
    names = ["top.csv", "day=1/a.csv", "x/y/z/deep.csv", None]
    rows = [(n, i + 2, str(i), "1", "2", "3", "4.5", "BR") for i, n in enumerate(names)]
    schema = "file_name string, line_no bigint, id string, user_id string, product_id string, product_qt string, value string, country string"
    folder = tables(sale_csv=spark.createDataFrame(rows, schema))
    for job in (sales.sale_csv_raw_read, sales.sale_csv_typed_read, sales.sale_csv_landing, sales.csv_sales_to_silver):
        assert job(spark, folder).count() == 4
