"""Purchase-line jobs on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import purchases
from strata.sources import files
from tests.helpers import bag, close_rows

LINES = (
    "compra_id string, id_pessoa bigint, id_product bigint, compra_ts timestamp, valor double, pais string, loaded_at timestamp"
)
T = dt.datetime


def line(cid, person, product, ts, valor, pais, loaded=None):
    return (cid, person, product, ts, valor, pais, loaded or ts)


@pytest.fixture()
def shop(spark, tables):
    """A made-up mountain shop: an evening sale, a late one, repeated lines, a refund and an anonymous line."""
    evening, noon = T(2022, 6, 30, 23, 59, 59, 999999), T(2022, 7, 4, 12)
    rows = [
        line("ski", 501, 70, evening, 40.0, "UY"),
        line("ski", 501, 71, evening, 2.25, "UY"),
        line("sled", 502, 70, T(2022, 7, 1), 40.0, "CL", T(2022, 9, 15)),
        *[line("rope", 502, 72, noon, 5.5, "CL")] * 3,
        line("return", 501, 70, T(2022, 7, 9, 8, 30), -40.0, " uy "),
        line("cash", None, None, T(2022, 7, 10), None, "None"),
        line("gift", 503, 99, T(2022, 8, 2), 0.5, None),
    ]
    people = spark.createDataFrame([(501, "Iara", "UY"), (502, "Caio", None)], "id_pessoa bigint, nome string, pais string")
    suppliers = spark.createDataFrame(
        [(71, None, "unknown"), (70, 900, "Alpina"), (70, 901, "Neve")], "id_product bigint, id_fornecedor bigint, fornecedor_nome string"
    )
    return tables(purchase_lines=spark.createDataFrame(rows, LINES), people=people, product_suppliers=suppliers)


def test_total_by_user_country(spark, shop):
    got = purchases.total_by_user_country(spark, shop).collect()
    assert bag(got) == bag([(501, "UY", 42.25), (501, " uy ", -40.0), (502, "CL", 56.5), (503, None, 0.5), (None, "None", None)])


def test_customer_totals_count_rows_not_purchases(spark, shop):
    got = {r["id_pessoa"]: (r["compras_qt"], r["valor_total"]) for r in purchases.customer_totals(spark, shop).collect()}
    assert got == {501: (3, 2.25), 502: (4, 56.5), 503: (1, 0.5), None: (1, None)}


def test_purchase_profile_and_value_summary(spark, shop):
    profile = {r["id_pessoa"]: tuple(r)[1:] for r in purchases.purchase_profile(spark, shop).collect()}
    assert (profile[501], profile[502], profile[None]) == ((2, 3, 2, 40.0), (2, 4, 2, 40.0), (1, 1, 0, None))
    summary = {r["id_pessoa"]: tuple(r)[1:] for r in purchases.person_value_summary(spark, shop).collect()}
    assert (summary[502], summary[None]) == ((2, 40.0, 5.5, 56.5, 4, 14.125), (0, None, None, None, 0, None))


def test_country_parameter_is_a_value(spark, shop):
    counts = [purchases.purchases_by_country(spark, shop, country).count() for country in ("UY", "uy", "UY' OR 'a'='a")]
    assert counts == [2, 0, 0]


def test_date_range_includes_the_whole_last_day(spark, shop):
    ids = lambda *days: sorted(r["compra_id"] for r in purchases.purchases_in_date_range(spark, shop, *days).collect())
    assert ids("2022-06-29", "2022-06-30") == ["ski", "ski"]
    assert ids("2022-07-01", "2022-07-01") == ["sled"]
    assert ids("2022-07-01", "2022-06-30") == []


def test_countries_and_columns_lists(spark, shop):
    df = purchases.purchases_in_countries(spark, shop, "CL,None", "valor,compra_id")
    assert df.columns == ["valor", "compra_id"]
    assert sorted(r["compra_id"] for r in df.collect()) == ["cash", "rope", "rope", "rope", "sled"]
    with pytest.raises(Exception):
        purchases.purchases_in_countries(spark, shop, "CL", "compra_id,nope").collect()


def test_revenue_sql_same_for_both_parameter_forms(spark, shop):
    apart = purchases.revenue_by_country_sql(spark, shop, "2022-06-01", "2022-07-04").collect()
    together = purchases.revenue_by_country_sql(spark, shop, params_json='{"start": "2022-06-01", "end": "2022-07-04"}').collect()
    assert bag(apart) == bag(together) == bag([("UY", 2, 42.25), ("CL", 4, 56.5)])


def test_joins_keep_every_line(spark, shop):
    buyers = purchases.lines_with_buyer(spark, shop).collect()
    assert len(buyers) == 9
    names = {r["compra_id"]: (r["nome"], r["pais_cadastro"]) for r in buyers}
    assert (names["rope"], names["gift"]) == (("Caio", None), (None, None))
    supplied = purchases.lines_with_supplier(spark, shop).collect()
    assert len(supplied) == 12  # product 70 has two suppliers, so its three lines count twice
    assert sorted(r["id_fornecedor"] for r in supplied if r["id_product"] == 70) == [900] * 3 + [901] * 3


def test_monthly_revenue_cleans_country(spark, shop):
    got = {(r["year_month"], r["country"]): (r["lines"], r["buyers"], r["revenue"]) for r in purchases.monthly_revenue_by_country(spark, shop).collect()}
    assert got == {("2022_06", "UY"): (2, 1, 42.25), ("2022_07", "UY"): (1, 1, -40.0), ("2022_07", "CL"): (4, 1, 56.5), ("2022_07", None): (1, 0, None), ("2022_08", None): (1, 1, 0.5)}


def test_late_lines(spark, shop):
    got = {r["year_month"]: tuple(r)[1:] for r in purchases.late_lines_by_month(spark, shop).collect()}
    assert got["2022_07"] == (6, 1, 76)


def test_approximate_distinct_within_bounds(spark, tables):
    rows = [line(f"c{i}", i % 7, (i * 7919) % (50 + 400 * (i % 7)), T(2023, 1, 1), 1.0, "BR") for i in range(20000)]
    d = tables(purchase_lines=spark.createDataFrame(rows, LINES))
    exact = {}
    for r in rows:
        exact.setdefault(r[1], set()).add(r[2])
    got = {r["id_pessoa"]: r["approx_products"] for r in purchases.approx_distinct_products_per_person(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.15 * len(exact[k]) + 1


def test_daily_totals_table_is_replaced(spark, shop):
    first = purchases.daily_totals_to_named_table(spark, shop, "sandbox_t.daily")
    assert first.count() == 6
    again = purchases.daily_totals_to_named_table(spark, shop, "sandbox_t.daily").collect()
    assert len(again) == 6


def test_format_roundtrip_keeps_values(spark, shop):
    rows = purchases.purchase_format_roundtrip(spark, shop).collect()
    assert [r["format"] for r in rows] == ["parquet", "orc", "json", "csv"]
    assert len({tuple(r)[1:] for r in rows}) == 1
    assert rows[0]["row_count"] == 9 and rows[0]["null_count"] == 4


def test_csv_export_survives_awkward_text(spark, tables):
    rows = [
        line('a,"b"\nc', 1, 1, T(2022, 1, 1, 1, 2, 3, 456789), 0.1 + 0.2, " x ", T(2022, 1, 2)),
        line("", None, None, None, None, None, None),
    ]
    d = tables(purchase_lines=spark.createDataFrame(rows, LINES))
    back = purchases.purchase_lines_csv_export(spark, d).collect()
    assert bag(back) == bag([rows[0], (None, None, None, None, None, None, None)]) or bag(back) == bag(rows)
    assert close_rows(purchases.purchase_lines_path_roundtrip(spark, d).collect(), rows)


def test_path_table_overwrite_and_append(spark, shop):
    from strata.session import read_table, work_dir
    from strata.sources import files

    lines = read_table(spark, shop, "purchase_lines")
    folder = work_dir(spark, "test-path")
    for _ in range(2):
        files.write_path(lines, folder, mode="overwrite")
        assert bag(files.read_path(spark, folder).collect()) == bag(lines.collect())
    files.write_path(lines, folder, mode="append")
    assert bag(files.read_path(spark, folder).collect()) == bag(lines.collect() * 2)


def test_preview_returns_whole_rows_without_reuse(spark, shop):
    from collections import Counter

    from strata.session import read_table

    table = Counter(tuple(r) for r in read_table(spark, shop, "purchase_lines").collect())
    for n in (0, 3, 100):
        got = Counter(tuple(r) for r in purchases.first_purchase_lines(spark, shop, n).collect())
        assert sum(got.values()) == min(n, sum(table.values()))
        assert all(table[k] >= v for k, v in got.items())


def test_lines_meet_their_buyers_without_a_sort(spark, tables, capsys):
    lines = [line("a", 1, 5, T(2023, 1, 1), 1.0, "BR"), line("b", None, 5, T(2023, 1, 1), 2.0, "BR"), line("c", 9, 5, T(2023, 1, 1), 3.0, "BR")]
    people = spark.createDataFrame([(1, "Ana", "PT")], "id_pessoa bigint, nome string, pais string")
    got = purchases.lines_with_buyer(spark, tables(purchase_lines=spark.createDataFrame(lines, LINES), people=people))
    assert {(r.compra_id, r.nome, r.pais_cadastro) for r in got.collect()} == {("a", "Ana", "PT"), ("b", None, None), ("c", None, None)}
    got.explain()
    assert "ShuffledHashJoin" in (plan := capsys.readouterr().out) and "Sort " not in plan


def test_sketches_of_small_buyers_are_small(spark, tables, capsys):
    rows = [line("a", 1, 5, T(2023, 1, 1), 1.0, "BR"), line("b", 1, 6, T(2023, 1, 1), 1.0, "BR"), line("c", None, None, T(2023, 1, 1), 1.0, "BR")]
    got = purchases.approx_distinct_products_per_person(spark, tables(purchase_lines=spark.createDataFrame(rows, LINES)))
    assert bag(got.collect()) == bag([(1, 2), (None, 0)])
    got.explain()
    assert "hll_sketch_agg" in capsys.readouterr().out  # lists few values instead of keeping all registers


def test_exported_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    rows = spark.range(0, 35, 1, 1).selectExpr("id", "concat('a\\n', id) AS text")
    files.export_csv(rows, str(tmp_path / "out"), rows_per_file=10)
    parts = list((tmp_path / "out").glob("*.csv"))
    assert sorted(spark.read.options(**files.CSV_READ).csv(str(p)).count() for p in parts) == [5, 10, 10, 10]
    assert bag(files.read_csv_as(spark, str(tmp_path / "out"), rows.schema).collect()) == bag(rows.collect())


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_formats_of_a_round_trip_are_compressed(spark, tmp_path, fmt):
    rows = spark.range(1000).selectExpr("id", "'the same text' AS text")
    assert bag(files.roundtrip(rows, str(tmp_path / "out"), fmt).collect()) == bag(rows.collect())
    assert sum(p.stat().st_size for p in (tmp_path / "out").glob("part-*")) < 10_000
