"""Gold reports on small tables with refunds, repeated lines and rows without a customer."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from strata.plans import people, reports
from strata.sources import catalog
from tests.conftest import data_root
from tests.helpers import bag, close_rows
from tests.test_purchases import LINES, T, line


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    out = [
        line(f"c{i % 60}", draw.choice([None, 1, 1, 1, 2, 3, 4]), draw.choice([None, *range(7)]), T(2023, 1, 1) + dt.timedelta(hours=draw.randint(0, 2400)), draw.choice([None, 2.5, -1.0, 4.0]), "BR")
        for i in range(150)
    ]
    return [(*r[:6], r[3] + dt.timedelta(days=draw.choice([0, 0, 40]))) for r in out] + [(*out[0][:6], out[0][3])] * 2


@pytest.fixture()
def folder(spark, tables, rows):
    return tables(purchase_lines=spark.createDataFrame(rows, LINES))


def test_pairs_of_products(spark, folder, rows):
    baskets = {}
    for r in rows:
        if r[2] is not None:
            baskets.setdefault(r[0], set()).add(r[2])
    alone = {p: sum(p in b for b in baskets.values()) for p in range(7)}
    want = []
    for a, b in itertools.combinations(range(7), 2):
        n = sum({a, b} <= s for s in baskets.values())
        if n:
            want.append((a, b, n, alone[a], alone[b], n * len(baskets) / (alone[a] * alone[b])))
    assert close_rows(reports.products_bought_together(spark, folder).collect(), want)


def test_active_buyers(spark, folder, rows):
    days = {(r[1], r[3].date()) for r in rows}
    first, last = min(d for _, d in days), max(d for _, d in days)
    count = lambda day, n: len({b for b, d in days if b is not None and 0 <= (day - d).days < n})
    want = [(day, count(day, 1), count(day, 7), count(day, 30)) for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1))]
    assert sorted(map(tuple, reports.active_buyers_by_day(spark, folder).collect())) == want


def test_cohorts_and_restatements_add_up(spark, folder, rows):
    cohorts = reports.buyer_cohort_retention(spark, folder).collect()
    assert all(r.buyers == r.cohort_buyers for r in cohorts if r.months_since == 0)
    assert sum(r.buyers for r in cohorts if r.months_since == 0) == len({r[1] for r in rows} - {None})
    months = reports.revenue_restatements(spark, folder).collect()
    assert sum(r.lines_added for r in months) == len(rows)
    total = lambda month: sum(r[4] or 0 for r in rows if r[3].strftime("%Y_%m") == month)
    for month in {r.purchase_month for r in months}:
        final = max((r for r in months if r.purchase_month == month), key=lambda r: r.load_month)
        assert final.revenue_reported == pytest.approx(total(month))


def test_customers_of_any_source(spark):
    master = spark.createDataFrame([(1, "Ana", None), (2, None, "UY")], "id_pessoa bigint, nome string, pais string")
    lines = spark.createDataFrame([line("a", 1, 5, T(2024, 1, 1), None, None), line("b", None, 5, T(2024, 1, 2), 3.0, None), line("b", 3, 5, T(2024, 1, 3), -1.0, None)], LINES)
    sold = spark.createDataFrame([(3, None), (None, 2), (None, 2)], "user_id bigint, value int").selectExpr("user_id", "cast(value as decimal(18,2)) as value")
    got = {r.id_pessoa: tuple(r)[1:6] + tuple(r)[8:] for r in reports.customer_overview(master, lines, sold).collect()}
    assert got == {1: (True, "Ana", None, 1, 0.0, 0, 0), 2: (True, None, "UY", 0, 0.0, 0, 0), 3: (False, None, None, 1, -1.0, 1, 0), None: (False, None, None, 1, 3.0, 2, 4)}


def test_late_states_split_periods_in_any_order_of_loads(spark):
    states = [(1, "a", "2024-01-01"), (1, "b", "2024-03-01"), (1, "late", "2024-02-01"), (1, "oldest", None), (2, "x", None), (2, "y", "2024-01-01"), (3, None, "2024-01-05")]
    frame = lambda part: spark.createDataFrame([(i, n, None, None, None, d) for i, n, d in part], "id_pessoa bigint, nome string, sobrenome string, telefone string, pais string, update_date string")
    want = bag(people.record_periods(frame(states)).collect())
    for order in (states, states[::-1]):
        table = f"{catalog.scratch_namespace(spark, 'periods')}.history"
        for part in (order[:2], order[2:5], order[5:], order[1:3]):  # the last load comes a second time
            people.add_states(spark, table, frame(part), buckets=2)
        assert bag(spark.table(table).select(people.HISTORY_COLUMNS).collect()) == want
    assert sum(r[7] for r in want) == 3


def test_a_users_namespace_is_created_and_dropped(spark, tables):
    folder = tables(people=people.read_people(spark, f"{data_root()}/sf0.001").limit(3))
    people.user_schema_names(spark, folder, create_for=["nina@example.org"])
    assert spark.catalog.databaseExists("nina_schema")
    people.user_schema_names(spark, folder, drop_for=["nina@example.org"])
    assert not spark.catalog.databaseExists("nina_schema")
