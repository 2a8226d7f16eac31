"""Change-log queries against brute-force recomputation over a simulated feed."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as ch
from strata.plans import orders
from strata.sources import catalog
from tests.feed_sim import FEED_DDL, simulate
from tests.helpers import bag

FEED, STATES = simulate()
LAST = max(STATES)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, FEED_DDL)


@pytest.mark.parametrize("v", [0, 1, 5, 9, LAST, LAST + 5])
def test_snapshot_equals_replayed_state(feed, v):
    got = ch.snapshot(feed, v).collect()
    assert bag(got) == bag(STATES[min(v, LAST)])


def test_quality_profile_equals_counts_on_state(feed):
    row = ch.quality_profile(feed, "orders", columns=["order_id", "client_id", "order_value", "order_date", "country_code"]).first()
    state = STATES[LAST]
    assert row["number_of_rows"] == len(state)
    assert row["client_id_null_count"] == sum(r[1] is None for r in state)
    assert row["country_code_null_count"] == sum(r[4] is None for r in state)
    assert row["order_value_null_count"] == sum(r[2] is None for r in state)
    assert row["order_total_value"] == sum((r[2] for r in state if r[2] is not None), Decimal(0))
    assert row["table_source_name"] == "orders"


def _plain_rollup(state):
    groups = defaultdict(lambda: [0, Decimal(0)])
    for oid, client, value, date, country in state:
        g = groups[(date.strftime("%Y_%m"), country, client or "IS_NULL")]
        g[0] += 1
        g[1] += value or 0
    return {k: (n, v) for k, (n, v) in groups.items()}


@pytest.mark.parametrize("v", [3, 8, LAST])
def test_rollup_equals_plain_group_by(feed, v):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in ch.rollup(ch.in_range(feed, None, v)).collect()}
    assert got == _plain_rollup(STATES[v])


def test_history_and_quality_by_version(feed):
    hist = {r["version"]: r for r in ch.history(feed).collect()}
    qbv = {r["version"]: r for r in ch.quality_by_version(feed).collect()}
    for v in range(1, LAST + 1):
        assert hist[v]["live_rows"] == len(STATES[v])
        assert qbv[v]["number_of_rows"] == len(STATES[v])
        assert qbv[v]["client_id_null_count"] == sum(r[1] is None for r in STATES[v])
        rows_v = [r for r in FEED if r[6] == v]
        assert hist[v]["inserts"] == sum(r[5] == "insert" for r in rows_v)
        assert hist[v]["updates"] == sum(r[5] == "update_postimage" for r in rows_v)


def test_replayed_writes_reproduce_the_feed(feed):
    assert bag(ch.replay_writes(feed).collect()) == bag(FEED)


def test_net_changes_between(feed):
    got = {r["order_id"]: (r["change"], r["value_before"], r["value_after"]) for r in ch.net_changes_between(feed, 4, 11).collect()}
    a = {r[0]: r for r in STATES[4]}
    b = {r[0]: r for r in STATES[11]}
    want = {}
    for k in set(a) | set(b):
        if k not in a:
            want[k] = ("added", None, b[k][2])
        elif k not in b:
            want[k] = ("removed", a[k][2], None)
        elif a[k] != b[k]:
            want[k] = ("changed", a[k][2], b[k][2])
    assert got == want


def test_signed_measures_sum_to_current_counts(feed):
    s = ch.with_signed_measures(feed).agg(F.sum("row_sign"), F.sum("signed_value"), F.sum("signed_client_null")).first()
    state = STATES[LAST]
    assert s[0] == len(state)
    assert s[1] == sum((r[2] for r in state if r[2] is not None), Decimal(0))
    assert s[2] == sum(r[1] is None for r in state)


def test_retention_keeps_later_states_and_expires_earlier(spark, feed):
    table = orders.create_orders(spark, "expiry")
    catalog.apply_changes(spark, table, orders.with_month(feed))
    assert bag(spark.table(table).drop("order_month").collect()) == bag(STATES[LAST])
    with pytest.raises(ValueError):
        catalog.expire_changes(spark, table, LAST - 1)  # younger than the safety period
    catalog.expire_changes(spark, table, 6, override=True)
    for v in (6, 9, LAST):
        assert bag(catalog.as_of(spark, table, v).drop("order_month").collect()) == bag(STATES[v])
    with pytest.raises(catalog.ExpiredVersionError):
        catalog.as_of(spark, table, 5)
    kept = catalog.read_changes(spark, table)
    assert kept.where(F.col("_commit_version") < 6).count() == 0
    assert kept.where((F.col("_commit_version") == 6) & (F.col("_change_type") != "insert")).count() == 0


def test_row_periods_give_every_state(spark, feed):
    periods = ch.row_periods(feed, "order_id").collect()
    for v in range(1, LAST + 1):
        assert bag(r[:5] for r in periods if r.from_version <= v and (r.to_version is None or v < r.to_version)) == bag(STATES[v])
