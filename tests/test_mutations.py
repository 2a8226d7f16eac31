"""Row-level table changes: new state and exact change rows, and their failure cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import changes as ch
from strata.operators import writes
from strata.sources import catalog
from tests.helpers import bag

KEPT = "code bigint, label string"


READINGS = "sensor string, hour int, level double"
MORNING = "hour BETWEEN 6 AND 11"


def readings(spark):
    return spark.createDataFrame([("a", 5, 1.5), ("a", 6, 2.5), ("b", 11, 0.5), ("b", 12, 4.0), ("c", None, 9.0)], READINGS)


STOCK = [("sku", "string", "article"), ("stock", "int", "pieces"), ("room", "string", "where it lies")]
SHELF = "sku string, stock int, room string"


def recording_table(spark, label, rows, partitioned_by=()):
    table = f"{catalog.scratch_namespace(spark, label)}.stock"
    catalog.define(spark, table, STOCK, properties={catalog.CHANGE_RECORDING: "true"}, partitioned_by=partitioned_by)
    catalog.append(spark.createDataFrame(rows, SHELF), table)
    return table


def test_a_table_is_restored_from_its_changes(spark):
    table = recording_table(spark, "crash", [("bolt", 4, "a")])
    lost = spark.createDataFrame([("nut", 1, "b")], SHELF).withColumn("_change_type", F.lit("insert"))
    catalog._record(spark, table, lost)  # a job that died before it wrote the table
    assert spark.table(table).count() == 1
    catalog.restore(spark, table)
    assert bag(spark.table(table).collect()) == bag([("bolt", 4, "a"), ("nut", 1, "b")])
    catalog.append(spark.createDataFrame([("saw", 2, "a")], SHELF), table)
    assert catalog.last_version(spark, table) == 3 and spark.table(table).count() == 3


def replayed(commits, rows):
    """Change rows and counts of queued writes, one write and one row after the other."""
    live, changes, counts = [], [], []
    for version, operation in sorted(commits):
        mine = {r[1]: r[1:] for r in rows if r[0] == version}
        start, kept = len(changes), []
        log = lambda kind, row: changes.append((*row, kind, version))
        if operation == "OVERWRITE":
            for row in live:
                log("delete", row)
            live = []
        for row in live:
            new = mine.get(row[0]) if operation in ("MERGE", "UPDATE", "DELETE") else None
            if new is None:
                kept.append(row)
            elif operation == "DELETE":
                log("delete", row)
            else:
                after = new if operation == "MERGE" else tuple(b if b is not None else a for a, b in zip(row, new))
                log("update_preimage", row)
                log("update_postimage", after)
                kept.append(after)
        there = {row[0] for row in live}
        for key, row in mine.items():
            if operation in ("APPEND", "OVERWRITE") or (operation == "MERGE" and key not in there):
                log("insert", row)
                kept.append(row)
        live = kept
        kinds = [c[-2] for c in changes[start:]]
        counts.append((version, operation, kinds.count("insert"), kinds.count("update_postimage"), kinds.count("delete"), len(live)))
    return live, changes, counts


@pytest.mark.parametrize("seed", [1, 2])
def test_queued_writes_equal_writes_one_by_one(spark, seed):
    draw = random.Random(seed)
    commits = [(v, draw.choice(["APPEND", "APPEND", "MERGE", "MERGE", "UPDATE", "DELETE", "OVERWRITE", "OPTIMIZE"])) for v in range(40)]
    rows = [(v, k, draw.choice([None, 1, 2]), draw.choice([None, "x", "y"])) for v in range(42) for k in draw.sample("abcdef", draw.randint(0, 4))]
    live, changes, counts = replayed(commits, rows)
    log = spark.createDataFrame([(v, o, dt.datetime(2025, 1, 1)) for v, o in commits], "version bigint, operation string, committed_at timestamp")
    carried = spark.createDataFrame(rows, "version bigint, k string, n int, t string")
    assert bag(writes.change_rows(log, carried, "k").drop("_commit_timestamp").collect()) == bag(changes)
    history = writes.write_history(log, carried, "k").select("version", "operation", "inserted", "updated", "deleted", "live_rows")
    assert bag(history.collect()) == bag(counts)
    # In two parts, the second one on top of the stored rows.
    first = ch.snapshot(writes.change_rows(log.where("version < 17"), carried, "k"))
    rest = writes.change_rows(log.where("version >= 17"), carried, "k", first).drop("_commit_timestamp")
    assert bag(rest.collect()) == bag(c for c in changes if c[-1] >= 17)


def test_queued_writes_stream_the_same_for_any_number_of_runs(spark, tables):
    from strata.plans import orders

    at = dt.datetime(2025, 3, 1)
    commits = [(0, "APPEND"), (1, "MERGE"), (2, "OVERWRITE"), (3, "UPDATE"), (4, "DELETE"), (5, "APPEND")]
    rows = [(0, "p1", "c", Decimal(1), at, "BR"), (0, "p2", None, None, at, None), (1, "p1", None, Decimal(2), at, None), (2, "p1", "d", Decimal(3), at, "MX"),
            (3, "p1", None, None, None, "US"), (4, "p9", None, None, None, None), (5, "p1", "e", Decimal(4), at, "UY")]
    folder = tables(
        order_commits=spark.createDataFrame([(v, o, None, at) for v, o in commits], "version bigint, operation string, user_name string, committed_at timestamp"),
        order_commit_rows=spark.createDataFrame(rows, "version bigint, order_id string, client_id string, order_value decimal(18,2), order_date timestamp, country_code string"),
    )
    live, changes, _ = replayed(commits, rows)
    for runs in (1, 4):
        got = orders.written_table_change_stream(spark, folder, runs=runs)
        assert bag(got.drop("_commit_timestamp").collect()) == bag(changes)
        assert bag(ch.snapshot(got).collect()) == bag(live)


def test_partitioned_writes_make_few_files(spark):
    table = f"{catalog.scratch_namespace(spark, 'files')}.t"
    rows = spark.range(0, 4000, 1, 16).withColumn("part", F.col("id") % 8)
    catalog.create_partitioned(rows, table, "part")
    assert len(spark.table(table).inputFiles()) == 8
