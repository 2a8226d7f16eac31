"""A queue of table writes, replayed as row changes in one distributed pass.

Each write is a row of ``commits`` (version, operation, committed_at) with the rows it carries in
``rows`` (version, the key and the other columns). APPEND adds its rows, OVERWRITE replaces the
whole table, MERGE replaces the rows of its keys and inserts the others, UPDATE sets the columns
that are not null in its row, DELETE removes the rows of its keys; other operations change nothing.

An overwrite ends the life of every row. So the versions fall into epochs between overwrites, and
what happens to one key within one epoch is independent of everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalars import DELETE, INSERT, POSTIMAGE, PREIMAGE
from strata.operators.changes import CHANGE, TIMESTAMP, VERSION

STORED = "STORED"  # marks rows that were in the table before the first write


def change_rows(commits: DataFrame, rows: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """The change rows of all writes, applied in ascending version to ``stored`` or to an empty table.

    Rows that share a key each give their own change rows; a replaced or updated row gives an
    image pair even if it stays equal. A key has at most one row in a write.
    """
    columns = [c for c in rows.columns if c != "version"]
    in_order = Window.orderBy("version")  # one row a write
    writes = commits.select(
        F.col("version").cast("long").alias("version"), F.col("committed_at").alias("at"), "operation",
        F.count_if(F.col("operation") == "OVERWRITE").over(in_order).alias("epoch"),
    )
    events = rows.select(F.col("version").cast("long").alias("version"), F.struct(*columns).alias("row")).join(writes, "version")
    if stored is not None:
        before = stored.select(F.struct(*columns).alias("row"), F.lit(None).cast("long").alias("version"), F.lit(None).cast("timestamp").alias("at"), F.lit(STORED).alias("operation"), F.lit(0).cast("long").alias("epoch"))
        events = events.unionByName(before)
    ends = writes.where("operation = 'OVERWRITE'").select((F.col("epoch") - 1).alias("epoch"), F.col("version").alias("end_version"), F.col("at").alias("end_at"))
    histories = events.groupBy(F.col(f"row.{key}").alias("_key"), "epoch").agg(F.sort_array(F.collect_list(F.struct("version", "at", "operation", "row"))).alias("events"))
    row_type = events.schema["row"].dataType.simpleString()
    nothing = F.struct(F.lit(None).cast(f"array<{row_type}>").alias("live"), F.lit(None).cast(f"array<struct<kind:string,version:bigint,at:timestamp,r:{row_type}>>").alias("out"))
    lives = histories.join(ends, "epoch", "left").select(
        "end_version", "end_at",
        F.aggregate("events", F.struct(F.coalesce(nothing["live"], F.array()).alias("live"), F.coalesce(nothing["out"], F.array()).alias("out")), lambda so_far, e: _applied(so_far, e, columns)).alias("life"),
    )
    ended = F.when(F.col("end_version").isNotNull(), F.transform("life.live", lambda r: _image(DELETE, F.col("end_version"), F.col("end_at"), r))).otherwise(F.array())
    return lives.select(F.explode(F.concat("life.out", ended)).alias("c")).select(*(F.col(f"c.r.{c}").alias(c) for c in columns), F.col("c.kind").alias(CHANGE), F.col("c.version").alias(VERSION), F.col("c.at").alias(TIMESTAMP))


def _image(kind: str, version: Column, at: Column, row: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), version.alias("version"), at.alias("at"), row.alias("r"))


def _applied(so_far: Column, event: Column, columns: list[str]) -> Column:
    """The rows of a key after one write, and all change rows up to then."""
    live, operation, new = so_far["live"], event["operation"], event["row"]
    image = lambda kind, row: _image(kind, event["version"], event["at"], row)
    pairs = lambda after: F.flatten(F.transform(live, lambda r: F.array(image(PREIMAGE, r), image(POSTIMAGE, after(r)))))
    updated = lambda r: F.struct(*(F.coalesce(new[c], r[c]).alias(c) for c in columns))
    adds = operation.isin("APPEND", "OVERWRITE", STORED) | ((operation == "MERGE") & (F.size(live) == 0))
    rows = (
        F.when(adds, F.concat(live, F.array(new)))
        .when(operation == "MERGE", F.transform(live, lambda r: new))
        .when(operation == "UPDATE", F.transform(live, updated))
        .when(operation == "DELETE", F.slice(live, 1, 0))
        .otherwise(live)
    )
    changes = (
        F.when(operation == STORED, F.slice(so_far["out"], 1, 0))
        .when(adds, F.array(image(INSERT, new)))
        .when(operation == "MERGE", pairs(lambda r: new))
        .when(operation == "UPDATE", pairs(updated))
        .when(operation == "DELETE", F.transform(live, lambda r: image(DELETE, r)))
        .otherwise(F.slice(so_far["out"], 1, 0))
    )
    return F.struct(rows.alias("live"), F.concat(so_far["out"], changes).alias("out"))


def write_history(commits: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Every write with the rows it inserted, updated and deleted, and those in the table afterwards."""
    count = lambda kind: F.count_if(F.col(CHANGE) == kind)
    changed = change_rows(commits, rows.select("version", key), key).groupBy(VERSION).agg(count(INSERT).alias("inserted"), count(POSTIMAGE).alias("updated"), count(DELETE).alias("deleted"))
    joined = commits.join(changed, commits["version"] == changed[VERSION], "left").fillna(0, ["inserted", "updated", "deleted"])
    live = F.sum(F.col("inserted") - F.col("deleted")).over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(*commits.columns, "inserted", "updated", "deleted", live.alias("live_rows"))
