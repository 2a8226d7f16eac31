"""Queries over a row-level change log.

A change log holds one row per row image that entered or left a table, with
``_change_type`` (insert, delete, update_preimage, update_postimage),
``_commit_version`` and ``_commit_timestamp``.  Weighting each row +1 or -1
(``strata.functions.change_sign``) turns any count or sum over the table into a
sum over its change rows -- the counting method of incremental view
maintenance -- so states, profiles and rollups at any version come from the
log alone, as partial/final aggregations that Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.scalars import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    change_sign,
    month_key,
    null_flag,
)

VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE = "_change_type"
META = (CHANGE, VERSION, TIMESTAMP)


def payload_columns(changes: DataFrame) -> list[str]:
    """The table's own columns: everything but the change metadata."""
    return [c for c in changes.columns if c not in META]


def in_range(changes: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Change rows with start <= version <= end; an open end reads to the latest.

    A plain comparison on the version column, so a log partitioned by version
    is pruned to the folders of the range.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(VERSION) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(VERSION) <= F.lit(end))
    return changes.where(cond)


def _signed_type(df: DataFrame, value: str) -> str:
    """A measure's type widened by two digits for its sign: decimal(18,2) -> decimal(20,2)."""
    t = df.schema[value].dataType
    if t.typeName() == "decimal":
        return f"decimal({min(38, t.precision + 2)},{t.scale})"
    return t.simpleString()


def with_signed_measures(changes: DataFrame, value: str = "order_value", client: str = "client_id") -> DataFrame:
    """Each change row with its sign, signed value and signed missing-client flag."""
    sign = change_sign(CHANGE)
    return changes.select(
        *changes.columns,
        sign.alias("row_sign"),
        (sign * F.col(value)).cast(_signed_type(changes, value)).alias("signed_value"),
        (sign * null_flag(client)).alias("signed_client_null"),
    )


def snapshot(changes: DataFrame, version: int | None = None, payload: Sequence[str] | None = None) -> DataFrame:
    """The table as of a version: each distinct row image once per unit of net weight.

    Grouping is on the whole row image (null-safe, as grouping is), so no key is
    assumed.  The aggregate shuffles on the image, which spreads evenly even
    when one client or country is hot.
    """
    payload = list(payload or payload_columns(changes))
    rows = in_range(changes, None, version)
    net = rows.groupBy(*payload).agg(F.sum(change_sign(CHANGE)).alias("_weight"))
    live = net.where(F.col("_weight") > 0)
    return live.select(*payload, F.explode(F.array_repeat(F.lit(1), F.col("_weight").cast("int"))).alias("_unit")).drop(
        "_unit"
    )


def quality_profile(
    changes: DataFrame,
    source_name: str,
    value: str = "order_value",
    columns: Sequence[str] | None = None,
    value_type: str = "decimal(38,2)",
) -> DataFrame:
    """One row of null counts, row count and value total, from change rows alone."""
    columns = list(columns or payload_columns(changes))
    sign = change_sign(CHANGE)
    aggs = [F.coalesce(F.sum(sign * null_flag(c)), F.lit(0)).cast("bigint").alias(f"{c}_null_count") for c in columns]
    aggs.append(F.coalesce(F.sum(sign), F.lit(0)).cast("bigint").alias("number_of_rows"))
    aggs.append(F.coalesce(F.sum(sign * F.col(value)), F.lit(0)).cast(value_type).alias("order_total_value"))
    return changes.agg(*aggs).withColumn("table_source_name", F.lit(source_name))


def rollup_keys(changes: DataFrame, date_col: str = "order_date", country: str = "country_code", client: str = "client_id") -> list[Column]:
    """Group keys of the monthly rollup: month, country (null kept), client (null as 'IS_NULL')."""
    return [
        month_key(date_col).alias("year_month"),
        F.col(country).alias("country_code"),
        F.coalesce(F.col(client), F.lit("IS_NULL")).alias("client_id"),
    ]


def rollup(
    changes: DataFrame,
    keep_empty: bool = False,
    value: str = "order_value",
    value_type: str = "decimal(38,2)",
) -> DataFrame:
    """Net order count and value per month, country and client.

    Partial aggregation runs before the shuffle, so a hot client costs one
    partial row per task, not one shuffled row per change.
    """
    sign = change_sign(CHANGE)
    out = changes.groupBy(*rollup_keys(changes)).agg(
        F.coalesce(F.sum(sign), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(sign * F.col(value)), F.lit(0)).cast(value_type).alias("total_value"),
    )
    return out if keep_empty else out.where(F.col("total_orders") != 0)


def per_version_counts(changes: DataFrame, value: str = "order_value", client: str = "client_id") -> DataFrame:
    """Per version: net rows, net missing clients and net value."""
    sign = change_sign(CHANGE)
    return changes.groupBy(F.col(VERSION).alias("version")).agg(
        F.coalesce(F.sum(sign), F.lit(0)).cast("bigint").alias("net_rows"),
        F.coalesce(F.sum(sign * null_flag(client)), F.lit(0)).cast("bigint").alias("net_client_nulls"),
        F.coalesce(F.sum(sign * F.col(value)), F.lit(0)).cast("decimal(38,2)").alias("net_value"),
    )


def _running(col: str) -> Column:
    # The per-version frame holds one small row per version, so ordering it in
    # one partition is bounded by the number of commits, not by the data.
    w = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(w)


def history(changes: DataFrame, commits: DataFrame | None = None) -> DataFrame:
    """One row per version: commit time, inserts, deletes, updates and live rows after it.

    ``commits`` (version, commit_timestamp) adds versions that wrote no change
    rows -- a delete matching nothing still shows, with zero counts.
    """
    sign = change_sign(CHANGE)
    pv = changes.groupBy(F.col(VERSION).alias("version")).agg(
        F.max(TIMESTAMP).alias("commit_timestamp"),
        F.count_if(F.col(CHANGE) == INSERT).cast("bigint").alias("inserts"),
        F.count_if(F.col(CHANGE) == DELETE).cast("bigint").alias("deletes"),
        F.count_if(F.col(CHANGE) == POSTIMAGE).cast("bigint").alias("updates"),
        F.coalesce(F.sum(sign), F.lit(0)).cast("bigint").alias("net_rows"),
    )
    if commits is not None:
        c = commits.select(F.col("version").cast("bigint").alias("version"), F.col("commit_timestamp").alias("_ts"))
        pv = pv.join(c, "version", "full_outer").select(
            "version",
            F.coalesce("commit_timestamp", "_ts").alias("commit_timestamp"),
            *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("inserts", "deletes", "updates", "net_rows")],
        )
    return pv.select(
        "version",
        "commit_timestamp",
        "inserts",
        "deletes",
        "updates",
        _running("net_rows").cast("bigint").alias("live_rows"),
    )


def quality_by_version(changes: DataFrame) -> DataFrame:
    """Row count, missing clients and value total of the table after every version."""
    pv = per_version_counts(changes)
    return pv.select(
        "version",
        _running("net_rows").cast("bigint").alias("number_of_rows"),
        _running("net_client_nulls").cast("bigint").alias("client_id_null_count"),
        _running("net_value").cast("decimal(38,2)").alias("order_total_value"),
    )


def net_changes_between(changes: DataFrame, a: int, b: int, key: str = "order_id", value: str = "order_value") -> DataFrame:
    """Orders whose row differs between the tables as of versions a and b.

    Both states come from the log; a full outer join on the key compares them
    with null-safe equality, so an order changed and changed back drops out.
    """
    payload = payload_columns(changes)
    before = snapshot(changes, a, payload).select(F.col(key).alias("_k"), F.struct(*payload).alias("_a"))
    after = snapshot(changes, b, payload).select(F.col(key).alias("_k"), F.struct(*payload).alias("_b"))
    j = before.join(after, "_k", "full_outer")
    kind = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = F.col("_a").isNull() | F.col("_b").isNull() | ~F.col("_a").eqNullSafe(F.col("_b"))
    return j.where(differs).select(
        F.col("_k").alias(key),
        kind.alias("change"),
        F.col(f"_a.{value}").alias("value_before"),
        F.col(f"_b.{value}").alias("value_after"),
    )


def retain(changes: DataFrame, horizon: int) -> DataFrame:
    """Fold every change at or before the horizon into one base snapshot of inserts.

    The base rows carry the horizon version and the latest commit time at or
    before it; every later change row is kept as it is.
    """
    payload = payload_columns(changes)
    stamp = in_range(changes, None, horizon).agg(F.max(TIMESTAMP)).first()[0]
    base = snapshot(changes, horizon, payload).select(
        *payload,
        F.lit(INSERT).alias(CHANGE),
        F.lit(horizon).cast("bigint").alias(VERSION),
        F.lit(stamp).cast("timestamp").alias(TIMESTAMP),
    )
    later = changes.where(F.col(VERSION) > F.lit(horizon)).select(*payload, CHANGE, VERSION, TIMESTAMP)
    return base.unionByName(later)


def _image(kind: str, row: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), row.alias("r"))


def replay_writes(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Re-derive exact change rows by replaying each version's writes in order.

    Per version, a key with a delete row is deleted and any other changed key
    is upserted with its insert or after-image row.  Replaying every key's
    writes in version order (a window partitioned by key, so no key's history
    leaves its task) gives: insert for a key not live; a before/after image
    pair for a live key, even if unchanged; delete with the old row.
    """
    payload = payload_columns(feed)
    writes = feed.groupBy(key, VERSION).agg(
        F.max(TIMESTAMP).alias("_ts"),
        F.max(F.col(CHANGE) == DELETE).alias("_is_delete"),
        F.max(F.when(F.col(CHANGE).isin(INSERT, POSTIMAGE), F.struct(*[F.col(c) for c in payload]))).alias("_new"),
    )
    w = Window.partitionBy(key).orderBy(VERSION)
    prev = writes.select("*", F.lag(F.when(~F.col("_is_delete"), F.col("_new")), 1).over(w).alias("_old"))
    old, new = F.col("_old"), F.col("_new")
    out_rows = (
        F.when(F.col("_is_delete"), F.when(old.isNotNull(), F.array(_image(DELETE, old))))
        .when(old.isNull(), F.array(_image(INSERT, new)))
        .otherwise(F.array(_image(PREIMAGE, old), _image(POSTIMAGE, new)))
    )
    exploded = prev.select(VERSION, "_ts", F.explode(out_rows).alias("_c"))
    return exploded.select(
        *[F.col(f"_c.r.{c}").alias(c) for c in payload],
        F.col("_c.kind").alias(CHANGE),
        F.col(VERSION),
        F.col("_ts").alias(TIMESTAMP),
    )


def row_periods(changes: DataFrame, key: str) -> DataFrame:
    """Every state a row was in, with the version that made it and the one that ended it (null while it lasts).

    The table as of a version has the rows with from_version <= version < to_version. Keys are unique.
    """
    in_order = Window.partitionBy(key).orderBy(VERSION)
    images = changes.where(F.col(CHANGE) != PREIMAGE)
    periods = images.select("*", F.lead(VERSION).over(in_order).alias("to_version")).where(F.col(CHANGE) != DELETE)
    return periods.select(*payload_columns(changes), F.col(VERSION).alias("from_version"), "to_version")
