"""Orders table jobs: its change feed, states at any version, row-level writes,
quality profiles and monthly rollups kept from the change rows alone.

The raw ``order_feed`` table is the orders table's row-level change feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes as ch
from strata.operators import cleaning
from strata.operators import mutations as mu
from strata.operators import writes
from strata.session import prepare, read_table, shared_root, work_dir
from strata.sources import catalog
from strata.streaming.runs import drain, range_groups

ORDER_COLUMNS = ["order_id", "client_id", "order_value", "order_date", "country_code"]
FEED_COLUMNS = ORDER_COLUMNS + ["_change_type", "_commit_version", "_commit_timestamp"]


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw orders change feed, its eight columns."""
    prepare(spark)
    return read_table(spark, tables_dir, "order_feed").select(*FEED_COLUMNS)


def _latest(feed: DataFrame) -> int:
    return int(feed.agg(F.max("_commit_version")).first()[0] or 0)


# -- reading the feed ---------------------------------------------------------------
def order_changes_in_range(spark: SparkSession, tables_dir: str, start: int = 101, end: int = 200) -> DataFrame:
    """Change rows of versions start..end, both included."""
    return ch.in_range(read_feed(spark, tables_dir), start, end)


def order_signed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change row with +1/-1 sign, signed value and signed missing-client flag."""
    s = ch.with_signed_measures(read_feed(spark, tables_dir))
    return s.select("order_id", "_commit_version", "_change_type", "row_sign", "signed_value", "signed_client_null")


def order_fill_null_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows with a missing client shown as 'IS_NULL'."""
    return cleaning.fill_nulls(read_feed(spark, tables_dir), "IS_NULL", ["client_id"])


def orders_as_of_version(spark: SparkSession, tables_dir: str, version: int = 200) -> DataFrame:
    """The orders table as it was at a version, from its change rows alone."""
    return ch.snapshot(read_feed(spark, tables_dir), version, ORDER_COLUMNS)


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version: what it changed and how many rows it left."""
    return ch.history(read_feed(spark, tables_dir))


def order_quality_profile(spark: SparkSession, tables_dir: str, start: int = 0, end: int | None = None) -> DataFrame:
    """Null counts, row count and value total over a version range."""
    feed = ch.in_range(read_feed(spark, tables_dir), start, end)
    return ch.quality_profile(feed, "orders", columns=ORDER_COLUMNS)


def order_quality_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, missing clients and value total after every version."""
    return ch.quality_by_version(read_feed(spark, tables_dir))


def order_monthly_rollup(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Net orders and value per month, country and client as of a version."""
    return ch.rollup(ch.in_range(read_feed(spark, tables_dir), None, version))


def rollup_merge_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the rollup of versions 201-400 into the stored rollup of 1-200."""
    feed = read_feed(spark, tables_dir)
    target = ch.rollup(ch.in_range(feed, 1, 200), keep_empty=True)
    source = ch.rollup(ch.in_range(feed, 201, 400), keep_empty=True)
    return mu.merge_additive(
        target,
        source,
        ["year_month", "country_code", "client_id"],
        {"total_orders": "bigint", "total_value": "decimal(38,2)"},
    )


def order_net_changes_between(spark: SparkSession, tables_dir: str, a: int = 100, b: int = 300) -> DataFrame:
    """Orders whose row differs between versions a and b."""
    return ch.net_changes_between(read_feed(spark, tables_dir), a, b)


# -- writing the table --------------------------------------------------------------
MONTH = "order_month"
ORDERS_TABLE_COLUMNS = [
    ("order_id", "string", "Unique identifier for the order"),
    ("client_id", "string", "Identifier of the client who placed the order"),
    ("order_value", "decimal(18,2)", "Total value of the order in the local currency"),
    ("order_date", "timestamp", "Timestamp when the order was placed"),
    ("country_code", "string", "Country in ISO 3166 Alpha-2 code"),
]
RECORDING = {catalog.CHANGE_RECORDING: "true"}


def with_month(orders: DataFrame) -> DataFrame:
    """Orders with the month they are stored under, so that a write touches only the months it changes."""
    return orders.withColumn(MONTH, F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none")))


def create_orders(spark: SparkSession, label: str, rows: DataFrame | None = None, properties: Mapping[str, str] | None = None) -> str:
    """A new orders table, stored by month, with its first rows."""
    table = f"{catalog.scratch_namespace(spark, label)}.orders"
    month = (MONTH, "string", "Month of the order date")
    catalog.define(spark, table, [*ORDERS_TABLE_COLUMNS, month], "orders table", RECORDING if properties is None else properties, [MONTH])
    if rows is not None:
        catalog.append(with_month(rows), table)
    return table


def order_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete US orders under 50 from the current table, recording a delete per row."""
    table = create_orders(spark, "delete", ch.snapshot(read_feed(spark, tables_dir), None, ORDER_COLUMNS))
    cheap = (F.col("country_code") == F.lit("US")) & (F.col("order_value") < F.lit(50))
    catalog.change(spark, table, lambda rows: mu.delete_where(rows, cheap))
    return spark.table(table).select(ORDER_COLUMNS)


def order_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add 10.00 to orders whose id ends with '1', recording image pairs."""
    table = create_orders(spark, "update", ch.snapshot(read_feed(spark, tables_dir), None, ORDER_COLUMNS))
    raised = {"order_value": F.col("order_value") + F.lit(10)}
    catalog.change(spark, table, lambda rows: mu.update_where(rows, raised, F.col("order_id").endswith(F.lit("1"))))
    return spark.table(table).select(ORDER_COLUMNS)


def order_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the orders changed in versions 201-400 into the table as of 200."""
    feed = read_feed(spark, tables_dir)
    shared_root(spark)
    later = feed.where(F.col("_commit_version").between(201, 400)).select("order_id").distinct()
    source = with_month(ch.snapshot(feed, 400, ORDER_COLUMNS).join(later, "order_id", "left_semi")).checkpoint()
    table = create_orders(spark, "merge", ch.snapshot(feed, 200, ORDER_COLUMNS))
    catalog.change(spark, table, lambda rows: mu.merge_upsert(rows, source, ["order_id"]))
    return spark.table(table).select(ORDER_COLUMNS)


def order_merge_full_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync the table as of 200 to the full extract as of 400; return the change rows."""
    feed = read_feed(spark, tables_dir)
    shared_root(spark)
    extract = with_month(ch.snapshot(feed, 400, ORDER_COLUMNS)).checkpoint()
    table = create_orders(spark, "sync", ch.snapshot(feed, 200, ORDER_COLUMNS))
    before = catalog.last_version(spark, table)
    catalog.change(spark, table, lambda rows: mu.merge_upsert(rows, extract, ["order_id"], delete_missing=True))
    return catalog.read_changes(spark, table, before + 1).select(*ORDER_COLUMNS, "_change_type")


def order_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the feed's writes on an empty table and record the change rows and states produced.

    All versions are replayed in one distributed pass (per order, in version order). The change
    rows become the table's history in one atomic append. The states of all versions are kept
    together, each row once with the versions it was valid in.
    """
    table = create_orders(spark, "capture")
    catalog.apply_changes(spark, table, with_month(ch.replay_writes(read_feed(spark, tables_dir))))
    log = catalog.read_changes(spark, table)
    catalog.create(ch.row_periods(log.drop(MONTH), "order_id"), f"{table}_states")
    return log.select(*FEED_COLUMNS)


def order_retention(spark: SparkSession, tables_dir: str, horizon: int = 300, override: bool = False) -> DataFrame:
    """Expire history before a horizon version; the kept change rows."""
    table = create_orders(spark, "retention")
    catalog.apply_changes(spark, table, with_month(read_feed(spark, tables_dir)))
    catalog.expire_changes(spark, table, horizon, override=override)
    return catalog.read_changes(spark, table).select(*FEED_COLUMNS)


# -- queued writes ------------------------------------------------------------------------
def read_writes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The write log of the second orders table, and the rows each write carried."""
    prepare(spark)
    return read_table(spark, tables_dir, "order_commits"), read_table(spark, tables_dir, "order_commit_rows").select("version", *ORDER_COLUMNS)


def order_writes_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write with its operation, user and time, and how many rows it inserted, updated, deleted and left."""
    commits, rows = read_writes(spark, tables_dir)
    history = writes.write_history(commits, rows, "order_id")
    return history.select("version", "committed_at", "user_name", "operation", "inserted", "updated", "deleted", "live_rows")


def apply_writes(spark: SparkSession, table: str, commits: DataFrame, rows: DataFrame) -> None:
    """Apply queued writes to a recording orders table; those it has taken already are left out."""
    new = commits.where(F.col("version") > catalog.last_version(spark, table))
    stored = spark.table(table).select(ORDER_COLUMNS)
    catalog.apply_changes(spark, table, with_month(writes.change_rows(new, rows, "order_id", stored)))


def written_table_change_stream(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Write the queued writes to a table that records its changes, and stream these to an audit table after each run."""
    commits, rows = read_writes(spark, tables_dir)
    table, root = create_orders(spark, "written"), work_dir(spark, "written")
    audit = f"{table}_audit"
    grouped = commits.join(range_groups(commits, "version", runs), "version")
    for run in range(runs):
        apply_writes(spark, table, grouped.where(F.col("_group") == run).select(commits.columns), rows)
        drain(catalog.stream_changes(spark, table).drop(MONTH).writeStream.format("parquet"), f"{root}/checkpoint", table=audit)
    return spark.table(audit).select(*FEED_COLUMNS)


def orders_window_reload(spark: SparkSession, tables_dir: str, loads: int = 30, days: int = 7) -> DataFrame:
    """Replace the last days of a stored orders table with their source, once a day; the table after the last load.

    The source at a time is the orders table that the change feed gives up to then. Orders
    outside the window stay as stored, even where the source has changed.
    """
    feed = read_feed(spark, tables_dir)
    last = feed.agg(F.to_date(F.max("_commit_timestamp"))).first()[0]
    day = lambda back: F.lit(last - dt.timedelta(days=back)).cast("timestamp")
    source = lambda until: feed.where(F.col("_commit_timestamp") < until)
    if last is None:
        return ch.snapshot(feed, None, ORDER_COLUMNS)
    table = create_orders(spark, "window", ch.snapshot(source(day(loads - 1)), None, ORDER_COLUMNS), properties={})
    for back in reversed(range(loads)):
        window = (F.col("order_date") >= day(back + days - 1)) & (F.col("order_date") < day(back - 1))
        batch = ch.snapshot(source(day(back - 1)).where(window), None, ORDER_COLUMNS)
        catalog.replace_where(spark, table, with_month(batch), window)
    return spark.table(table).select(ORDER_COLUMNS)


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------
_WEIGHT = (
    "CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 "
    "WHEN _change_type IN ('delete', 'update_preimage') THEN -1 END"
)

_STATE_AT = """
SELECT order_id, client_id, order_value, order_date, country_code
FROM (
  SELECT order_id, client_id, order_value, order_date, country_code, SUM({w}) AS weight
  FROM order_feed WHERE _commit_version <= {v}
  GROUP BY ALL
) s, range(CAST(weight AS BIGINT)) r
WHERE weight > 0
"""

ORDER_CHANGES_IN_RANGE_SQL = """
SELECT * FROM order_feed WHERE _commit_version BETWEEN 101 AND 200
"""

ORDER_SIGNED_MEASURES_SQL = f"""
SELECT order_id, _commit_version, _change_type,
       CAST({_WEIGHT} AS INTEGER) AS row_sign,
       CAST(({_WEIGHT}) * order_value AS DECIMAL(20,2)) AS signed_value,
       CAST(({_WEIGHT}) * CASE WHEN client_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS signed_client_null
FROM order_feed
"""

ORDER_FILL_NULL_CLIENT_SQL = """
SELECT order_id, COALESCE(client_id, 'IS_NULL') AS client_id, order_value, order_date, country_code,
       _change_type, _commit_version, _commit_timestamp
FROM order_feed
"""

ORDERS_AS_OF_VERSION_SQL = _STATE_AT.format(w=_WEIGHT, v=200)

ORDER_HISTORY_SQL = f"""
SELECT version, commit_timestamp, inserts, deletes, updates,
       CAST(SUM(net) OVER (ORDER BY version) AS BIGINT) AS live_rows
FROM (
  SELECT _commit_version AS version, MAX(_commit_timestamp) AS commit_timestamp,
         CAST(COUNT(*) FILTER (WHERE _change_type = 'insert') AS BIGINT) AS inserts,
         CAST(COUNT(*) FILTER (WHERE _change_type = 'delete') AS BIGINT) AS deletes,
         CAST(COUNT(*) FILTER (WHERE _change_type = 'update_postimage') AS BIGINT) AS updates,
         SUM({_WEIGHT}) AS net
  FROM order_feed GROUP BY _commit_version
)
"""

ORDER_QUALITY_PROFILE_SQL = f"""
SELECT
  CAST(COALESCE(SUM(({_WEIGHT}) * (order_id IS NULL)::INT), 0) AS BIGINT) AS order_id_null_count,
  CAST(COALESCE(SUM(({_WEIGHT}) * (client_id IS NULL)::INT), 0) AS BIGINT) AS client_id_null_count,
  CAST(COALESCE(SUM(({_WEIGHT}) * (order_value IS NULL)::INT), 0) AS BIGINT) AS order_value_null_count,
  CAST(COALESCE(SUM(({_WEIGHT}) * (order_date IS NULL)::INT), 0) AS BIGINT) AS order_date_null_count,
  CAST(COALESCE(SUM(({_WEIGHT}) * (country_code IS NULL)::INT), 0) AS BIGINT) AS country_code_null_count,
  CAST(COALESCE(SUM({_WEIGHT}), 0) AS BIGINT) AS number_of_rows,
  CAST(COALESCE(SUM(({_WEIGHT}) * order_value), 0) AS DECIMAL(38,2)) AS order_total_value,
  'orders' AS table_source_name
FROM order_feed WHERE _commit_version >= 0
"""

ORDER_QUALITY_BY_VERSION_SQL = f"""
SELECT version,
       CAST(SUM(n) OVER w AS BIGINT) AS number_of_rows,
       CAST(SUM(c) OVER w AS BIGINT) AS client_id_null_count,
       CAST(SUM(v) OVER w AS DECIMAL(38,2)) AS order_total_value
FROM (
  SELECT _commit_version AS version, SUM({_WEIGHT}) AS n,
         SUM(({_WEIGHT}) * (client_id IS NULL)::INT) AS c,
         COALESCE(SUM(({_WEIGHT}) * order_value), 0) AS v
  FROM order_feed GROUP BY _commit_version
)
WINDOW w AS (ORDER BY version)
"""

_ROLLUP = """
SELECT strftime(order_date AT TIME ZONE 'UTC', '%Y_%m') AS year_month, country_code,
       COALESCE(client_id, 'IS_NULL') AS client_id,
       CAST(COALESCE(SUM({w}), 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(({w}) * order_value), 0) AS DECIMAL(38,2)) AS total_value
FROM order_feed WHERE {cond}
GROUP BY 1, 2, 3
"""

ORDER_MONTHLY_ROLLUP_SQL = f"SELECT * FROM ({_ROLLUP.format(w=_WEIGHT, cond='TRUE')}) WHERE total_orders <> 0"

ROLLUP_MERGE_ADDITIVE_SQL = f"""
SELECT year_month, country_code, client_id,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       CAST(SUM(total_value) AS DECIMAL(38,2)) AS total_value
FROM (
  {_ROLLUP.format(w=_WEIGHT, cond='_commit_version BETWEEN 1 AND 200')}
  UNION ALL
  {_ROLLUP.format(w=_WEIGHT, cond='_commit_version BETWEEN 201 AND 400')}
)
GROUP BY 1, 2, 3
"""

ORDER_NET_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({_STATE_AT.format(w=_WEIGHT, v=100)}),
     b AS ({_STATE_AT.format(w=_WEIGHT, v=300)})
SELECT COALESCE(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.order_value AS value_before, b.order_value AS value_after
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR a.client_id IS DISTINCT FROM b.client_id OR a.order_value IS DISTINCT FROM b.order_value
   OR a.order_date IS DISTINCT FROM b.order_date OR a.country_code IS DISTINCT FROM b.country_code
"""

_CURRENT = _STATE_AT.format(w=_WEIGHT, v="(SELECT MAX(_commit_version) FROM order_feed)")

ORDER_DELETE_WHERE_SQL = f"""
SELECT * FROM ({_CURRENT})
WHERE NOT COALESCE(country_code = 'US' AND order_value < 50, FALSE)
"""

ORDER_UPDATE_WHERE_SQL = f"""
SELECT order_id, client_id,
       CASE WHEN order_id LIKE '%1' THEN CAST(order_value + 10 AS DECIMAL(18,2)) ELSE order_value END AS order_value,
       order_date, country_code
FROM ({_CURRENT})
"""

ORDER_MERGE_UPSERT_SQL = f"""
WITH t AS ({_STATE_AT.format(w=_WEIGHT, v=200)}),
     s AS (SELECT * FROM ({_STATE_AT.format(w=_WEIGHT, v=400)})
           WHERE order_id IN (SELECT order_id FROM order_feed WHERE _commit_version BETWEEN 201 AND 400))
SELECT * FROM t WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM s WHERE order_id IS NOT NULL)
UNION ALL
SELECT * FROM s
"""

ORDER_MERGE_FULL_SYNC_SQL = f"""
WITH t AS ({_STATE_AT.format(w=_WEIGHT, v=200)}),
     s AS ({_STATE_AT.format(w=_WEIGHT, v=400)})
SELECT t.*, 'delete' AS _change_type FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.order_id = t.order_id)
UNION ALL
SELECT s.*, 'insert' FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.order_id = t.order_id)
UNION ALL
SELECT t.*, 'update_preimage' FROM t JOIN s ON s.order_id = t.order_id
UNION ALL
SELECT s.*, 'update_postimage' FROM t JOIN s ON s.order_id = t.order_id
"""

ORDER_CHANGE_CAPTURE_SQL = "SELECT * FROM order_feed"

ORDER_RETENTION_SQL = f"""
SELECT s.*, 'insert' AS _change_type, CAST(300 AS BIGINT) AS _commit_version,
       (SELECT MAX(_commit_timestamp) FROM order_feed WHERE _commit_version <= 300) AS _commit_timestamp
FROM ({_STATE_AT.format(w=_WEIGHT, v=300)}) s
UNION ALL
SELECT * FROM order_feed WHERE _commit_version > 300
"""


# -- table definition -------------------------------------------------------------------------

def orders_table_define(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define the empty, typed, documented orders table (replacing any earlier one) and describe it.

    The table's change feed is the raw ``order_feed``; its schema is checked
    against the definition, none of its rows are read.
    """
    feed = read_feed(spark, tables_dir)
    declared = {n: t for n, t, _ in ORDERS_TABLE_COLUMNS}
    have = {f.name: f.dataType.simpleString() for f in feed.schema.fields if f.name in declared}
    if have != declared:
        raise ValueError(f"order feed columns {have} differ from the orders table {declared}")
    ns = catalog.scratch_namespace(spark, "orders")
    table = f"{ns}.orders"
    for _ in range(2):
        catalog.define(spark, table, ORDERS_TABLE_COLUMNS, comment="orders table", properties=RECORDING)
    return catalog.describe(spark, table)

# A streamed rollup keeps every group that ever received a change row, at 0 once emptied.
ORDER_ROLLUP_STREAM_SQL = _ROLLUP.format(w=_WEIGHT, cond="TRUE")

# Orders of a day come from the source at the end of the last load whose window holds the day, others from the first state.
ORDERS_WINDOW_RELOAD_SQL = f"""
WITH d AS (SELECT CAST(max(_commit_timestamp) AT TIME ZONE 'UTC' AS DATE) AS last FROM order_feed),
f AS (SELECT *, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS day, _commit_timestamp AT TIME ZONE 'UTC' AS written FROM order_feed, d)
SELECT order_id, client_id, order_value, order_date, country_code
FROM (
  SELECT order_id, client_id, order_value, order_date, country_code, SUM({_WEIGHT}) AS weight
  FROM f WHERE written < (CASE WHEN day BETWEEN last - 35 AND last THEN least(day + 6, last) + 1 ELSE last - 29 END)
  GROUP BY ALL
) s, range(CAST(weight AS BIGINT)) r
WHERE weight > 0
"""
