"""Catalog tables: namespaces, save modes, documented tables, external and managed tables.

Tables are Parquet in the session catalog.  Namespaces are created with a
location under the shared root, so managed tables never land on a
machine-local warehouse folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import changes as ch
from strata.operators import mutations as mu
from strata.session import run_id, shared_root, work_dir

#: Table properties: whether every write leaves its change rows, the last write's version, the oldest one that can be read.
CHANGE_RECORDING = "strata.changeRecording"
LAST_VERSION = "strata.lastVersion"
HORIZON = "strata.retentionHorizon"


class ExpiredVersionError(ValueError):
    """The requested version lies before the retention horizon."""


class SchemaMismatchError(ValueError):
    """A write's columns or types differ from the table's."""


def quote(name: str) -> str:
    """A multi-part table name as a quoted identifier."""
    return ".".join(map(quote_part, name.split(".")))


def quote_part(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace if missing, optionally stored under a given folder."""
    if spark.catalog.databaseExists(namespace):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{loc}")


def drop_namespace(spark: SparkSession, namespace: str, cascade: bool = True) -> None:
    """Drop a namespace; with cascade, its tables (and managed data) go too."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {quote(namespace)}{' CASCADE' if cascade else ''}")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    return spark.catalog.getDatabase(namespace).locationUri


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create(df: DataFrame, table: str) -> None:
    """Create a table from rows; fails if the table exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def append(df: DataFrame, table: str) -> None:
    """Add rows, keeping duplicates; creates a missing table; other columns or types fail."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        have = _shape(spark.table(table).schema)
        if _shape(df.schema) != have:
            raise SchemaMismatchError(f"append to {table}: {_shape(df.schema)} is not {have}")
        if records_changes(spark, table):
            df = _record(spark, table, df.withColumn(ch.CHANGE, F.lit("insert"))).select(df.columns)
        df.write.insertInto(table)
        return
    df.write.format("parquet").saveAsTable(table)


def overwrite(df: DataFrame, table: str, replace_schema: bool = False) -> None:
    """Replace all rows; a different schema fails unless its replacement is asked for.

    A replaced schema makes a new table, which has none of the old one's properties.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and not replace_schema:
        have = _shape(spark.table(table).schema)
        if _shape(df.schema) != have:
            raise SchemaMismatchError(f"overwrite of {table}: {_shape(df.schema)} is not {have}")
        if records_changes(spark, table):
            old = spark.table(table).withColumn(ch.CHANGE, F.lit("delete"))
            changes = _record(spark, table, old.unionByName(df.withColumn(ch.CHANGE, F.lit("insert"))))
            changes.where(F.col(ch.CHANGE) == "insert").select(df.columns).write.insertInto(table, overwrite=True)
            return
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def change(spark: SparkSession, table: str, operation: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Apply a row-level operation, such as an update or a merge, to a stored table.

    ``operation`` maps the table's rows to its new rows and their change rows. Only the change
    rows are computed; they are stored first and then tell which partitions to write anew.
    """
    apply_changes(spark, table, operation(spark.table(table))[1])


def replace_where(spark: SparkSession, table: str, batch: DataFrame, predicate: Column) -> None:
    """Swap the rows of any stored table that meet a predicate for a batch.

    Before anything is written, a batch row that doesn't meet it fails the job. A partitioned
    table rewrites only the partitions that lose or take rows.
    """
    stored, parts, folder = spark.table(table), partition_columns(spark, table), work_dir(spark, "replacement")
    batch = batch.select(stored.columns)
    batch.write.parquet(folder)
    batch = spark.read.schema(batch.schema).parquet(folder)
    if not parts or records_changes(spark, table):
        change(spark, table, lambda rows: mu.replace_where(rows, batch, predicate))
        return
    mu.assert_inside(batch, predicate)
    meets = F.coalesce(predicate, F.lit(False))
    touched = stored.where(meets).select(parts).unionByName(batch.select(parts)).distinct()
    kept = stored.where(~meets)
    emptied = null_safe_join(touched, kept.select(parts).unionByName(batch.select(parts)), parts, "left_anti")
    gone = emptied.collect()  # before the write, after which none would be found
    _insert_partitions(spark, table, null_safe_join(kept, touched, parts, "left_semi").unionByName(batch), parts)
    _drop_partitions(spark, table, gone)


def apply_changes(spark: SparkSession, table: str, changes: DataFrame) -> None:
    """Make a stored table take change rows; those of several writes come with their versions and times.

    Rows that no change row names stay as they are. A partitioned table rewrites only the
    partitions of the change rows.
    """
    if records_changes(spark, table):
        changes = _record(spark, table, changes)
    else:
        folder = work_dir(spark, "changes")
        changes.write.parquet(folder)
        changes = spark.read.schema(changes.schema).parquet(folder)
    stored, parts = spark.table(table), partition_columns(spark, table)
    columns = stored.columns
    sign = ch.change_sign(ch.CHANGE)
    gone = changes.where(sign < 0).select(columns).distinct()
    if gone.isEmpty():
        changes.where(sign > 0).select(columns).write.insertInto(table)
        return
    touched = changes.select(parts).distinct() if parts else None
    inside = null_safe_join(stored, touched, parts, "left_semi") if parts else stored
    insert = F.lit("insert").alias(ch.CHANGE)
    named = null_safe_join(inside, gone, columns, "left_semi").select("*", insert).unionByName(changes.select(*columns, ch.CHANGE))
    rows = null_safe_join(inside, gone, columns, "left_anti").unionByName(ch.snapshot(named, payload=columns))
    if not parts:
        shared_root(spark)
        rows.checkpoint().write.insertInto(table, overwrite=True)  # a table can't be overwritten while it is read
        return
    left = inside.select(*parts, F.lit(1).alias("n")).unionByName(changes.select(*parts, sign.alias("n"))).groupBy(*parts).agg(F.sum("n").alias("n"))
    emptied = left.where("n = 0").select(parts).collect()
    _insert_partitions(spark, table, rows, parts)
    _drop_partitions(spark, table, emptied)


def null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join on equal columns, null being equal to null."""
    other = right.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(columns)))
    equal = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(columns)]
    return left.join(other, equal, how)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def records_changes(spark: SparkSession, table: str) -> bool:
    return get_property(spark, table, CHANGE_RECORDING) == "true"


def changes_table(table: str) -> str:
    """The table with the change rows of another one."""
    return f"{table}_changes"


def last_version(spark: SparkSession, table: str) -> int:
    """The version of a recording table's last write, -1 before the first."""
    return int(get_property(spark, table, LAST_VERSION) or -1)


def read_changes(spark: SparkSession, table: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """The change rows of a range of versions, both ends included."""
    return ch.in_range(spark.table(changes_table(table)), start, end)


def _record(spark: SparkSession, table: str, changes: DataFrame) -> DataFrame:
    """Store the change rows of one write as the table's next version, or those of several as they are; the stored rows.

    They are written before the table itself, which takes its new rows from them, and lie
    sorted by version, so that a read of some versions skips the other files. A table has one
    writer at a time; if it dies in between, ``restore`` puts the table right.
    """
    log, before = changes_table(table), last_version(spark, table)
    if ch.VERSION not in changes.columns:
        version = max(1, before + 1)
        changes = changes.withColumn(ch.VERSION, F.lit(version).cast("bigint")).withColumn(ch.TIMESTAMP, F.current_timestamp())
        changes.select(spark.table(log).columns).write.insertInto(log)
    else:
        changes.select(spark.table(log).columns).sort(ch.VERSION).write.insertInto(log)
        version = spark.table(log).agg(F.coalesce(F.max(ch.VERSION), F.lit(before))).first()[0]
    set_property(spark, table, LAST_VERSION, str(version))
    return spark.table(log).where(F.col(ch.VERSION) > before)


def restore(spark: SparkSession, table: str) -> None:
    """Build a table anew from its change rows, after a job that wrote to it has died."""
    log = spark.table(changes_table(table))
    ch.snapshot(log, payload=spark.table(table).columns).write.insertInto(table, overwrite=True)
    set_property(spark, table, LAST_VERSION, str(log.agg(F.coalesce(F.max(ch.VERSION), F.lit(-1))).first()[0]))


def as_of(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The rows of a recording table as they were after a version."""
    oldest = int(get_property(spark, table, HORIZON) or 0)
    if version < oldest:
        raise ExpiredVersionError(f"version {version} is before the retention horizon {oldest}")
    return ch.snapshot(spark.table(changes_table(table)), version, spark.table(table).columns)


def expire_changes(spark: SparkSession, table: str, horizon: int, safety: dt.timedelta = dt.timedelta(hours=168), override: bool = False) -> None:
    """Fold all change rows up to ``horizon`` into one insert for each row of the table as it was then.

    The table as of any later version reads the same; earlier ones can't be read any more. A
    horizon less than ``safety`` before the last write needs ``override``. Streams over the
    change rows start anew afterwards, with a new checkpoint.
    """
    oldest = int(get_property(spark, table, HORIZON) or 0)
    if horizon < oldest:
        raise ValueError(f"history before version {oldest} has expired already")
    log = spark.table(changes_table(table))
    at, last = log.agg(F.max(F.when(F.col(ch.VERSION) <= horizon, F.col(ch.TIMESTAMP))), F.max(ch.TIMESTAMP)).first()
    if not override and at is not None and last - at < safety:
        raise ValueError(f"horizon {horizon} keeps less than {safety} of history; pass override=True to expire it anyway")
    folder = work_dir(spark, "retained")
    ch.retain(log, horizon).select(log.columns).sort(ch.VERSION).write.parquet(folder)
    set_property(spark, table, HORIZON, str(horizon))
    spark.read.schema(log.schema).parquet(folder).write.insertInto(changes_table(table), overwrite=True)


def stream_changes(spark: SparkSession, table: str) -> DataFrame:
    """The change rows of a table as a stream; each later write adds its own."""
    return spark.readStream.table(changes_table(table))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows under a table's schema: columns by name, missing ones null, extra ones dropped."""
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_ignore(df: DataFrame, table: str) -> None:
    """Write only if the table does not exist yet; otherwise do nothing."""
    df.write.mode("ignore").format("parquet").saveAsTable(table)


def define(
    spark: SparkSession,
    table: str,
    columns: Sequence[tuple[str, str, str]],
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partitioned_by: Sequence[str] = (),
) -> None:
    """Drop any earlier table of that name, with its change rows, and create it empty, typed and documented.

    With change recording on, its change rows can be read and streamed at once.
    """
    drop(spark, table)
    drop(spark, changes_table(table))
    cols = ", ".join(f"`{n}` {t} COMMENT '{_esc(c)}'" for n, t, c in columns)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{_esc(k)}' = '{_esc(v)}'" for k, v in properties.items()) + ")"
    com = f" COMMENT '{_esc(comment)}'" if comment else ""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {quote(table)} ({cols}) USING parquet{parts}{com}{props}")
    if records_changes(spark, table):
        payload = ", ".join(f"`{n}` {t}" for n, t, _ in columns)
        spark.sql(f"CREATE TABLE {quote(changes_table(table))} ({payload}, {ch.CHANGE} string, {ch.VERSION} bigint, {ch.TIMESTAMP} timestamp) USING parquet")


def text_literal(value: Any) -> str:
    """A value as SQL text, or null."""
    return "null" if value is None else f"'{_esc(str(value))}'"


def _esc(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def comment_table(spark: SparkSession, table: str, comment: str) -> None:
    spark.sql(f"COMMENT ON TABLE {quote(table)} IS '{_esc(comment)}'")


def comment_column(spark: SparkSession, table: str, column: str, comment: str) -> None:
    spark.sql(f"ALTER TABLE {quote(table)} ALTER COLUMN `{column}` COMMENT '{_esc(comment)}'")


def describe(spark: SparkSession, table: str) -> DataFrame:
    """Columns, types and comments as rows, in table order (no partition or detail sections)."""
    rows = spark.sql(f"DESCRIBE TABLE {quote(table)}")
    cols = spark.table(table).columns
    order = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, col_name string")
    return (
        rows.join(order, "col_name")
        .dropDuplicates(["col_name"])
        .orderBy("pos")
        .select("col_name", "data_type", F.col("comment").cast("string").alias("comment"))
    )


def register_external(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet files as a table; dropping it keeps the files."""
    spark.sql(f"CREATE TABLE {quote(table)} USING parquet LOCATION '{path}'")


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


WRITE_LOG = "write_log"


def _log_table(table: str) -> str:
    ns = table.rsplit(".", 1)[0] if "." in table else None
    return f"{ns}.{WRITE_LOG}" if ns else WRITE_LOG


def log_write(spark: SparkSession, table: str, operation: str, rows: int, batch_id: str, when: dt.datetime) -> None:
    """Record one write of a table in its namespace's log: operation, rows written, load run, time and user.

    ``version`` counts the writes of a table from 0.
    """
    log = _log_table(table)
    version = spark.table(log).where(F.col("table_name") == table).count() if spark.catalog.tableExists(log) else 0
    entry = spark.createDataFrame(
        [(table, version, operation, batch_id, rows, when)], "table_name string, version bigint, operation string, batch_id string, rows_written bigint, written_at timestamp"
    )
    append(entry.withColumn("written_by", F.current_user()), log)


def write_history(spark: SparkSession, table: str) -> DataFrame:
    """The recorded writes of a table, oldest first."""
    return spark.table(_log_table(table)).where(F.col("table_name") == F.lit(table)).orderBy("version")


def create_partitioned(df: DataFrame, table: str, partition_col: str) -> None:
    """Create a table stored in one folder per value of ``partition_col``.

    Rows are rebalanced on it first: the number of files follows the amount of
    data, and a large partition is written by several tasks.
    """
    df.hint("rebalance", partition_col).write.mode("errorifexists").format("parquet").partitionBy(partition_col).saveAsTable(table)


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str, values: Sequence) -> None:
    """Make the listed partitions hold exactly ``rows``; other partitions are not touched.

    Partitions that receive rows are rewritten with dynamic partition
    overwrite; listed partitions that receive none are dropped.  Only the
    folders of the slice are written, however large the table.  If none of
    them existed before, none can be left to drop, so ``rows`` is read once.
    """
    existed = any(spark.sql(f"SHOW PARTITIONS {quote(table)} PARTITION (`{partition_col}` = '{_esc(str(v))}')").take(1) for v in values)
    _insert_partitions(spark, table, rows, [partition_col])
    if not existed:
        return
    filled = {r[0] for r in rows.select(F.col(partition_col).cast("string")).distinct().collect()}
    for v in values:
        if str(v) not in filled:
            spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION (`{partition_col}` = '{_esc(str(v))}')")


def _insert_partitions(spark: SparkSession, table: str, rows: DataFrame, parts: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` has rows of."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.select(spark.table(table).columns).hint("rebalance", *parts).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def _drop_partitions(spark: SparkSession, table: str, parts: Sequence[Row]) -> None:
    for part in parts:
        values = ", ".join(f"`{c}` = {text_literal(v)}" for c, v in part.asDict().items())
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({values})")


def scratch_namespace(spark: SparkSession, label: str) -> str:
    """A new namespace for one run's tables, stored under the session's shared folder."""
    ns = f"strata_{label}_{run_id()[:10]}"
    ensure_namespace(spark, ns, f"{shared_root(spark)}/strata/warehouse/{ns}.db")
    return ns


def set_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ('{_esc(name)}' = '{_esc(value)}')")


def get_property(spark: SparkSession, table: str, name: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()
    found = [r["value"] for r in rows if r["key"] == name]
    return found[0] if found else None


def bucket_count(rows: int, rows_per_bucket: int = 2_000_000) -> int:
    """How many hash buckets give a few hundred MB of rows per bucket folder."""
    return max(1, -(-rows // rows_per_bucket))
