"""Sales jobs: raw CSV rows from landing files to bronze, typed silver and gold totals.

``sale_csv`` holds the rows of landed sales CSV files, every field as text,
identified by (file_name, line_no).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleaning
from strata.operators import relational as rel
from strata.operators.synthetic import indexed
from strata.session import prepare, read_table, run_id, shared_root, work_dir
from strata.sources import catalog, files

RAW_COLUMNS = ["file_name", "line_no", "id", "user_id", "product_id", "product_qt", "value", "country"]
DATA_COLUMNS = ["id", "user_id", "product_id", "product_qt", "value", "country"]
SILVER_TYPES = {"id": "bigint", "user_id": "bigint", "product_id": "bigint", "product_qt": "bigint", "value": "decimal(18,2)"}
TYPED_READ_TYPES = {"id": "bigint", "user_id": "bigint", "product_id": "int", "product_qt": "int", "value": "decimal(18,2)"}
WRITE_HISTORY = "table_name string, version bigint, operation string, run int, rows_written bigint, written_at timestamp, written_by string"
SILVER_COMMENTS = {
    "id": "Sale id; repeats are kept",
    "user_id": "Buyer, a people id",
    "product_id": "Product code",
    "product_qt": "Quantity sold",
    "value": "Quantity times unit price",
    "country": "Country code as landed; the text None is null",
    "input_file_path": "File the row was read from",
    "ingestion_ts": "Time of the load run",
    "batch_id": "Load run id",
    "data_source": "Source system of the load",
}


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales rows as landed from CSV, every field as text."""
    prepare(spark)
    return read_table(spark, tables_dir, "sale_csv").select(*RAW_COLUMNS)


# -- row-level cleaning -----------------------------------------------------------------
def sale_sentinel_to_null(
    spark: SparkSession, tables_dir: str, sentinel: str = "None", columns: tuple[str, ...] = ("country", "value")
) -> DataFrame:
    """Raw sales with the sentinel text turned into null in chosen columns."""
    return cleaning.sentinel_to_null(read_sales(spark, tables_dir), sentinel, columns)


def sale_load_date(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Raw sales stamped with the load day."""
    return cleaning.with_load_date(read_sales(spark, tables_dir), day)


def sale_dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One arbitrary whole raw row per sale id."""
    return rel.one_per_key(read_sales(spark, tables_dir), ["id"])


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Typed, cleaned sales: 'None' country to null, lenient numbers, lineage kept."""
    clean = cleaning.sentinel_to_null(bronze, "None", ["country"])
    return cleaning.cast_text(clean, SILVER_TYPES)


def sale_country_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: sales, quantity and value per country and product from the silver rows."""
    silver = silver_rows(read_sales(spark, tables_dir).select(*DATA_COLUMNS))
    return silver.groupBy("country", "product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("product_qt"), F.lit(0)).cast("bigint").alias("quantity"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"),
    )


# -- landing and reading CSV files ------------------------------------------------------------
def land_sales(sales: DataFrame, root: str) -> int:
    """Write sales rows as headered CSV files, one per file_name, in line order."""
    return files.land_named_csv(sales, root, "file_name", DATA_COLUMNS, order_by=["line_no"])


def file_batches(sales: DataFrame, batches: int) -> DataFrame:
    """Assign each file_name a batch number, contiguous in file_name order.

    Range partitioning of the distinct names (sampled boundaries, no single
    task sorting them all) gives the contiguous ranges; the assignment is
    checkpointed so every batch sees the same one.
    """
    shared_root(sales.sparkSession)
    names = sales.select("file_name").distinct().repartitionByRange(batches, "file_name")
    return names.select("file_name", F.spark_partition_id().alias("_batch")).checkpoint()


def sale_csv_landing(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Land sales files batch after batch into one folder; read the folder back as text."""
    sales = read_sales(spark, tables_dir)
    root = work_dir(spark, "sales-landing")
    tagged = rel.join_null_safe(sales, file_batches(sales, batches), "file_name")
    for b in range(batches):
        land_sales(tagged.where(F.col("_batch") == b).drop("_batch"), root)
    return files.read_csv_raw(spark, root).select(*DATA_COLUMNS)


def _landed(spark: SparkSession, tables_dir: str) -> str:
    root = work_dir(spark, "sales-files")
    land_sales(read_sales(spark, tables_dir), root)
    return root


def sale_csv_raw_read(spark: SparkSession, tables_dir: str, pattern: str = "") -> DataFrame:
    """Read the landed sales files, all or those matched by a glob, with all columns as text."""
    root = _landed(spark, tables_dir)
    return files.read_csv_raw(spark, f"{root}/{pattern}")


def sale_csv_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the landed sales folder under a declared schema, headers checked by name."""
    root = _landed(spark, tables_dir)
    raw = files.read_csv_checked(spark, root, DATA_COLUMNS)
    return cleaning.cast_text(raw, TYPED_READ_TYPES)


# -- bronze and silver tables ----------------------------------------------------------------
def log_table_write(spark: SparkSession, table: str, existed: bool, operation: str, rows: int, batch_id: str) -> None:
    """Log a write with the time it was made; a table's first one is its creation."""
    catalog.log_write(spark, table, operation if existed else "CREATE", rows, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def load_sales_bronze(spark: SparkSession, folder_glob: str, table: str, data_source: str, batch_id: str, now: dt.datetime) -> None:
    """Append the landed files' raw text rows, with lineage, to the bronze table."""
    raw = files.read_csv_checked(spark, folder_glob, DATA_COLUMNS, file_col="input_file_path")
    stamped = cleaning.with_lineage(raw, data_source, batch_id, now)
    existed = spark.catalog.tableExists(table)
    catalog.append(stamped, table)
    log_table_write(spark, table, existed, "APPEND", spark.table(table).where(F.col("batch_id") == batch_id).count(), batch_id)


def publish_sales_silver(spark: SparkSession, bronze_table: str, silver_table: str, batch_id: str, now: dt.datetime) -> None:
    """Typed, cleaned and documented silver sales, rebuilt from bronze."""
    silver = silver_rows(spark.table(bronze_table))
    existed = spark.catalog.tableExists(silver_table)
    catalog.overwrite(silver, silver_table, replace_schema=True)
    catalog.comment_table(spark, silver_table, "Sales, typed and cleaned from the bronze landing rows")
    for col, text in SILVER_COMMENTS.items():
        catalog.comment_column(spark, silver_table, col, text)
    log_table_write(spark, silver_table, existed, "OVERWRITE", spark.table(silver_table).count(), batch_id)


def sales_silver_write_history(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """The writes that several runs of the sales load leave in its log, with the number of the run.

    New files arrive for every run in turn; a run without files writes nothing.
    """
    sales = read_sales(spark, tables_dir)
    arrivals = rel.join_null_safe(sales, indexed(sales.select("file_name").distinct(), "file_name"), "file_name")
    root, ns = work_dir(spark, "sales-runs"), catalog.scratch_namespace(spark, "salesruns")
    bronze, silver = f"{ns}.sales_bronze", f"{ns}.sales_silver"
    batches = []
    for run in range(runs):
        batch, now, folder = run_id(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), f"{root}/landing/run={run}"
        if land_sales(arrivals.where(F.col("_idx") % runs == run), folder):
            load_sales_bronze(spark, folder, bronze, "sales_csv", batch, now)
            publish_sales_silver(spark, bronze, silver, batch, now)
            batches.append((batch, run + 1))
    if not batches:
        return spark.createDataFrame([], WRITE_HISTORY)
    log = catalog.write_history(spark, bronze).unionByName(catalog.write_history(spark, silver))
    named = log.join(F.broadcast(spark.createDataFrame(batches, "batch_id string, run int")), "batch_id")  # one row a run
    return named.select(F.when(F.col("table_name") == bronze, "bronze").otherwise("silver").alias("table_name"), "version", "operation", "run", "rows_written", "written_at", "written_by")


def csv_sales_to_silver(spark: SparkSession, tables_dir: str, data_source: str = "sales_csv") -> DataFrame:
    """Land sales CSV files, append them raw to bronze with lineage, publish typed silver."""
    sales = read_sales(spark, tables_dir)
    root = work_dir(spark, "sales-pipeline")
    land_sales(sales, f"{root}/landing")
    ns = catalog.scratch_namespace(spark, "sales")
    batch, now = run_id(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load_sales_bronze(spark, f"{root}/landing", f"{ns}.sales_bronze", data_source, batch, now)
    publish_sales_silver(spark, f"{ns}.sales_bronze", f"{ns}.sales_silver", batch, now)
    return spark.table(f"{ns}.sales_silver")


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
def _whole(col: str, typ: str = "BIGINT") -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END"


def _money(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END"


SALE_SENTINEL_TO_NULL_SQL = """
SELECT file_name, line_no, id, user_id, product_id, product_qt,
       CASE WHEN value = 'None' THEN NULL ELSE value END AS value,
       CASE WHEN country = 'None' THEN NULL ELSE country END AS country
FROM sale_csv
"""

SALE_LOAD_DATE_SQL = "SELECT *, strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d') AS load_date FROM sale_csv"

SALE_COUNTRY_PRODUCT_TOTALS_SQL = f"""
SELECT CASE WHEN country = 'None' THEN NULL ELSE country END AS country, {_whole('product_id')} AS product_id,
       COUNT(*) AS sales, CAST(COALESCE(SUM({_whole('product_qt')}), 0) AS BIGINT) AS quantity,
       CAST(SUM({_money('value')}) AS DECIMAL(38,2)) AS total_value
FROM sale_csv GROUP BY 1, 2
"""

SALE_CSV_TYPED_READ_SQL = f"""
SELECT {_whole('id')} AS id, {_whole('user_id')} AS user_id, {_whole('product_id', 'INTEGER')} AS product_id,
       {_whole('product_qt', 'INTEGER')} AS product_qt, {_money('value')} AS value, country
FROM sale_csv
"""

# An empty text field reads back from CSV as null.
SALE_CSV_RAW_SQL = """
SELECT NULLIF(id, '') AS id, NULLIF(user_id, '') AS user_id, NULLIF(product_id, '') AS product_id,
       NULLIF(product_qt, '') AS product_qt, NULLIF(value, '') AS value, NULLIF(country, '') AS country
FROM sale_csv
"""

SALE_CSV_SQL = "SELECT * FROM sale_csv"
