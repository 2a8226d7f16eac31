"""Purchase-line jobs: parameterised reads, enrichment joins and gold aggregates.

``purchase_lines`` is the largest table (one row per item bought) and is
skewed: one buyer holds a large share of the lines, product popularity is
heavy-tailed.  Aggregates therefore lean on partial (map-side) aggregation,
joins broadcast only dimensions whose size is checked, and filters are
written on bare columns so they reach the Parquet scan.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalars import clean_country, month_key, utc_day
from strata.operators import relational as rel
from strata.session import prepare, read_table, work_dir

LINE_COLUMNS = ["compra_id", "id_pessoa", "id_product", "compra_ts", "valor", "pais", "loaded_at"]


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw purchase lines, their seven columns."""
    prepare(spark)
    return read_table(spark, tables_dir, "purchase_lines").select(*LINE_COLUMNS)


# -- parameterised reads -------------------------------------------------------------
def purchases_by_country(spark: SparkSession, tables_dir: str, country: str = "BR") -> DataFrame:
    """Lines of one country, the parameter bound as a value."""
    return rel.where_equals(read_lines(spark, tables_dir), "pais", country)


def purchases_in_date_range(spark: SparkSession, tables_dir: str, start: str = "2022-01-01", end: str = "2022-01-02") -> DataFrame:
    """Lines bought on a day from start to end, both included."""
    return rel.where_day_between(read_lines(spark, tables_dir), "compra_ts", start, end)


def purchases_in_countries(
    spark: SparkSession, tables_dir: str, countries: str = "BR,PE", columns: str = "compra_id,valor,pais"
) -> DataFrame:
    """Chosen columns of lines whose country is in a list; both are comma-joined text."""
    df = rel.where_in(read_lines(spark, tables_dir), "pais", rel.split_list(countries))
    return df.select(*rel.split_list(columns))


REVENUE_BY_COUNTRY_QUERY = """
SELECT pais, COUNT(*) AS line_count, SUM(valor) AS total_valor
FROM {view}
WHERE compra_ts >= to_timestamp({start}, 'yyyy-MM-dd')
  AND compra_ts < to_timestamp({end}, 'yyyy-MM-dd') + INTERVAL 1 DAY
GROUP BY pais
"""


def revenue_by_country_sql(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2023-01-01",
    end: str = "2023-12-31",
    params_json: str | None = None,
) -> DataFrame:
    """Value per country over a date range, as SQL over a session view with named markers.

    The range comes either as two values or as one JSON object
    ``{"start": ..., "end": ...}``; either way it is bound, never pasted.
    """
    view = "purchase_lines_v"
    read_lines(spark, tables_dir).createOrReplaceTempView(view)
    if params_json is not None:
        query = REVENUE_BY_COUNTRY_QUERY.format(
            view=view, start="get_json_object(:params, '$.start')", end="get_json_object(:params, '$.end')"
        )
        json.loads(params_json)
        return spark.sql(query, args={"params": params_json})
    return spark.sql(REVENUE_BY_COUNTRY_QUERY.format(view=view, start=":start", end=":end"), args={"start": start, "end": end})


def first_purchase_lines(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A preview of n lines; which ones is open."""
    return read_lines(spark, tables_dir).limit(n)


def purchases_in_dollars(spark: SparkSession, tables_dir: str, rate: float = 1 / 5) -> DataFrame:
    """Buyer and amount converted to dollars at a fixed rate, tagged with the store unit."""
    df = read_lines(spark, tables_dir)
    return df.select(
        F.col("id_pessoa").alias("id_user"),
        (F.col("valor") * F.lit(rate)).alias("valor_em_dolar"),
        F.lit("loja_querida").alias("unidade"),
    )


def daily_totals_to_named_table(spark: SparkSession, tables_dir: str, table: str = "sandbox.table_name") -> DataFrame:
    """Write daily line counts and totals to a table named at run time; read it back."""
    from strata.sources import catalog

    df = read_lines(spark, tables_dir).where(F.col("compra_ts").isNotNull())
    daily = df.groupBy(utc_day("compra_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("valor").alias("total_valor")
    )
    parts = table.split(".")
    if len(parts) > 1:
        catalog.ensure_namespace(spark, parts[-2], f"{work_dir(spark, 'warehouse')}/{parts[-2]}.db")
    daily.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


# -- joins ----------------------------------------------------------------------------
def lines_with_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its buyer's name and registered country (left join on the id).

    ``people`` grows with the data, so both sides are dealt by buyer. Each task keeps its share
    of the people in memory and streams the lines past it without sorting them; adaptive
    execution splits the partitions of frequent buyers.
    """
    people = read_table(spark, tables_dir, "people").select("id_pessoa", "nome", F.col("pais").alias("pais_cadastro")).hint("shuffle_hash")
    return read_lines(spark, tables_dir).join(people, "id_pessoa", "left").select(*LINE_COLUMNS, "nome", "pais_cadastro")


def _with_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = read_table(spark, tables_dir, "product_suppliers").select("id_product", "id_fornecedor", "fornecedor_nome")
    return read_lines(spark, tables_dir).join(dim, "id_product", "left")


def lines_with_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its product's supplier(s) from the small supplier dimension."""
    return _with_supplier(spark, tables_dir).select(*LINE_COLUMNS, "id_fornecedor", "fornecedor_nome")


def customer_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer with its nation's name, joined on differently named keys."""
    prepare(spark)
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    n = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    j = c.join(n, c["c_nationkey"] == n["n_nationkey"], "inner")
    return j.select("c_custkey", "c_name", "c_nationkey", F.col("n_name").alias("country"))


# -- aggregates -------------------------------------------------------------------------
def total_by_user_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per (user, country); a user id is unique only within a country."""
    df = read_lines(spark, tables_dir)
    return df.groupBy(F.col("id_pessoa").alias("user_id"), F.col("pais").alias("country")).agg(
        F.sum("valor").alias("total_value")
    )


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: number of lines and their total value."""
    return read_lines(spark, tables_dir).groupBy("id_pessoa").agg(
        F.count(F.lit(1)).alias("compras_qt"), F.sum("valor").alias("valor_total")
    )


def purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: distinct purchases, items, distinct products, dearest item."""
    return read_lines(spark, tables_dir).groupBy("id_pessoa").agg(
        F.count_distinct("compra_id").alias("purchases"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("id_product").alias("distinct_products"),
        F.max("valor").alias("max_item_valor"),
    )


def person_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: distinct products and max, min, sum, count and mean of amounts."""
    return read_lines(spark, tables_dir).groupBy("id_pessoa").agg(
        F.count_distinct("id_product").alias("distinct_products"),
        F.max("valor").alias("max_valor"),
        F.min("valor").alias("min_valor"),
        F.sum("valor").alias("sum_valor"),
        F.count("valor").alias("count_valor"),
        F.avg("valor").alias("avg_valor"),
    )


def approx_distinct_products_per_person(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct products per buyer estimated with HyperLogLog sketches of a relative error up to ``rsd``.

    Sketches merge map-side, so a hot buyer costs one sketch per task. A sketch of few products
    lists them and only then takes its full size, so millions of small buyers fit into memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # log2 of a sketch's registers
    return read_lines(spark, tables_dir).groupBy("id_pessoa").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_product", size)).alias("approx_products")
    )


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: lines, buyers and revenue per purchase month and cleaned country."""
    df = read_lines(spark, tables_dir)
    return df.groupBy(month_key("compra_ts").alias("year_month"), clean_country("pais").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("id_pessoa").alias("buyers"),
        F.sum("valor").alias("revenue"),
    )


def supplier_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per supplier and purchase month."""
    df = _with_supplier(spark, tables_dir)
    return df.groupBy("id_fornecedor", month_key("compra_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("valor").alias("revenue")
    )


def late_lines_by_month(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per purchase month: lines, lines landing over 30 days late, and the worst delay in days."""
    df = read_lines(spark, tables_dir)
    delay = F.unix_micros("loaded_at") - F.unix_micros("compra_ts")
    day_us = 86_400 * 1_000_000
    return df.groupBy(month_key("compra_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > F.lit(late_days * day_us)).alias("late_lines"),
        F.floor(F.max(delay) / F.lit(day_us)).cast("bigint").alias("max_delay_days"),
    )


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw table of the lakehouse."""
    prepare(spark)
    names = [
        "people", "people_updates", "products", "product_suppliers", "purchase_lines",
        "purchase_files", "sale_csv", "order_feed", "group_members", "group_countries",
    ]
    counts = [
        read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return rel.union_by_name(counts)


# -- files round trips -------------------------------------------------------------------------
def purchase_lines_path_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines to a folder with no catalog entry (overwrite) and read them back."""
    from strata.session import work_dir
    from strata.sources import files

    folder = work_dir(spark, "lines-path")
    files.write_path(read_lines(spark, tables_dir), folder, mode="overwrite")
    return files.read_path(spark, folder)


def purchase_lines_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the lines as a headered CSV folder and read it back under the original types."""
    from strata.session import work_dir
    from strata.sources import files

    lines = read_lines(spark, tables_dir)
    folder = work_dir(spark, "lines-csv")
    files.export_csv(lines, folder)
    return files.read_csv_as(spark, folder, lines.schema)


FORMATS = ("parquet", "orc", "json", "csv")


def purchase_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines carried through Parquet, ORC, JSON and CSV; the same profile read back from each."""
    from strata.session import work_dir
    from strata.sources import files

    lines = read_lines(spark, tables_dir)
    root = work_dir(spark, "lines-formats")
    nulls = sum((F.col(c).isNull().cast("bigint") for c in LINE_COLUMNS), F.lit(0).cast("bigint"))
    profiles = []
    for fmt in FORMATS:
        back = files.roundtrip(lines, f"{root}/{fmt}", fmt)
        profiles.append(
            back.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(nulls).cast("bigint").alias("null_count"),
                F.sum("valor").alias("valor_sum"),
                F.count_distinct("compra_id").alias("distinct_compra_ids"),
                F.min("compra_ts").alias("min_compra_ts"),
                F.max("loaded_at").alias("max_loaded_at"),
            ).select(F.lit(fmt).alias("format"), "*")
        )
    return rel.union_by_name(profiles)


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
_UTC_MONTH = "strftime(compra_ts AT TIME ZONE 'UTC', '%Y_%m')"

PURCHASES_BY_COUNTRY_SQL = "SELECT * FROM purchase_lines WHERE pais = 'BR'"

PURCHASES_IN_DATE_RANGE_SQL = """
SELECT * FROM purchase_lines
WHERE compra_ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND compra_ts < TIMESTAMPTZ '2022-01-03 00:00:00+00'
"""

PURCHASES_IN_COUNTRIES_SQL = "SELECT compra_id, valor, pais FROM purchase_lines WHERE pais IN ('BR', 'PE')"

REVENUE_BY_COUNTRY_SQL = """
SELECT pais, COUNT(*) AS line_count, SUM(valor) AS total_valor
FROM purchase_lines
WHERE compra_ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND compra_ts < TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY pais
"""

DAILY_TOTALS_SQL = """
SELECT strftime(compra_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, COUNT(*) AS line_count, SUM(valor) AS total_valor
FROM purchase_lines WHERE compra_ts IS NOT NULL GROUP BY 1
"""

PURCHASES_IN_DOLLARS_SQL = """
SELECT id_pessoa AS id_user, valor * 0.2 AS valor_em_dolar, 'loja_querida' AS unidade FROM purchase_lines
"""

LINES_WITH_BUYER_SQL = """
SELECT l.*, p.nome, p.pais AS pais_cadastro
FROM purchase_lines l LEFT JOIN people p ON l.id_pessoa = p.id_pessoa
"""

LINES_WITH_SUPPLIER_SQL = """
SELECT l.*, s.id_fornecedor, s.fornecedor_nome
FROM purchase_lines l LEFT JOIN product_suppliers s ON l.id_product = s.id_product
"""

CUSTOMER_NATION_SQL = """
SELECT c.c_custkey, c.c_name, c.c_nationkey, n.n_name AS country
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in [
        "people", "people_updates", "products", "product_suppliers", "purchase_lines",
        "purchase_files", "sale_csv", "order_feed", "group_members", "group_countries",
    ]
)

TOTAL_BY_USER_COUNTRY_SQL = """
SELECT id_pessoa AS user_id, pais AS country, SUM(valor) AS total_value FROM purchase_lines GROUP BY 1, 2
"""

CUSTOMER_TOTALS_SQL = """
SELECT id_pessoa, COUNT(*) AS compras_qt, SUM(valor) AS valor_total FROM purchase_lines GROUP BY 1
"""

PURCHASE_PROFILE_SQL = """
SELECT id_pessoa, COUNT(DISTINCT compra_id) AS purchases, COUNT(*) AS items,
       COUNT(DISTINCT id_product) AS distinct_products, MAX(valor) AS max_item_valor
FROM purchase_lines GROUP BY 1
"""

PERSON_VALUE_SUMMARY_SQL = """
SELECT id_pessoa, COUNT(DISTINCT id_product) AS distinct_products, MAX(valor) AS max_valor, MIN(valor) AS min_valor,
       SUM(valor) AS sum_valor, COUNT(valor) AS count_valor, AVG(valor) AS avg_valor
FROM purchase_lines GROUP BY 1
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT {_UTC_MONTH} AS year_month,
       CASE WHEN upper(regexp_replace(pais, '^\\s+|\\s+$', '', 'g')) IN ('NONE', '') THEN NULL
            ELSE upper(regexp_replace(pais, '^\\s+|\\s+$', '', 'g')) END AS country,
       COUNT(*) AS lines, COUNT(DISTINCT id_pessoa) AS buyers, SUM(valor) AS revenue
FROM purchase_lines GROUP BY 1, 2
"""

SUPPLIER_MONTHLY_REVENUE_SQL = f"""
SELECT s.id_fornecedor, {_UTC_MONTH} AS year_month, COUNT(*) AS lines, SUM(valor) AS revenue
FROM purchase_lines l LEFT JOIN product_suppliers s ON l.id_product = s.id_product
GROUP BY 1, 2
"""

LATE_LINES_BY_MONTH_SQL = f"""
SELECT {_UTC_MONTH} AS year_month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(compra_ts) > CAST(2592000000000 AS BIGINT)) AS late_lines,
       CAST(floor(MAX(epoch_us(loaded_at) - epoch_us(compra_ts)) / 86400000000) AS BIGINT) AS max_delay_days
FROM purchase_lines GROUP BY 1
"""

PURCHASE_LINES_SQL = "SELECT * FROM purchase_lines"

PURCHASE_FORMAT_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fmt}' AS format, COUNT(*) AS row_count,
       CAST(SUM((compra_id IS NULL)::INT + (id_pessoa IS NULL)::INT + (id_product IS NULL)::INT + (compra_ts IS NULL)::INT
            + (valor IS NULL)::INT + (pais IS NULL)::INT + (loaded_at IS NULL)::INT) AS BIGINT) AS null_count,
       SUM(valor) AS valor_sum, COUNT(DISTINCT compra_id) AS distinct_compra_ids,
       MIN(compra_ts) AS min_compra_ts, MAX(loaded_at) AS max_loaded_at
FROM purchase_lines"""
    for fmt in FORMATS
)
