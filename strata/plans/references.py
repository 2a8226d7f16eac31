"""Broken references between the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalars import strip_space
from strata.operators import nested
from strata.plans import purchase_files as pf
from strata.session import prepare, read_table, work_dir
from strata.sources import catalog

REFERENCES = [  # table, column, table that the column refers to
    ("purchase_lines", "id_pessoa", "people"),
    ("purchase_files", "id_pessoa", "people"),
    ("sale_csv", "user_id", "people"),
    ("purchase_lines", "id_product", "products"),
    ("purchase_files", "id_product", "products"),
    ("product_suppliers", "id_product", "products"),
    ("group_members", "group_name", "group_countries"),
    ("order_commit_rows", "version", "order_commits"),
]
KEYS = {"people": "id_pessoa", "products": "id_product", "group_countries": "group_name", "order_commits": "version"}


def purchase_file_keys(files: DataFrame) -> DataFrame:
    """The buyers of all purchases and the products of all items in the valid files, each text of a path once.

    The texts are parsed once for both: a purchase gives its buyer at place 0, then its items.
    """
    texts = files.select("file_path", "payload").distinct().select(nested.json_array("payload").alias("array"))
    field = lambda record, name: strip_space(F.element_at(nested.fields(record), F.lit(name)))
    purchases = nested.explode_parsed(texts, [], pf.purchase_texts("array"), "p")
    purchases = purchases.select(field("p", "id_pessoa").alias("buyer"), pf.item_texts(F.col("p")).alias("items"))
    found = purchases.select(F.posexplode_outer(F.concat(F.array("buyer"), "items")).alias("place", "value"))
    either = lambda buyer, item: F.when(F.col("place") == 0, buyer).otherwise(item)
    return found.select(
        either("id_pessoa", "id_product").alias("column_name"), either("people", "products").alias("target_table"), either(F.col("value"), field("value", "id_product")).alias("key")
    )


def broken_references(spark: SparkSession, tables_dir: str, missing_table: str) -> DataFrame:
    """Check every reference; the missing keys, with their rows, go to ``missing_table``.

    Keys are compared as text: a number as its decimal digits, text from files without white
    space around it. They are counted before they are matched, so a key of very many rows is one.
    """
    in_files = purchase_file_keys(read_table(spark, tables_dir, "purchase_files"))

    def keys(table: str, column: str) -> DataFrame:
        key: Column = F.col(column).cast("string")
        return read_table(spark, tables_dir, table).select((strip_space(key) if table == "sale_csv" else key).alias("key"))

    names = ["column_name", "target_table", "key"]
    counted, known = in_files.groupBy(names).agg(F.count("*").alias("n")).select(F.lit("purchase_files").alias("table_name"), *names, "n"), None
    for table, column, target in REFERENCES:
        if table != "purchase_files":
            part = keys(table, column).groupBy("key").agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"), "key", "n")
            counted = counted.unionByName(part)
    for target, column in KEYS.items():
        part = read_table(spark, tables_dir, target).select(F.lit(target).alias("target_table"), F.col(column).cast("string").alias("key")).distinct()
        known = part if known is None else known.unionByName(part)
    folder = work_dir(spark, "references")
    counted.join(known.withColumn("known", F.lit(True)), ["target_table", "key"], "left").write.parquet(folder)
    checked = spark.read.parquet(folder)
    broken = F.col("key").isNotNull() & F.col("known").isNull()
    catalog.overwrite(checked.where(broken).select("table_name", "column_name", "key", F.col("n").alias("rows")), missing_table)
    rows = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name)
    found = checked.groupBy("table_name", "column_name").agg(rows(F.lit(True), "row_count"), rows(F.col("key").isNull(), "null_rows"), rows(broken, "broken_rows"), F.count_if(broken).alias("broken_keys"))
    every = spark.createDataFrame(REFERENCES, "table_name string, column_name string, target_table string")
    return every.join(found, ["table_name", "column_name"], "left").fillna(0)


def broken_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each raw table refer to a person, product, group or write that doesn't exist."""
    prepare(spark)
    return broken_references(spark, tables_dir, f"{catalog.scratch_namespace(spark, 'references')}.missing_keys")


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
def _check(table: str, column: str, target: str, source: str, key: str) -> str:
    known = f"key IN (SELECT CAST({KEYS[target]} AS VARCHAR) FROM {target} WHERE {KEYS[target]} IS NOT NULL)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE key IS NULL) AS null_rows, "
        f"COUNT(*) FILTER (WHERE NOT {known}) AS broken_rows, COUNT(DISTINCT key) FILTER (WHERE NOT {known}) AS broken_keys FROM (SELECT {key} AS key FROM {source})"
    )


def _trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


_FILE_KEYS = {"id_pessoa": ("(SELECT * FROM p WHERE json_type(pj) = 'OBJECT')", _trimmed("pj->>'id_pessoa'")), "id_product": ("i", _trimmed("ij->>'id_product'"))}
BROKEN_REFERENCES_REPORT_SQL = pf._PURCHASES.format(files="SELECT DISTINCT file_path, payload FROM purchase_files") + " UNION ALL ".join(
    _check(t, c, target, *(_FILE_KEYS[c] if t == "purchase_files" else (t, _trimmed(c) if t == "sale_csv" else f"CAST({c} AS VARCHAR)"))) for t, c, target in REFERENCES
)
