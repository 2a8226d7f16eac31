"""Landed purchase files: whole-text reads, typed parsing, flattening to item rows,
schema inference and drift, bronze and silver tables, and the gold buyer profile.

``purchase_files`` holds one row per file landing: its path, whole text
(a JSON array of purchases, each with an item array ``compras``), landing
time and source.  A path may land twice; some files are malformed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import cleaning
from strata.operators import mutations as mu
from strata.operators import nested
from strata.operators import relational as rel
from strata.session import prepare, read_table, run_id, work_dir
from strata.sources import catalog, files

SILVER_COLUMNS = [
    "compra_id", "id_pessoa", "nome", "endereco", "item_position", "id_product", "nome_do_produto", "preco", "peso",
]
LINEAGE = ["input_file_path", "ingestion_ts", "batch_id", "data_source"]


def read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw purchase file landings: path, text, landing time, source."""
    prepare(spark)
    return read_table(spark, tables_dir, "purchase_files").select("file_path", "payload", "landed_at", "data_source")


def distinct_files(files_df: DataFrame) -> DataFrame:
    """One row per file path (a re-landed path counts once): its latest text, its first landing time."""
    return files_df.groupBy("file_path").agg(
        F.max_by("payload", "landed_at").alias("payload"),
        F.min("landed_at").alias("landed_at"),
        F.min_by("data_source", "landed_at").alias("data_source"),
    )


def first_landings(files_df: DataFrame) -> DataFrame:
    """One row per file path as a stream takes it: the text and source of its first landing, later ones are never read."""
    return files_df.groupBy("file_path").agg(
        F.min_by(F.struct("payload", "data_source"), F.struct("landed_at", "payload")).alias("first"), F.min("landed_at").alias("landed_at")
    ).select("file_path", "first.payload", "landed_at", "first.data_source")


def _ascii_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"endereço": "endereco", "preço": "preco"})


def silver_items(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Item rows with 0-based positions from parsed purchase files (empty baskets give none).

    Each carries the columns ``keep`` of its file.
    """
    parsed = files_df.select(*keep, nested.parse_purchases("payload").alias("purchases"))
    purchases = nested.explode_purchases(parsed, keep=keep)
    items = nested.explode_items(purchases, keep=[*keep, *nested.PURCHASE_FIELDS], with_position=True)
    return _ascii_names(items)


# -- parsing and flattening ---------------------------------------------------------------------
def parse_purchase_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing's text parsed into typed nested purchases (malformed text gives null)."""
    df = read_files(spark, tables_dir)
    return df.select("file_path", "landed_at", nested.parse_purchases("payload").alias("purchases"))


def explode_purchase_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every landing's purchases, purchase fields carried along."""
    parsed = parse_purchase_json(spark, tables_dir)
    purchases = nested.explode_purchases(parsed, keep=["file_path"])
    items = nested.explode_items(purchases, keep=["file_path", *nested.PURCHASE_FIELDS])
    return _ascii_names(items)


def purchase_items_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with positions; a purchase without items stays as one row of nulls."""
    df = distinct_files(read_files(spark, tables_dir))
    parsed = df.select("file_path", nested.parse_purchases("payload").alias("purchases"))
    purchases = nested.explode_purchases(parsed, keep=["file_path"])
    items = nested.explode_items(
        purchases, keep=["file_path", "compra_id", "id_pessoa"], with_position=True, keep_empty=True
    )
    return _ascii_names(items)


def item_rows_from_text(texts: DataFrame, text_col: str) -> DataFrame:
    """Rows of a one-level JSON item array held as text; order and repeats kept."""
    one = nested.explode_parsed(texts, [], nested.items_from_json_array(text_col), "_i")
    return _ascii_names(one.select(*[F.col("_i")[f].alias(f) for f in nested.ITEM_FIELDS]))


def flatten_purchases_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows from schemaless values, fields chosen by JSON path and type."""
    df = distinct_files(read_files(spark, tables_dir))
    text = [(f, "string") for f in nested.PURCHASE_FIELDS]
    item = [("id_product", "string"), ("nome_do_produto", "string"), ("preço", "decimal(18,2)"), ("peso", "decimal(18,3)")]
    out = nested.flatten_by_paths(df, "payload", ["file_path"], text, "compras", item)
    return _ascii_names(out).select("file_path", *SILVER_COLUMNS)


# -- landing and reading files ----------------------------------------------------------------
def land_purchase_files(files_df: DataFrame, root: str) -> int:
    """Write each distinct path's text as a file under root (latest landing wins)."""
    return files.land_named_text(files_df, root, "file_path", "payload", latest_by="landed_at")


def purchase_text_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files read back whole, with paths relative to the landing root."""
    root = work_dir(spark, "purchase-landing")
    land_purchase_files(read_files(spark, tables_dir), root)
    return files.read_whole_text(spark, root)


def schema_rows(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame(nested.leaf_paths(schema), "path string, data_type string")


def purchase_json_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf field paths and types of all landed purchase files, inferred by Spark."""
    root = work_dir(spark, "purchase-infer")
    land_purchase_files(read_files(spark, tables_dir), root)
    return schema_rows(spark, nested.infer_json_schema(spark, root))


# -- bronze, silver, gold -------------------------------------------------------------------------
def load_bronze(spark: SparkSession, landing: str, table: str, data_source: str, batch_id: str, now: dt.datetime) -> None:
    """Append one raw text row per landed file not loaded before, with lineage."""
    raw = files.read_whole_text(spark, landing).withColumnRenamed("file_path", "input_file_path")
    if spark.catalog.tableExists(table):
        raw = raw.join(spark.table(table).select("input_file_path"), "input_file_path", "left_anti")
    stamped = cleaning.with_lineage(raw, data_source, batch_id, now)
    catalog.append(stamped.select("value", *LINEAGE), table)


BUCKET = "_bucket"


def purchase_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("compra_id")), F.lit(buckets)).cast("int")


def merge_silver(
    spark: SparkSession, bronze_table: str, silver_table: str, batch_id: str | None = None, buckets: int | None = None
) -> None:
    """Flatten bronze rows (those of one load run when ``batch_id`` is given) and merge
    them into silver on (compra_id, item_position).

    The first run creates silver, stored in folders by a hash bucket of
    ``compra_id``; later runs upsert, so files loaded again add and change
    nothing.  Usually every incoming key is new (bronze drops files loaded
    before) and the merge is an append; otherwise only the buckets of the
    incoming purchases are read, merged and rewritten.
    """
    bronze = spark.table(bronze_table)
    if batch_id is not None:
        bronze = bronze.where(F.col("batch_id") == F.lit(batch_id))
    bronze = bronze.dropDuplicates(["input_file_path"])
    rows = silver_items(bronze.withColumnRenamed("value", "payload"), LINEAGE).select(*SILVER_COLUMNS, *LINEAGE)
    rows = rel.latest_per_key(rows, ["compra_id", "item_position"], "input_file_path")
    stage = work_dir(spark, "silver-rows")
    rows.write.parquet(stage)
    rows = spark.read.parquet(stage)
    if not spark.catalog.tableExists(silver_table):
        n = buckets or catalog.bucket_count(rows.count())
        catalog.create_partitioned(rows.withColumn(BUCKET, purchase_bucket(n)), silver_table, BUCKET)
        catalog.set_property(spark, silver_table, "strata.buckets", str(n))
        return
    n = int(catalog.get_property(spark, silver_table, "strata.buckets"))
    rows = rows.withColumn(BUCKET, purchase_bucket(n))
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    current = spark.table(silver_table).where(F.col(BUCKET).isin(touched))
    keys = current.select(F.col("compra_id").alias("_c"), F.col("item_position").alias("_p"))
    hits = rows.join(keys, F.col("compra_id").eqNullSafe(F.col("_c")) & (F.col("item_position") == F.col("_p")), "left_semi")
    if not hits.limit(1).collect():
        rows.select(*spark.table(silver_table).columns).hint("rebalance", BUCKET).write.mode("append").insertInto(silver_table)
        return
    data = [*SILVER_COLUMNS, *LINEAGE]
    state, _ = mu.merge_upsert(current.select(*data), rows.select(*data), ["compra_id", "item_position"], null_safe=True)
    merged = work_dir(spark, "silver-merge")
    state.withColumn(BUCKET, purchase_bucket(n)).write.parquet(merged)
    catalog.replace_partitions(spark, silver_table, spark.read.parquet(merged), BUCKET, touched)


def json_purchases_to_silver(spark: SparkSession, tables_dir: str, data_source: str = "purchase_json") -> DataFrame:
    """Land purchase files, load new ones raw to bronze, flatten and merge into silver."""
    df = read_files(spark, tables_dir)
    root = work_dir(spark, "purchase-pipeline")
    land_purchase_files(df, f"{root}/landing")
    ns = catalog.scratch_namespace(spark, "purchases")
    batch, now = run_id(), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    load_bronze(spark, f"{root}/landing", f"{ns}.purchases_bronze", data_source, batch, now)
    merge_silver(spark, f"{ns}.purchases_bronze", f"{ns}.purchases_silver", batch)
    return spark.table(f"{ns}.purchases_silver").select(*SILVER_COLUMNS, *LINEAGE)


def buyer_profile(silver: DataFrame) -> DataFrame:
    """Per buyer (id as text): distinct purchases, items, distinct products, dearest price."""
    return silver.groupBy("id_pessoa").agg(
        F.count_distinct("compra_id").alias("distinct_purchases"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("id_product").alias("distinct_products"),
        F.max("preco").alias("max_item_price"),
    )


def gold_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the gold buyer profile from the silver table by a full, schema-checked overwrite."""
    silver = json_purchases_to_silver(spark, tables_dir)
    ns = catalog.scratch_namespace(spark, "gold")
    table = f"{ns}.purchase_profile"
    catalog.overwrite(buyer_profile(silver), table)
    return spark.table(table)


# -- accounting for landed files -------------------------------------------------------------------
def purchase_texts(array: str) -> Column:
    """The purchases in a file's compact JSON array, each as JSON text."""
    return F.coalesce(nested.objects(F.col(array)), F.array().cast("array<string>"))


def item_texts(purchase: Column) -> Column:
    """The items of a purchase's basket, each as JSON text; none if the basket is missing, null or no array."""
    return F.coalesce(nested.elements(nested.nested_array(purchase, "compras")), F.array().cast("array<string>"))


def purchase_file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every landed file holds, how often it landed and whether its text changed; malformed files go to quarantine.

    Files are checked and counted where they are read, so only their digests are shuffled.
    """
    df = read_files(spark, tables_dir)
    arrays = df.select("file_path", "landed_at", F.sha2("payload", 256).alias("payload_sha256"), nested.json_array("payload").alias("array"))
    sizes = F.transform(purchase_texts("array"), lambda p: F.size(item_texts(p)))
    counted = arrays.select("file_path", "landed_at", "payload_sha256", F.col("array").isNull().alias("malformed"), sizes.alias("sizes"))
    counted = counted.select(
        "file_path", "landed_at", "payload_sha256", "malformed", F.size("sizes").cast("long").alias("purchases"),
        F.size(F.filter("sizes", lambda n: n == 0)).cast("long").alias("empty_purchases"), F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n).alias("items"),
    )
    same = ["malformed", "purchases", "empty_purchases", "items"]  # for one text
    files_ = counted.groupBy("file_path", "payload_sha256").agg(F.count("*").alias("landings"), F.min("landed_at").alias("first_landed_at"), *(F.first(c).alias(c) for c in same))
    changed = F.count("*").over(Window.partitionBy("file_path")) > 1
    table = f"{catalog.scratch_namespace(spark, 'report')}.purchase_files_quarantine"
    malformed = df.where(nested.json_array("payload").isNull())
    catalog.overwrite(malformed.groupBy("file_path", "payload").agg(F.min("landed_at").alias("first_landed_at")), table)
    return files_.select("file_path", "payload_sha256", "landings", "first_landed_at", changed.alias("path_changed"), *same)


# -- landing purchases from the purchase lines -------------------------------------------------
def purchase_json_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land purchases from the purchase lines as daily one-line JSON array files; read them back."""
    from strata.plans.purchases import read_lines

    root = work_dir(spark, "purchase-json-landing")
    land_daily_documents(read_lines(spark, tables_dir), root)
    return read_daily_documents(spark, root)


DOC_SCHEMA = (
    "array<struct<compra_id:string,id_pessoa:bigint,compra_ts:timestamp,pais:string,"
    "compras:array<struct<id_product:bigint,valor:double>>>>"
)


def land_daily_documents(lines: DataFrame, root: str) -> int:
    """One file per UTC day of purchase, ``<root>/<yyyy-MM-dd>.json``: one line, a JSON array
    of purchase documents, each with its lines (repeats included) as ``compras``.

    Documents are built per purchase (a shuffle on compra_id, so a purchase's
    lines meet once), serialised to JSON text, then streamed per day into the
    day's file in sorted order.
    """
    docs = lines.groupBy("compra_id").agg(
        F.max("id_pessoa").alias("id_pessoa"),
        F.min("compra_ts").alias("compra_ts"),
        F.max("pais").alias("pais"),
        F.collect_list(F.struct("id_product", "valor")).alias("compras"),
    )
    docs = docs.select(
        F.coalesce(F.date_format("compra_ts", "yyyy-MM-dd"), F.lit("undated")).alias("day"),
        F.to_json(F.struct("compra_id", "id_pessoa", "compra_ts", "pais", "compras"), {"ignoreNullFields": "false"}).alias("doc"),
    )
    return files.land_json_arrays(docs, root, "day", "doc")


def read_daily_documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed daily files read back: one row per purchase document with its day."""
    text = spark.read.text(f"{root}/*.json").select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1).alias("day"), "value"
    )
    docs = nested.explode_parsed(text, ["day"], F.from_json("value", DOC_SCHEMA), "d")
    valor = F.aggregate(
        F.col("d.compras"),
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x["valor"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x["valor"]),
    )
    return docs.select(
        "day",
        F.col("d.compra_id").alias("compra_id"),
        F.col("d.id_pessoa").alias("id_pessoa"),
        F.size("d.compras").cast("bigint").alias("item_count"),
        valor.alias("valor_total"),
    )


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
def _dec(expr: str, p: int, s: int) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"


_PURCHASES = """
WITH f AS ({files}),
p AS (
  SELECT file_path, unnest(CAST(CAST(payload AS JSON) AS JSON[])) AS pj
  FROM f WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY'
),
i AS (
  SELECT file_path, pj,
         unnest(CAST(pj->'compras' AS JSON[])) AS ij,
         unnest(generate_series(0, CAST(json_array_length(pj->'compras') AS BIGINT) - 1)) AS item_position
  FROM p WHERE json_type(pj->'compras') = 'ARRAY'
)
"""

PRICE_FIELD = "ij->>'preço'"
WEIGHT_FIELD = "ij->>'peso'"
FIRST_FILES = "SELECT file_path, arg_min(payload, (landed_at, payload)) AS payload FROM purchase_files GROUP BY file_path"
_DISTINCT_FILES = "SELECT file_path, arg_max(payload, landed_at) AS payload FROM purchase_files GROUP BY file_path"


def _item_cols(p: int, s: int, weight_scale: int) -> str:
    return (
        "ij->>'id_product' AS id_product, ij->>'nome_do_produto' AS nome_do_produto, "
        f"{_dec(PRICE_FIELD, p, s)} AS preco, "
        f"{_dec(WEIGHT_FIELD, p, weight_scale)} AS peso"
    )


EXPLODE_PURCHASE_ITEMS_SQL = _PURCHASES.format(files="SELECT file_path, payload FROM purchase_files") + f"""
SELECT file_path, pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa, pj->>'nome' AS nome,
       pj->>'endereço' AS endereco, {_item_cols(16, 2, 2)}
FROM i
"""

FLATTEN_PURCHASES_BY_VARIANT_SQL = _PURCHASES.format(files=_DISTINCT_FILES) + f"""
SELECT file_path, pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa, pj->>'nome' AS nome,
       pj->>'endereço' AS endereco, CAST(item_position AS INTEGER) AS item_position, {_item_cols(18, 2, 3)}
FROM i
"""

PURCHASE_ITEMS_KEEP_EMPTY_SQL = _PURCHASES.format(files=_DISTINCT_FILES) + f"""
SELECT file_path, pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa,
       CAST(item_position AS INTEGER) AS item_position, {_item_cols(16, 2, 2)}
FROM i
UNION ALL
SELECT file_path, pj->>'compra_id', pj->>'id_pessoa', NULL, NULL, NULL, NULL, NULL
FROM p WHERE json_type(pj->'compras') IS DISTINCT FROM 'ARRAY' OR json_array_length(pj->'compras') = 0
"""

GOLD_PURCHASE_PROFILE_SQL = _PURCHASES.format(files=_DISTINCT_FILES) + f"""
, every AS (
  SELECT file_path, pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa, pj->>'nome' AS nome,
         pj->>'endereço' AS endereco, item_position, {_item_cols(16, 2, 2)}
  FROM i
),
items AS (
  SELECT * FROM every
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY compra_id, item_position
    ORDER BY file_path DESC NULLS LAST, id_pessoa DESC NULLS LAST, nome DESC NULLS LAST, endereco DESC NULLS LAST,
             id_product DESC NULLS LAST, nome_do_produto DESC NULLS LAST, preco DESC NULLS LAST
  ) = 1
)
SELECT id_pessoa, COUNT(DISTINCT compra_id) AS distinct_purchases, COUNT(*) AS item_count,
       COUNT(DISTINCT id_product) AS distinct_products, MAX(preco) AS max_item_price
FROM items GROUP BY id_pessoa
"""

STREAM_PURCHASES_TO_SILVER_SQL = _PURCHASES.format(files=FIRST_FILES) + f"""
, items AS (
  SELECT pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa, pj->>'nome' AS nome,
         pj->>'endereço' AS endereco, CAST(item_position AS INTEGER) AS item_position, {_item_cols(16, 2, 2)}
  FROM i
)
SELECT items.*, s.id_fornecedor
FROM items LEFT JOIN product_suppliers s
  ON s.id_product = CASE WHEN regexp_full_match(regexp_replace(items.id_product, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                         THEN TRY_CAST(regexp_replace(items.id_product, '^\\s+|\\s+$', '', 'g') AS BIGINT) END
"""

PURCHASE_TEXT_READ_SQL = "SELECT file_path, arg_max(payload, landed_at) AS value FROM purchase_files GROUP BY file_path"

PURCHASE_JSON_LANDING_SQL = """
SELECT strftime(MIN(compra_ts) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, compra_id, MAX(id_pessoa) AS id_pessoa,
       COUNT(*) AS item_count, SUM(valor) AS valor_total
FROM purchase_lines GROUP BY compra_id
"""

PURCHASE_FILE_LOAD_REPORT_SQL = """
WITH f AS (SELECT file_path, payload, COUNT(*) AS landings, MIN(landed_at) AS first_landed_at FROM purchase_files GROUP BY 1, 2),
v AS (SELECT *, COALESCE(json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY', FALSE) AS ok FROM f),
p AS (SELECT file_path, payload, unnest(CAST(CAST(payload AS JSON) AS JSON[])) AS pj FROM v WHERE ok),
n AS (SELECT file_path, payload, COUNT(*) AS purchases,
             COUNT(*) FILTER (WHERE json_type(pj->'compras') IS DISTINCT FROM 'ARRAY' OR json_array_length(pj->'compras') = 0) AS empty_purchases,
             CAST(COALESCE(SUM(json_array_length(pj->'compras')) FILTER (WHERE json_type(pj->'compras') = 'ARRAY'), 0) AS BIGINT) AS items
      FROM p WHERE json_type(pj) = 'OBJECT' GROUP BY 1, 2)
SELECT v.file_path, sha256(v.payload) AS payload_sha256, landings, first_landed_at, COUNT(*) OVER (PARTITION BY v.file_path) > 1 AS path_changed,
       NOT ok AS malformed, COALESCE(purchases, 0) AS purchases, COALESCE(empty_purchases, 0) AS empty_purchases, COALESCE(items, 0) AS items
FROM v LEFT JOIN n USING (file_path, payload)
"""

STREAM_PURCHASES_EVOLVING_BRONZE_SQL = _PURCHASES.format(files=FIRST_FILES) + """
SELECT pj->>'compra_id' AS compra_id, pj->>'id_pessoa' AS id_pessoa, pj->>'nome' AS nome, pj->>'endereço' AS endereco, pj->>'cupom' AS cupom,
       pj->>'compras' AS compras, file_path AS input_file_path
FROM p
"""
