"""Seeded synthetic tables drawn from the people and products tables.

Every draw is a hash of (seed, row number, field) -- ``xxhash64`` -- so the
same parameters give the same rows however Spark splits the work.  Rows of
a source table are picked by a dense 0-based index computed without a
single-partition window (see ``indexed``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def draw(seed: int, *parts, modulo: int | Column) -> Column:
    """A uniform whole number in [0, modulo) from a hash of the seed and the given parts."""
    h = F.xxhash64(F.lit(seed), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    m = modulo if isinstance(modulo, Column) else F.lit(modulo)
    return F.pmod(h, m.cast("bigint"))


def uuid_text(seed: int, row: Column, salt: str) -> Column:
    """A UUID-shaped id from a SHA-256 of seed, salt and row number (the row number keeps it unique)."""
    h = F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), row.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.lpad(F.lower(F.hex(row)), 12, "0"))


def indexed(df: DataFrame, order_col: str, parts: int = 8) -> DataFrame:
    """``df`` with ``_idx`` = 0-based rank by ``order_col`` (unique), computed distributively.

    Rows are range-partitioned on the key and numbered within each partition;
    a tiny per-partition count table gives each partition its offset.  The
    result is checkpointed so the partition ids the offsets refer to stay put.
    """
    spark = df.sparkSession
    from strata.session import shared_root

    shared_root(spark)
    ranged = df.repartitionByRange(parts, order_col).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(order_col)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn("_idx", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_pid", "_off")
    )


def _slots(purchases: DataFrame, seed: int, max_items: int) -> DataFrame:
    k = draw(seed, F.col("_row"), "items", modulo=max_items + 1)
    return purchases.select("*", F.explode(F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))).alias("_slot"))


def purchase_lines(
    people: DataFrame,
    products: DataFrame,
    n: int = 20,
    start: str = "2022-01-01",
    end: str = "2023-01-01",
    seed: int = 42,
    max_items: int = 10,
) -> DataFrame:
    """n purchases of 0-10 lines; a purchase's lines share buyer and time; valor is the product's price."""
    spark = people.sparkSession
    p = indexed(people.select("id_pessoa").where(F.col("id_pessoa").isNotNull()).distinct(), "id_pessoa")
    q = indexed(products.select("id_product", "preco").where(F.col("id_product").isNotNull()), "id_product")
    n_people = p.count()
    n_products = q.count()
    t0 = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp())
    t1 = int(dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc).timestamp())
    buys = spark.range(n).select(F.col("id").alias("_row")).select(
        "_row",
        uuid_text(seed, F.col("_row"), "compra").alias("compra_id"),
        draw(seed, F.col("_row"), "buyer", modulo=n_people).alias("_buyer"),
        F.timestamp_seconds(F.lit(t0) + draw(seed, F.col("_row"), "ts", modulo=t1 - t0)).alias("compra_ts"),
    )
    lines = _slots(buys, seed, max_items).withColumn("_prod", draw(seed, F.col("_row"), F.col("_slot"), "product", modulo=n_products))
    lines = lines.join(p.withColumnRenamed("_idx", "_buyer"), "_buyer").join(
        q.withColumnRenamed("_idx", "_prod"), "_prod"
    )
    return lines.select("compra_id", "id_pessoa", "id_product", "compra_ts", F.col("preco").cast("double").alias("valor"))


# Unit cost of each product code of the dirty sales generator.
SALE_UNIT_COSTS = {"1": 2.00, "2": 2.50, "3": 50.00, "4": 20.50, "5": 1.99}
# Countries of the dirty sales generator, including the text sentinel 'None'.
SALE_COUNTRIES = ["BR", "US", "MX", "DO", "None"]


def dirty_sales(spark: SparkSession, number_of_rows: int = 100, seed: int = 42) -> DataFrame:
    """Sales with the amount as text, a 'None' country sentinel and ids that may repeat."""
    codes = list(SALE_UNIT_COSTS)
    cost = F.create_map(*[x for c in codes for x in (F.lit(c), F.lit(SALE_UNIT_COSTS[c]))])
    rows = spark.range(number_of_rows).select(F.col("id").alias("_row"))
    r = F.col("_row")
    base = rows.select(
        draw(seed, r, "id", modulo=10_000_001).alias("id"),
        draw(seed, r, "user", modulo=101).alias("user_id"),
        F.element_at(F.array(*[F.lit(c) for c in codes]), (draw(seed, r, "product", modulo=len(codes)) + 1).cast("int")).alias("product_id"),
        (draw(seed, r, "qt", modulo=100) + 1).alias("product_qt"),
        F.element_at(F.array(*[F.lit(c) for c in SALE_COUNTRIES]), (draw(seed, r, "country", modulo=len(SALE_COUNTRIES)) + 1).cast("int")).alias("country"),
    )
    return base.select(
        "id",
        "user_id",
        "product_id",
        "product_qt",
        (F.col("product_qt").cast("double") * F.element_at(cost, F.col("product_id"))).cast("string").alias("value"),
        "country",
    )


def nested_purchases(people: DataFrame, products: DataFrame, rows: int = 20, seed: int = 42, max_items: int = 10) -> DataFrame:
    """Purchase documents: a buyer's id, name and address and an array of 0-10 catalogue items."""
    spark = people.sparkSession
    p = indexed(people.select("id_pessoa", "nome", "endereco"), "id_pessoa")
    q = indexed(products.select("id_product", "nome_do_produto", "preco", "peso"), "id_product")
    n_people, n_products = p.count(), q.count()
    docs = spark.range(rows).select(F.col("id").alias("_row")).select(
        "_row",
        uuid_text(seed, F.col("_row"), "documento").alias("compra_id"),
        draw(seed, F.col("_row"), "buyer", modulo=n_people).alias("_buyer"),
    )
    slots = _slots(docs.select("_row"), seed, max_items).withColumn(
        "_prod", draw(seed, F.col("_row"), F.col("_slot"), "product", modulo=n_products)
    )
    items = slots.join(q.withColumnRenamed("_idx", "_prod"), "_prod").groupBy("_row").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("_slot"),
                    F.struct(
                        F.col("id_product").cast("bigint").alias("id_product"),
                        F.col("nome_do_produto"),
                        F.col("preco").cast("decimal(16,2)").alias("preço"),
                        F.col("peso").cast("decimal(16,3)").alias("peso"),
                    ).alias("item"),
                )
            )
        ).alias("_items")
    )
    out = docs.join(p.withColumnRenamed("_idx", "_buyer"), "_buyer").join(items, "_row", "left")
    empty = F.array().cast("array<struct<id_product:bigint,nome_do_produto:string,`preço`:decimal(16,2),peso:decimal(16,3)>>")
    return out.select(
        "compra_id",
        F.col("id_pessoa").cast("bigint").alias("id_pessoa"),
        "nome",
        "endereco",
        F.coalesce(F.transform("_items", lambda x: x["item"]), empty).alias("compras"),
    )
