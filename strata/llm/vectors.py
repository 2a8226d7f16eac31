"""Helpers shared by the vector searches: usable vectors, shards, query blocks and merging."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192  # vectors per shard: with 1,000 dimensions 64 MB as doubles
BLOCK_ROWS = 16384  # queries that meet a shard in one task; every vector is sent once for each block


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows whose id is set and whose components are all finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
        .where(finite)
    )


def dealt(rows: DataFrame, key: str, rows_each: int, name: str) -> tuple[DataFrame, int]:
    """Number the rows' groups by a hash of ``key``, about ``rows_each`` rows a group."""
    n = max(1, math.ceil(rows.count() / rows_each))
    return rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n


def for_each_group(rows: DataFrame, name: str, n: int) -> DataFrame:
    """A copy of each row for every group number below ``n``."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """The vectors of a table, all of one length, as a matrix of doubles."""
    lists = table.column(column).combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def best(found: DataFrame, k: int, order: list, shards: int, fan_in: int = 16) -> DataFrame:
    """Merge the shards' lists of each query in a tree, ``fan_in`` lists at a time, and rank the k best.

    ``found`` has query_id, vec_id, score and shard.
    """
    while shards > 1:
        shards = math.ceil(shards / fan_in)
        found = found.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int"))
        ranked = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order))
        found = found.withColumn("rank", ranked).where(F.col("rank") <= k).drop("rank")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
