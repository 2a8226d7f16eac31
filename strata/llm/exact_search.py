"""Exact top-k search by tiled matrix products.

Vectors are dealt into shards and queries into blocks, both of bounded size. Each
task multiplies one block with one shard and keeps the best k of every query, so
no task holds more than one tile; the shards' short lists are merged in a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import vectors as V
from strata.session import read_table

AT_ONCE = 1024  # queries of a block whose products a task holds at a time
FOUND = "query_id long, vec_id long, score long, shard int"


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors as 64-bit integers; those beyond them count as the last one."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if bound < 2**53:  # doubles add such whole numbers without rounding
        return (queries @ rows.T).astype(np.int64)
    whole = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in r] for r in rows], object).T
    last = 2**63 - 1
    return np.array(np.clip(whole, -last, last).tolist(), np.int64).reshape(len(queries), len(rows))


def top_of_tile(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each query's k highest scores, ties to the smaller id, its own row left out.

    The columns are in the order of ``vec_ids``, which ascend.
    """
    n = len(vec_ids)
    if np.abs(scores).max(initial=0) < 2**62 // (n + 1):
        key = scores * n - np.arange(n)  # one number orders by score, then by id
    else:
        order = np.argsort(-scores.astype(object), axis=1, kind="stable")
        key = np.empty(scores.shape, np.int64)
        np.put_along_axis(key, order, -np.arange(n)[None, :].repeat(len(scores), 0), 1)
    lowest = np.iinfo(np.int64).min
    key = np.where(vec_ids[None, :] == query_ids[:, None], lowest, key)
    take = np.argpartition(-key - 1, min(k, n) - 1, axis=1)[:, :k] if n > k else np.arange(n)[None, :].repeat(len(key), 0)
    row = np.arange(len(key)).repeat(take.shape[1])
    col = take.ravel()
    kept = key[row, col] != lowest
    return row[kept], col[kept]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Components are rounded down to multiples of ``1 / scale``, so scores are whole
    numbers and equal on every machine. Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller vec_id. Rows without an id, without a vector, or with
    a null or non-finite component take no part; only vectors of equal length are
    compared; repeated rows each count; an empty table gives no rows. Scores that
    64 bits can't hold count as the largest or smallest number that they can.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    prepare = lambda df: V.usable(df, id_col, vector_col).withColumn("vector", whole).withColumn("length", F.size("vector"))
    rows, shards = V.dealt(prepare(vectors), "vec_id", V.SHARD_ROWS, "shard")
    asked, blocks = V.dealt(prepare(queries), "vec_id", V.BLOCK_ROWS, "block")
    key = ["shard", "block", "length"]

    def tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({c: pa.array([], pa.int64() if c != "shard" else pa.int32()) for c in ("query_id", "vec_id", "score", "shard")})
        shard = shard.sort_by("vec_id")
        ids, own = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        asking, candidates, found = V.matrix(block), V.matrix(shard), []
        for at in range(0, len(own), AT_ONCE):
            some = own[at : at + AT_ONCE]
            scores = products(asking[at : at + AT_ONCE], candidates)
            row, col = top_of_tile(some, ids, scores, k)
            found.append((some[row], ids[col], scores[row, col]))
        query_id, vec_id, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score, "shard": np.full(len(score), shard["shard"][0].as_py(), np.int32)})

    found = (
        V.for_each_group(rows, "block", blocks).groupBy(*key)
        .cogroup(V.for_each_group(asked, "shard", shards).groupBy(*key))
        .applyInArrow(tile, FOUND)
    )
    return V.best(found, k, [F.desc("score"), "vec_id"], shards)


def nearest_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth stored embedding, against all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    return exact_top_k(rows, rows.where("vec_id % 100 = 0"))
