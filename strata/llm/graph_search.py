"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each, greedy searches propose the
neighbours of every vector, and relaxed pruning keeps those that no nearer neighbour
already leads to, so that edges point in all directions. Queries walk each shard's graph
with a beam, and the shards' short lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import vectors as V
from strata.session import read_table

DEGREE = 24
BEAM = 64  # of a search that proposes neighbours
SEARCH_BEAM = 96  # of a query
SHARD_ROWS = 4096
RELAX = 1.2  # a neighbour goes if a kept one is this much nearer to it than the node is
AT_ONCE = 1024  # searches that advance together
INDEX = "shard int, length int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"


def distances(points: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own list of vectors; infinite for id -1."""
    apart = vectors[ids] - points[:, None, :]
    return np.where(ids >= 0, np.einsum("bmd,bmd->bm", apart, apart), np.inf)


def entries(vectors: np.ndarray) -> np.ndarray:
    """Where searches start: the vector nearest the mean and some others; all of a small shard."""
    centre = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin()
    return np.unique(np.append(np.linspace(0, len(vectors) - 1, min(len(vectors), BEAM if len(vectors) <= BEAM else 8)).astype(np.int64), centre))


def beam_search(points: np.ndarray, vectors: np.ndarray, graph: np.ndarray, start: np.ndarray, beam: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the nearest vectors found for each point, nearest first, -1 for none."""
    rows = np.arange(len(points))[:, None]
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column takes id -1
    ids = np.full((len(points), max(beam, len(start))), -1)
    ids[:, : len(start)] = start
    seen[rows, ids] = True
    near, done = distances(points, vectors, ids), ids < 0
    while True:
        waiting = np.where(done, np.inf, near)
        pick = np.argpartition(waiting, steps, axis=1)[:, :steps] if waiting.shape[1] > steps else np.arange(waiting.shape[1])[None, :].repeat(len(points), 0)
        ready = np.isfinite(waiting[rows, pick])
        if not ready.any():
            order = np.argsort(near, axis=1, kind="stable")
            return ids[rows, order], near[rows, order]
        done[rows, pick] = True
        more = np.where(ready[:, :, None], graph[ids[rows, pick]], -1).reshape(len(points), -1)
        more.sort(axis=1)
        more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
        more[seen[rows, more]] = -1
        seen[rows, more] = True
        ids, near, done = np.hstack([ids, more]), np.hstack([near, distances(points, vectors, more)]), np.hstack([done, more < 0])
        keep = np.argpartition(near, beam - 1, axis=1)[:, :beam]
        ids, near, done = ids[rows, keep], near[rows, keep], done[rows, keep]


def robust_prune(nodes: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each node out of its row of proposals, -1 for none."""
    ids = np.sort(np.where(ids == nodes[:, None], -1, ids), axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    near = distances(vectors[nodes], vectors, ids)
    order = np.argsort(near, axis=1, kind="stable")
    rows = np.arange(len(nodes))
    ids, near = ids[rows[:, None], order], near[rows[:, None], order]
    alive, kept, proposed = ids >= 0, np.full((len(nodes), DEGREE), -1), vectors[ids]
    for k in range(DEGREE):
        nearest = alive.argmax(axis=1)
        left = alive[rows, nearest]
        if not left.any():
            break
        kept[left, k] = ids[rows, nearest][left]
        apart = proposed - proposed[rows, nearest][:, None, :]
        alive &= (RELAX**2 * np.einsum("bmd,bmd->bm", apart, apart) > near) & left[:, None]
        alive[rows, nearest] = False
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every vector; the vectors are distinct."""
    vectors, draw = vectors.astype(np.float32), np.random.default_rng(7)
    n = len(vectors)
    graph = np.full((n, DEGREE), -1)
    graph[:, : DEGREE // 2] = draw.integers(0, n, (n, DEGREE // 2))
    start = entries(vectors)
    for nodes in np.array_split(draw.permutation(n), -(-n // AT_ONCE)):
        found, _ = beam_search(vectors[nodes], vectors, graph, start, BEAM)
        graph[nodes] = robust_prune(nodes, vectors, np.hstack([found, graph[nodes]]))
        # Edges back: into free places, or by pruning the old and the new together.
        source, target = np.repeat(nodes, DEGREE), graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        incoming = np.full((len(touched), min(counts.max(initial=1), 2 * DEGREE)), -1)
        fits = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(touched)), counts)[fits], place[fits]] = source[fits]
        both = -np.sort(-np.hstack([graph[touched], incoming]), axis=1)
        full = (both >= 0).sum(axis=1) > DEGREE
        graph[touched[~full]] = both[~full, :DEGREE]
        for part in np.array_split(np.flatnonzero(full), -(-max(1, full.sum()) // AT_ONCE)):
            graph[touched[part]] = robust_prune(touched[part], vectors, both[part])
    return graph


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """The graphs of all shards, one row for a distinct vector with the ids that have it, and the number of shards."""
    rows, shards = V.dealt(searchable(vectors, id_col, vector_col), "vec_id", SHARD_ROWS, "shard")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        points, member = np.unique(V.matrix(table), axis=0, return_inverse=True)
        order = np.argsort(member.ravel(), kind="stable")
        offsets = np.searchsorted(member.ravel()[order], np.arange(len(points) + 1)).astype(np.int32)
        n, d = points.shape
        same = lambda c: pa.array(np.full(n, table[c][0].as_py()), pa.int32())
        return pa.table({
            "shard": same("shard"), "length": same("length"), "node": pa.array(np.arange(n), pa.int32()),
            "vec_ids": pa.ListArray.from_arrays(offsets, pa.array(table["vec_id"].to_numpy()[order])),
            "vector": pa.ListArray.from_arrays(np.arange(0, n * d + 1, d, dtype=np.int32), pa.array(points.ravel())),
            "neighbours": pa.ListArray.from_arrays(np.arange(0, n * DEGREE + 1, DEGREE, dtype=np.int32), pa.array(build_graph(points).ravel(), pa.int32())),
        })

    return rows.groupBy("shard", "length").applyInArrow(build, INDEX).checkpoint(), shards


def searchable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The usable vectors that aren't zero."""
    usable = V.usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return usable.withColumn("length", F.size("vector"))


def search(index: DataFrame, shards: int, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for every query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Nearest first, ties to the smaller vec_id; a query's own row is left out. Rows without an
    id, without a vector, with a null or non-finite component, or with only zeros take no part.
    Equal vectors share a node of the graph but count each; vectors of other lengths don't meet.
    """
    asked, blocks = V.dealt(searchable(queries, id_col, vector_col), "vec_id", V.BLOCK_ROWS, "block")
    key = ["shard", "block", "length"]

    def walk(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[np.ndarray] = [np.zeros((0, 2), np.int64)]
        scores = [np.zeros(0)]
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("node")
            points, graph, members = V.matrix(shard), V.matrix(shard, "neighbours").astype(np.int64), shard["vec_ids"].combine_chunks()
            own, asking = block["vec_id"].to_numpy(), V.matrix(block)
            small, start = points.astype(np.float32), entries(points)
            for part in np.array_split(np.arange(len(own)), -(-len(own) // AT_ONCE)):
                nodes, _ = beam_search(asking[part].astype(np.float32), small, graph, start, SEARCH_BEAM)
                for q, near in zip(part.tolist(), nodes, strict=True):
                    near = near[near >= 0]
                    exact = np.sqrt(((points[near] - asking[q]) ** 2).sum(axis=1))
                    ids = [members[i].values.to_numpy()[: k + 1] for i in near.tolist()]  # ascending
                    score, ids = np.repeat(exact, [len(i) for i in ids]), np.concatenate(ids)
                    score, ids = score[ids != own[q]], ids[ids != own[q]]
                    best = np.lexsort((ids, score))[:k]
                    found.append(np.column_stack([np.full(len(best), own[q]), ids[best]]))
                    scores.append(score[best])
        pairs = np.concatenate(found)
        at = np.full(len(pairs), shard["shard"][0].as_py() if shard.num_rows else 0, np.int32)
        return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": np.concatenate(scores), "shard": at})

    found = (
        V.for_each_group(index, "block", blocks).groupBy(*key)
        .cogroup(V.for_each_group(asked, "shard", shards).groupBy(*key))
        .applyInArrow(walk, "query_id long, vec_id long, score double, shard int")
    )
    return V.best(found, k, ["score", "vec_id"], shards)


def nearest_by_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth stored one, among all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    index, shards = build_index(rows)
    return search(index, shards, rows.where("vec_id % 100 = 0"))
