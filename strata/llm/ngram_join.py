"""Exact Jaccard join of documents on word n-grams with prefix trees.

1. Texts with equal n-gram sets become one node.
2. N-grams are counted in buckets of their hashes. Only those that occur in two nodes
   can link, and a node needs enough of them; most documents end here.
3. The n-grams of the rest are ordered from rare to frequent. Two linked sets share one
   of their first n-grams, so nodes connected by these form groups that no link leaves.
4. In each group the ordered sets are stored in a trie. A set walks down the trie, adds up
   the overlap with a shared path once, and leaves a subtree when its longest remaining
   path can't reach the threshold or all its pairs are known already. Large groups are
   split into blocks that meet in pairs.
5. Links are counted for each document; connected, they give it its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected
from strata.llm.packing import shelf_schema, shelve, unshelve
from strata.llm.shingles import byte_views, mix, shingle_set
from strata.session import read_table

BUCKET = 2_000_000  # n-grams that one task counts
CHUNK_NODES = 1 << 16  # nodes that a task numbers before it sends their n-grams
BLOCK = 1000  # sets in a trie


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, node: equal n-gram sets are one node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t, words) for t in byte_views(b["text"])]
            nodes = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.record_batch({"doc_id": b["doc_id"], "n_shingles": np.array([len(s) for s in sets], np.int64), "node": nodes.view(np.int64)})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, node long")
    return found.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.xxhash64("doc_id", F.lit("none"))))


def postings(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """Which nodes have which n-grams, packed: one row for a bucket of n-grams and a chunk of nodes.

    An n-gram is the upper 48 bits of its hash; chunks list a node's n-grams once.
    """
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def pack(nodes: dict[int, int], keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key = np.sort(np.concatenate(keys))  # 48 bits of n-gram, 16 bits of node
        ids, sizes = np.array(list(nodes), np.int64), np.array(list(nodes.values()), np.int32)
        for b, part in enumerate(np.split(key, np.searchsorted(key, edges))):
            if len(part):
                used, owner = np.unique((part & np.uint64(0xFFFF)).astype(np.uint16), return_inverse=True)
                columns = {"high": (part >> np.uint64(48)).astype(np.uint16), "low": (part >> np.uint64(16)).astype(np.uint32), "owner": owner.astype(np.uint16), "nodes": ids[used], "sizes": sizes[used]}
                yield pa.record_batch({"bucket": pa.array([b], pa.int32())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: dict[int, int] = {}
        keys: list[np.ndarray] = []
        held = 0
        for b in batches:
            for text in byte_views(b["text"]):
                grams = shingle_set(text, words)
                node = int(mix(grams + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))
                if len(grams) and node not in nodes:
                    keys.append((grams & ~np.uint64(0xFFFF)) | np.uint64(len(nodes)))
                    nodes[node] = len(grams)
                    held += len(grams)
                if held > BUCKET or len(nodes) == CHUNK_NODES:
                    yield from pack(nodes, keys)
                    nodes, keys, held = {}, [], 0
        if keys:
            yield from pack(nodes, keys)

    return docs.select("text").mapInArrow(run, "bucket int, high binary, low binary, owner binary, nodes binary, sizes binary")


def shared_grams(packed: pa.Table, shelves: int) -> pa.Table:
    """Of one bucket, the n-grams of each node that another node has too.

    A gram is one number: how many nodes have it, then its hash, so that rare ones sort first.
    """
    read = lambda column, kind: [np.frombuffer(x, kind) for x in packed[column].to_pylist()]
    owners, nodes, sizes = read("owner", np.uint16), read("nodes", np.int64), read("sizes", np.int32)
    gram = np.concatenate([np.zeros(0, np.int64), *[(h.astype(np.int64) << 32) | lo for h, lo in zip(read("high", np.uint16), read("low", np.uint32), strict=True)]])
    starts = np.cumsum([0, *map(len, nodes)])
    owner = np.concatenate([np.zeros(0, np.int64), *[o + s for o, s in zip(owners, starts, strict=False)]]).astype(np.int64)
    order = np.argsort(gram)
    gram, owner = gram[order], owner[order]
    again = gram[1:] == gram[:-1]
    keep = np.concatenate([[False], again]) | np.concatenate([again, [False]])
    node, size = np.concatenate([np.zeros(0, np.int64), *nodes]), np.concatenate([np.zeros(0, np.int32), *sizes])
    gram, owner = gram[keep[: len(gram)]], owner[keep[: len(gram)]]
    order = np.lexsort((node[owner], gram))
    gram, owner = gram[order], owner[order]
    new = np.concatenate([[True], (gram[1:] != gram[:-1]) | (node[owner][1:] != node[owner][:-1])])[: len(gram)]  # nodes come from several chunks
    gram, owner = gram[new], owner[new]
    _, inverse, counts = np.unique(gram, return_inverse=True, return_counts=True)
    count = counts[inverse] if len(gram) else gram
    gram, owner = ((np.minimum(count, 32767) << 48) | gram)[count > 1], owner[count > 1]
    return shelve(node[owner], {"gram": gram, "size": size[owner].astype(np.int64)}, shelves)


def candidate_sets(rows: pa.Table, percent: int) -> pa.Table:
    """node, size and grams (rare first) of the nodes that share enough n-grams to link."""
    nodes, offsets, values = unshelve(rows, "gram", "size")
    size = values["size"].values.to_numpy()[offsets[:-1]]
    found = pa.table({"node": nodes, "size": size, "grams": values["gram"]})
    return found.filter(pa.array(100 * np.diff(offsets) >= percent * size))


class Trie:
    """Ordered sets in a prefix tree whose nodes are runs of tokens shared by a range of sets."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        keys = [s.astype(">i8").tobytes() for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__))
        ordered = [sets[i] for i in self.order]
        common = [0]
        for a, b in zip(ordered[:-1], ordered[1:], strict=True):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            common.append(int(differ[0]) if len(differ) else n)
        common, lengths, sizes = np.array(common), np.array([len(s) for s in ordered]), sizes[self.order]
        runs, rows, children, stack = [], [], [], [(0, len(ordered), 0, -1)]
        while stack:
            lo, hi, depth, parent = stack.pop()
            inner = common[lo + 1 : hi]
            end = int(inner.min()) if len(inner) else int(lengths[lo])
            if parent >= 0:
                children[parent].append(len(rows))
            runs.append(ordered[lo][depth:end])
            rows.append((lo, hi, int(lengths[lo:hi].max()) - end, int(sizes[lo:hi].min())))
            children.append([])
            if hi - lo > 1:
                cuts = [lo, *(lo + 1 + np.flatnonzero(inner == end)).tolist(), hi]
                stack += [(a, b, end, len(rows) - 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.lo, self.hi, self.rest, self.least = np.array(rows, np.int64).T
        self.tokens = np.concatenate(runs)
        self.run_length = np.array([len(r) for r in runs])
        self.run_start = self.run_length.cumsum() - self.run_length
        self.last = np.array([r[-1] if len(r) else -1 for r in runs])
        self.n_children = np.array([len(c) for c in children])
        self.child_start = self.n_children.cumsum() - self.n_children
        self.children = np.array([x for c in children for x in c], np.int64)

    def similar(self, grams: np.ndarray, size: int, percent: int, skip: np.ndarray) -> np.ndarray:
        """Numbers of the sets with at least this Jaccard similarity; subtrees whose sets are all in ``skip`` are left out."""
        skipped = np.concatenate([[0], skip[self.order].cumsum()])
        at, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(at):
            length = self.run_length[at]
            ends = length.cumsum()
            tokens = self.tokens[np.repeat(self.run_start[at] - ends + length, length) + np.arange(ends[-1])]
            place = np.minimum(np.searchsorted(grams, tokens), len(grams) - 1)
            hits = np.concatenate([[0], (grams[place] == tokens).cumsum()])
            overlap = overlap + hits[ends] - hits[ends - length]
            left = np.where(length > 0, len(grams) - np.searchsorted(grams, self.last[at], side="right"), len(grams))
            most = overlap + np.minimum(left, self.rest[at])
            alive = (100 + percent) * most >= percent * (size + self.least[at])
            alive &= skipped[self.hi[at]] - skipped[self.lo[at]] < self.hi[at] - self.lo[at]
            at, overlap = at[alive], overlap[alive]
            inner = self.n_children[at] > 0
            found.append(self.order[self.lo[at[~inner]]])
            at, overlap, n = at[inner], overlap[inner], self.n_children[at[inner]]
            ends = n.cumsum()
            at = self.children[np.repeat(self.child_start[at] - ends + n, n) + np.arange(ends[-1] if len(n) else 0)]
            overlap = np.repeat(overlap, n)
        return np.concatenate(found)


def linked(sets: list[np.ndarray], sizes: np.ndarray, blocks: np.ndarray, percent: int, copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Of each set in a group: a set it is connected with, the same for all of a part, and how many texts it links with.

    Of two blocks only the links between them count. ``copies`` says how many texts each set
    stands for; without it links are only sought until all similar sets are connected, and not counted.
    """
    stored, asking = np.flatnonzero(blocks == blocks.max()), np.flatnonzero(blocks == blocks.min())
    trie, part = Trie([sets[i] for i in stored], sizes[stored]), np.arange(len(sets))
    n_links, asked = np.zeros(len(sets), np.int64), np.zeros(len(sets), bool)
    if copies is None:
        own = np.array([len(s) for s in sets]) - sizes  # minus the n-grams no other set has: typical members first
        asking = asking[np.argsort(-own[asking], kind="stable")]
    elif blocks.max() == blocks.min():
        asking = stored[trie.order]  # whole subtrees are done early
    for i in asking.tolist():
        asked[i] = True
        near = stored[trie.similar(sets[i], int(sizes[i]), percent, part[stored] == part[i] if copies is None else asked[stored])]
        for p in np.unique(part[near]).tolist():
            part[part == p] = part[i]
        if copies is not None:
            n_links[i] += copies[near].sum()
            n_links[near] += copies[i]
        elif (part == part[0]).all():
            break
    return part, n_links


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5, count_links: bool = True) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of distinct word n-grams have a Jaccard similarity of
    ``percent`` or more; component_id is the smallest doc_id reachable by links, n_links the
    number of other rows that a row links with. Without ``count_links`` that column is left out,
    and pairs that other links connect already aren't compared. Texts with fewer words are one
    n-gram. Null texts and texts without words have none and link with nothing. Rows without a
    doc_id take part and get a component only from others. Hashes stand for n-grams and sets
    (48 and 64 bits).
    """
    texts = fingerprints(docs, words).checkpoint()
    total = texts.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(1, -(-total // BUCKET))
    shared = postings(docs, words, buckets).groupBy("bucket").applyInArrow(lambda rows: shared_grams(rows, buckets), shelf_schema("gram", "size"))
    sets = shared.groupBy("shelf").applyInArrow(lambda rows: candidate_sets(rows, percent), "node long, size long, grams array<long>").checkpoint()
    enough = F.ceil(F.col("size") * percent / 100)
    prefix = F.slice("grams", F.lit(1), (F.size("grams") - enough + 1).cast("int"))
    first = sets.select("node", F.explode(prefix).alias("gram"))
    lowest = first.groupBy("gram").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    groups = connected(first.join(lowest, "gram").select(F.col("low").alias("a"), F.col("node").alias("b")))
    nodes = texts.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    found = group_links(sets, groups, percent, nodes.select("node", "copies") if count_links else None)
    found = found.checkpoint() if count_links else found
    links = connected(found)

    classes = nodes.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    known = classes.join(named, "root").select("node", "component_id", "copies")
    if not count_links:
        return texts.join(known, "node").select("doc_id", "n_shingles", "component_id")
    others = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    known = known.join(others, "node", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    n_links = F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links")
    return texts.join(known, "node").select("doc_id", "n_shingles", "component_id", n_links)


def group_links(sets: DataFrame, groups: DataFrame, percent: int, copies: DataFrame | None = None) -> DataFrame:
    """(a, b, n_links) of similar sets, found group by group: a is connected with b and links with so many texts.

    A set has a row for each pair of blocks in which it has links. ``copies`` (node, copies)
    says how many texts each set stands for; without it n_links is 0.
    """
    roots = groups.select(F.col("root").alias("node")).distinct().withColumn("root", F.col("node"))
    members = groups.union(roots)
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    bins = max(1, members.count() // BLOCK)
    counted = copies is not None
    members = members.join(copies, "node") if counted else members.withColumn("copies", F.lit(1).cast("long"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = members.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Groups of one block share tasks; every pair of blocks of a larger group is a task.
    cells = cells.withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.xxhash64("root", "low", "high")))

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["root", "low", "high"]).to_pandas()
        node, size, block, copies = (table[c].to_numpy() for c in ("node", "size", "block", "copies"))
        sets, links = table["grams"].to_pylist() if table.num_rows < 2 else [np.asarray(g.values) for g in table["grams"]], [np.zeros((3, 0), np.int64)]
        for at in rows.groupby(["root", "low", "high"], sort=True).indices.values():
            if len(at) > 1 and (rows["low"].iloc[at[0]] == rows["high"].iloc[at[0]] or len(np.unique(block[at])) > 1):
                part, n_links = linked([sets[i] for i in at], size[at], block[at], percent, copies[at] if counted else None)
                has = (part != np.arange(len(at))) | (n_links > 0)
                links.append(np.array([node[at], node[at[part]], n_links])[:, has])
        return pa.table(dict(zip(("a", "b", "n_links"), np.concatenate(links, axis=1), strict=True)))

    return sets.join(cells, "node").select("cell", "root", "low", "high", "block", "node", "size", "copies", "grams").groupBy("cell").applyInArrow(run, "a long, b long, n_links long")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the class of documents it is nearly equal to, and how many it links with."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
