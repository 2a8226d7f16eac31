"""Removing repeated passages with enhanced suffix arrays over anchored contexts.

Every 100-byte string holds the lowest 32-byte gram of its neighbourhood, its anchor, at
the same place wherever it occurs. So equal strings meet if anchors meet:

1. Anchors are counted in buckets of their hashes; only repeated ones go on.
2. Each repeated anchor brings the bytes that a string around it can span. The contexts of
   a bucket form a suffix array with its common-prefix lengths.
3. A stack scan walks the tree of common-prefix intervals. In each interval, the contexts'
   left extensions tell which occurrences belong to one maximal repeat.
4. Of every repeat all occurrences but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import shelf_schema, shelve, unshelve
from strata.llm.shingles import BYTES, byte_views, mix, powers
from strata.session import read_table

GRAM = 32  # bytes of an anchor
STEP = 1 << 18  # bytes of a text handled at once
BUCKET = 500_000  # anchors that one task counts
CONTEXTS = 100_000  # contexts in a suffix array
SIGN = mix(BYTES.astype(np.uint64) + np.uint64(1))
LOW = np.uint64((1 << 20) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from every position of a piece of text."""
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), (SIGN[data] * up[: len(data)]).cumsum(dtype=np.uint64)])
    return mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes, in order."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    width = length - GRAM + 1  # grams in a string
    for start in range(0, len(data) - length + 1, STEP):
        grams = gram_hashes(data[start : start + STEP + length - 1])
        lowest, reach = (grams & ~LOW) | (LOW - np.arange(len(grams), dtype=np.uint64)), 1  # ties go to the last
        while reach < width:
            more = min(reach, width - reach)
            lowest, reach = np.minimum(lowest[: len(lowest) - more], lowest[more:]), reach + more
        at = (LOW - (lowest & LOW)).astype(np.int64)
        at = at[np.diff(at, prepend=-1) > 0]
        places.append(at + start)
        hashes.append(mix(grams[at]))  # the lowest hashes, spread again
    place, found = np.concatenate(places), np.concatenate(hashes)
    new = np.diff(place, prepend=-1) > 0
    return place[new], found[new]


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed bytes of each text, which are shuffled twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.tobytes() for t in byte_views(b["text"])]
            yield pa.record_batch({"doc_id": b["doc_id"], "size": pa.array([len(t) for t in texts], pa.int64()), "packed": pa.array([pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, packed binary")


def unpack(size: int, packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd") if size else b"", np.uint8)


def anchor_rows(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """All anchors, packed: one row for a bucket of hashes and a batch of documents."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [anchors(t, length) for t in byte_views(b["text"])]
            counts = [len(p) for p, _ in found]
            ids = np.repeat(b["doc_id"].to_numpy(), counts)
            if not len(ids):
                continue
            place, gram = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            order = np.argsort(gram)
            cuts = np.searchsorted(gram[order], edges)
            for n, part in enumerate(np.split(order, cuts)):
                if not len(part):
                    continue
                columns = {"high": (gram[part] >> np.uint64(48)).astype(np.uint16), "low": (gram[part] >> np.uint64(16)).astype(np.uint32), "first": (ids[part] - ids.min()).astype(np.uint32 if np.ptp(ids) < 2**32 else np.uint64), "place": place[part].astype(np.uint32)}
                yield pa.record_batch({"bucket": pa.array([n], pa.int32()), "least": pa.array([ids.min()], pa.int64())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "bucket int, least long, high binary, low binary, first binary, place binary")


def repeated_anchors(rows: pa.Table, shelves: int) -> pa.Table:
    """Of one bucket, the positions in each document of anchors that occur more than once."""
    read = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[column].to_pylist()])
    gram = (read("high", np.uint16).astype(np.int64) << 32) | read("low", np.uint32)
    ids = []
    for least, first, low in zip(rows["least"].to_pylist(), rows["first"].to_pylist(), rows["low"].to_pylist(), strict=True):
        ids.append(np.frombuffer(first, np.uint32 if len(first) == len(low) else np.uint64).astype(np.int64) + least)
    ids, place = np.concatenate(ids), read("place", np.uint32).astype(np.int64)
    order = np.argsort(gram)
    again = gram[order][1:] == gram[order][:-1]
    keep = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]
    return shelve(ids[keep], {"place": place[keep]}, shelves)


def context_rows(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """The bytes around repeated anchors, packed; equal contexts of a batch are sent once with all their places."""
    before = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, ids, places, lefts, rights, bucket = [], [], [], [], [], []
            for doc_id, size, packed, at in zip(*(b[c].to_pylist() for c in ("doc_id", "size", "packed")), b["places"], strict=True):
                data, at = unpack(size, packed), np.unique(at.values.to_numpy())
                at = at[at + GRAM <= size]  # rows that share an id may be shorter
                padded = np.concatenate([np.full(before, 255, np.uint8), data, np.full(length, 255, np.uint8)])  # 255 is no byte of UTF-8
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, before + length)[at])
                gram = np.ascontiguousarray(rows[-1][:, before : before + GRAM]).view(np.uint64)
                bucket.append((mix(gram * SIGN[: GRAM // 8]).sum(axis=1, dtype=np.uint64) % np.uint64(buckets)).astype(np.int32))
                ids.append(np.full(len(at), doc_id))
                places.append(at)
                lefts.append(np.minimum(at, before))
                rights.append(np.minimum(size - at, length))
            rows, ids, places, lefts, rights, bucket = (np.concatenate(x) for x in (rows, ids, places, lefts, rights, bucket))
            for n in np.unique(bucket).tolist():
                part = np.flatnonzero(bucket == n)
                whole = np.column_stack([rows[part], lefts[part].astype(np.uint8), rights[part].astype(np.uint8)])
                distinct, which = np.unique(np.ascontiguousarray(whole).view(f"V{whole.shape[1]}").ravel(), return_inverse=True)
                blob = distinct.tobytes()
                yield pa.record_batch({
                    "bucket": pa.array([n], pa.int32()), "size": pa.array([len(blob)], pa.int64()), "contexts": pa.array([pa.compress(blob, "zstd", asbytes=True)], pa.binary()),
                    "which": pa.array([which.astype(np.int32).tobytes()], pa.binary()), "ids": pa.array([ids[part].astype(np.int64).tobytes()], pa.binary()), "places": pa.array([places[part].astype(np.int64).tobytes()], pa.binary()),
                })

    return texts.mapInArrow(run, "bucket int, size long, contexts binary, which binary, ids binary, places binary")


def maximal_repeats(common: list[int], left: list[int], room: list[int], when: list[int], before: int, length: int) -> Iterator[tuple[int, int, int]]:
    """(context, bytes to the left, bytes to the right) of every later occurrence of a maximal repeat.

    The contexts are in suffix order; ``common`` is the common prefix with the one before,
    ``left`` the bytes to the left as a number whose highest byte is the nearest, ``room`` how
    many of them lie in the text, and ``when`` the order in which the contexts occur.
    """

    def close(members: list[int], depth: int) -> Iterator[tuple[int, int, int]]:
        """Report an interval's repeats; ``members`` keeps those that wider intervals still need."""
        members.sort(key=left.__getitem__)
        shared = [min(before - ((left[i] ^ left[j]).bit_length() + 7) // 8, room[i], room[j]) for i, j in zip(members[:-1], members[1:], strict=True)]
        # The nearest earlier occurrence on either side, in the order of left extensions, shares the longest one.
        extension = dict.fromkeys(members, -1)
        for order, steps in ((members, shared), (members[::-1], shared[::-1])):
            open_: list[tuple[int, int]] = []
            for i, more in zip(order, [0, *steps], strict=True):
                while open_ and open_[-1][0] >= when[i]:
                    more = min(more, open_.pop()[1])
                if open_:
                    extension[i] = max(extension[i], more)
                open_.append((when[i], more))
        for i, more in extension.items():
            if more >= 0 and more + depth >= length:
                yield i, more, depth
        # One that shares all its left bytes with an earlier one has nothing to add.
        members[:] = [i for i, more in extension.items() if more < min(before, room[i])]

    stack: list[tuple[int, list[int]]] = []  # open intervals: depth and members
    for i, depth in enumerate([*common[1:], 0]):
        members = [i]
        while stack and stack[-1][0] > depth:
            inner, others = stack.pop()
            others += members
            yield from close(others, inner)
            members = others
        if depth >= GRAM:
            if stack and stack[-1][0] == depth:
                stack[-1][1].extend(members)
            else:
                stack.append((depth, members))


def later_occurrences(rows: pa.Table, length: int, shelves: int) -> pa.Table:
    """doc_id, starts and ends of what one bucket's repeats remove."""
    before = length - GRAM
    width = before + length + 2
    blobs = [np.frombuffer(pa.decompress(c, n, "zstd"), np.uint8).reshape(-1, width) for c, n in zip(rows["contexts"].to_pylist(), rows["size"].to_pylist(), strict=True)]
    context = np.concatenate([b[np.frombuffer(w, np.int32)] for b, w in zip(blobs, rows["which"].to_pylist(), strict=True)])
    ids, place = (np.concatenate([np.frombuffer(x, np.int64) for x in rows[c].to_pylist()]) for c in ("ids", "places"))
    suffix = np.argsort(np.ascontiguousarray(context[:, before:-2]).view(f"V{length}").ravel(), kind="stable")
    context, ids, place = context[suffix], ids[suffix], place[suffix]
    right, room = context[:, before:-2], context[:, -1].astype(np.int64)
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.concatenate([[0], np.minimum(common, np.minimum(room[1:], room[:-1]))])
    when = np.empty(len(ids), np.int64)
    order = np.lexsort((place, ids))
    when[order] = np.concatenate([[0], ((np.diff(ids[order]) != 0) | (np.diff(place[order]) != 0)).cumsum()])
    left = [int.from_bytes(x, "big") for x in np.ascontiguousarray(context[:, :before][:, ::-1]).view(f"V{before}").ravel().tolist()]
    found = np.array(list(maximal_repeats(common.tolist(), left, context[:, -2].tolist(), when.tolist(), before, length)), np.int64).reshape(-1, 3)
    doc, at = ids[found[:, 0]], place[found[:, 0]]
    return shelve(doc, {"start": at - found[:, 1], "end": at + found[:, 2]}, shelves)


def by_document(packed: DataFrame, *columns: str) -> DataFrame:
    """doc_id and the lists of its values out of packed entries."""

    def gather(rows: pa.Table) -> pa.Table:
        ids, _, values = unshelve(rows, *columns)
        return pa.table({"doc_id": ids} | {f"{c}s": values[c] for c in columns})

    return packed.groupBy("shelf").applyInArrow(gather, ", ".join(["doc_id long", *(f"{c}s array<long>" for c in columns)]))


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, spans (removed bytes, from start to before end) and kept (the other bytes) of every row.

    Texts are taken as UTF-8. A byte goes if a string of ``length`` bytes covers it that also
    starts earlier: in a smaller doc_id, or before it in the same document. Repeats may overlap,
    are judged on the whole input and never cross documents. Null text is empty. Rows without a
    doc_id have no place in that order and stay whole; rows that share one are taken for the same
    place. ``length`` is from 40 to 255.
    """
    buckets = max(1, -(-total_bytes(docs) // (35 * BUCKET)))  # about every 35th byte starts an anchor
    again = anchor_rows(docs, length, buckets).groupBy("bucket").applyInArrow(lambda rows: repeated_anchors(rows, buckets), shelf_schema("place"))
    places = by_document(again, "place").checkpoint()
    repeated = places.agg(F.sum(F.size("places"))).first()[0] or 0
    contexts = context_rows(packed_texts(docs).join(places, "doc_id"), length, max(1, -(-repeated // CONTEXTS)))
    spans = by_document(contexts.groupBy("bucket").applyInArrow(lambda rows: later_occurrences(rows, length, buckets), shelf_schema("start", "end")), "start", "end")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for size, packed, starts, ends in zip(b["size"].to_pylist(), b["packed"].to_pylist(), b["starts"], b["ends"], strict=True):
                data = unpack(size, packed)
                if starts.is_valid:
                    depth = np.bincount(starts.values, minlength=size + 1)[: size + 1] - np.bincount(np.minimum(ends.values, size), minlength=size + 1)[: size + 1]
                    gone = depth.cumsum()[:size] > 0
                    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                    out.append(([{"start": s, "end": e} for s, e in edges.tolist()], data[~gone].tobytes()))
                else:
                    out.append(([], data.tobytes()))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": b["doc_id"], "n_bytes": b["size"], "spans": pa.array([o[0] for o in out], spans_type), "kept": pa.array([o[1] for o in out], pa.binary())})

    return packed_texts(docs).join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document without passages that stand earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
