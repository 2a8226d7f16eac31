"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of a partition are merged together: an index maps every pair of
neighbouring symbols to all its positions, the lowest active rank is applied to all
of them at once, and only the lists of the pairs beside them are updated.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import sections
from strata.session import read_table

#: How byte-level vocabularies split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for ASCII text, which the standard library splits faster.
SPLIT_ASCII = r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
SLICE_CHARS = 1_000_000  # text that is handled at once
KNOWN_BYTES = 48_000_000  # memory for the words a task remembers before it starts anew
WORD_BYTES = 160  # what a word takes besides its characters


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every span, joined."""
    ends = lengths.cumsum()
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def byte_signs() -> dict[str, int]:
    """How byte-level vocabularies write bytes: those without a visible sign as the signs from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """A byte-level BPE vocabulary, from the text of its tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        sign = byte_signs()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: bytes(sign[c] for c in t) for t, i in vocab.items() if t not in self.special} | {i: t.encode() for t, i in self.special.items()}
        self.size = max(names) + 1
        tokens = [names.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = self.lengths.cumsum() - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for s, b in sign.items():
            self.of_byte[b] = vocab[s]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.made = np.array([vocab["".join(p)] for p in pairs], np.int64)
        rank_of = np.full(self.size, -1)
        rank_of[self.made[::-1]] = np.arange(len(pairs))[::-1]
        if (np.maximum(rank_of[left], rank_of[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before those that make its parts")
        keys = left * self.size + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.left, self.right = left, right
        self.split, self.split_ascii = regex.compile(SPLIT), re.compile(SPLIT_ASCII)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.known_bytes = 0
        self.word_ids, self.word_starts, self.word_lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for token, number in self.special.items():
            self.append(np.array([number]), np.array([1]))
            self.index[token]  # a word of its own, which the split never gives

    def append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Remember the ids of new words, in the order of the index."""
        self.word_starts = np.concatenate([self.word_starts, len(self.word_ids) + lengths.cumsum() - lengths])
        self.word_lengths = np.concatenate([self.word_lengths, lengths])
        self.word_ids = np.concatenate([self.word_ids, ids.astype(np.int32)])

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for none."""
        key = np.where((a < 0) | (b < 0), -1, a * self.size + b)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, joined, and their number for each word."""
        joined = np.frombuffer(b"".join(words), np.uint8)
        size = np.array([len(w) for w in words], np.int64)
        place = spans(size.cumsum() - size + np.arange(1, len(size) + 1), size)
        symbol = np.full(len(joined) + len(words) + 1, -1, np.int64)  # -1 stands between words
        symbol[place] = self.of_byte[joined]
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        positions: dict[int, list[np.ndarray]] = defaultdict(list)  # rank of a pair: where its left symbol stands
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self.rank(symbol[at], symbol[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            first = np.flatnonzero(np.diff(ranks, prepend=-1))
            for r, lo, hi in zip(ranks[first].tolist(), first.tolist(), [*first[1:].tolist(), len(at)], strict=True):
                if r not in positions:
                    heapq.heappush(active, r)
                positions[r].append(at[lo:hi])

        add(np.arange(len(symbol) - 1))
        while active:
            r = heapq.heappop(active)
            lists = positions.pop(r)
            at = np.sort(np.concatenate(lists))
            at = at[np.diff(at, prepend=-1) > 0]
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of equal symbols every second pair, from the left
                kept, taken = [], -1
                for p, q in zip(at.tolist(), after[at].tolist(), strict=True):
                    if p != taken:
                        kept.append(p)
                        taken = q
                at = np.array(kept)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.made[r], -2
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([at, before[at]]))
        left = symbol[symbol != -2]
        ends = np.flatnonzero(left == -1)
        return left[left >= 0], np.diff(ends) - 1

    def words(self, text: str) -> list[str]:
        split = (self.split_ascii if text.isascii() else self.split).findall
        if self.specials is None or not any(s in text for s in self.special):
            return split(text)
        return [w for i, part in enumerate(self.specials.split(text)) for w in ([part] if i % 2 else split(part))]

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words in the index; a long text is split section by section."""
        whole = len(text) <= SLICE_CHARS or any(" " in s for s in self.special)
        parts = []
        for start, end in [(0, len(text))] if whole else sections(text, SLICE_CHARS):
            words = self.words(text[start - 1 if start else 0 : end])
            parts.append(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words)))
        return np.concatenate(parts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, joined, and the number of ids for each text."""
        if self.known_bytes > KNOWN_BYTES:
            self.forget()
        known = len(self.index)
        numbers = [self.numbers(text) for text in texts]
        if len(self.index) > known:
            new = [w.encode() for w in islice(self.index, known, None)]
            self.known_bytes += sum(map(len, new)) + WORD_BYTES * len(new)
            self.append(*self.merge(new))
        at = np.concatenate(numbers)
        lengths = self.word_lengths[at]
        ends = np.cumsum([len(n) for n in numbers])
        return self.word_ids[spans(self.word_starts[at], lengths)], np.diff(np.concatenate([[0], lengths.cumsum()])[ends], prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return self.bytes[spans(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")


CODECS: dict[str, Codec] = {}  # one per worker process


def codec(text: str) -> Codec:
    if text not in CODECS:
        CODECS.clear()
        CODECS[text] = Codec(text)
    return CODECS[text]


def vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def slices(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about SLICE_CHARS in length, or one longer row."""
    start, chars = 0, 0
    for i, n in enumerate(lengths):
        if chars and chars + n > SLICE_CHARS:
            yield start, i
            start, chars = i, 0
        chars += n
    if start < len(lengths):
        yield start, len(lengths)


def encode(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), decoded: bool = False) -> DataFrame:
    """doc_id, the columns in ``keep`` and ids (the token ids of the whole text) of every row.

    With ``decoded``, also the text that the ids stand for, so that a round trip takes one
    Python step. Null text counts as empty and gives no ids; strings of special tokens in a
    text become those tokens; null and repeated ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for b in batches:
            for lo, hi in slices(pc.fill_null(pc.binary_length(b["text"]), 0).to_pylist()):
                part = b.slice(lo, hi - lo)
                ids, counts = coder.encode([t or "" for t in part["text"].to_pylist()])
                ends = counts.cumsum()
                columns = {c: part[c] for c in ("doc_id", *keep)} | {"ids": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids, pa.int32()))}
                if decoded:
                    columns["text"] = pa.array([coder.decode(ids[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)], pa.string())
                yield pa.record_batch(columns)
        coder.forget()  # the worker process may serve other tasks next

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *keep, F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {kept}ids array<int>" + (", text string" if decoded else ""))


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """The rows of ``encode`` with the text their ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for b in batches:
            lengths = pc.fill_null(pc.list_value_length(b["ids"]), 0).to_pylist()
            for lo, hi in slices(lengths):
                part = b.slice(lo, hi - lo)
                ids, ends = part["ids"].flatten().to_numpy(), np.cumsum(lengths[lo:hi])
                texts = [coder.decode(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths[lo:hi], strict=True)]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": part["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every stored document and decode it again: the number of tokens, and digests of ids and text."""
    spec = vocabulary()
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return encode(read_table(spark, tables_dir, "documents"), spec, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"), digest(F.col("text")).alias("decoded_sha256")
    )
