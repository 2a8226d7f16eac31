"""Benchmark questions and answers inside training texts.

Every run of ``window`` words of a benchmark text becomes a pattern of one Aho-Corasick
automaton, which reads the words of each document once; the places it finds are given as
character offsets of the original text.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import split_words, translate_table
from strata.session import read_table, shared_root

WINDOW = 10
MAX_WINDOWS = 250_000  # in one automaton, which then takes about 200 MB
TABLE = translate_table(string.digits + string.ascii_lowercase)


def word_runs(text: str | None, window: int) -> Iterator[list[str]]:
    """Every run of ``window`` words of a text, a piece of the text at a time; a shorter text is one run, one without words none."""
    words: list[bytes] = []
    whole = True
    for piece in split_words((text or "").encode().translate(TABLE)):
        words += piece
        if len(words) >= window:
            whole = False
            yield [b" ".join(words[i : i + window]).decode() for i in range(len(words) - window + 1)]
            del words[: len(words) - window + 1]
    if whole and words:
        yield [b" ".join(words).decode()]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, words) for every run of ``window`` words of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for item, text in zip(b["item"].to_pylist(), b["text"], strict=True):
                for runs in word_runs(text.as_py(), window):
                    yield pa.record_batch({"item": pa.array([item] * len(runs), pa.string()), "words": pa.array(runs, pa.string())})

    return benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).mapInArrow(run, "item string, words string")


class Matcher:
    """An automaton over word numbers that knows the items of every run of words."""

    def __init__(self, runs: pa.Table):
        self.numbers: dict[bytes, int] = {}
        items: dict[tuple[int, ...], set[str | None]] = {}
        for item, words in zip(runs["item"].to_pylist(), runs["words"].to_pylist(), strict=True):
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words.encode().split(b" "))
            items.setdefault(key, set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in items.items():
            self.automaton.add_word(key, (len(key), found))
        self.automaton.make_automaton()

    def find(self, data: bytes) -> tuple[int, list[list[int]], set[str | None]]:
        """The number of words, the runs of hit words (first, behind the last) and the items found."""
        numbers: list[int] = []
        for words in split_words(data):
            numbers.extend(map(self.numbers.get, words, repeat(0)))
        runs, items = [], set()
        if self.numbers:
            for last, (length, found) in self.automaton.iter(tuple(numbers)):
                runs.append([last - length + 1, last + 1])
                items |= found
        return len(numbers), joined(runs), items


def joined(runs: list[list[int]]) -> list[list[int]]:
    """Runs in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for first, end in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def character_spans(text: str, data: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """Where runs of words begin and end in the original text, in characters from 0."""
    edges = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) == 32, prepend=True, append=True))
    raw, spans, byte, char = text.encode(), [], 0, 0
    for first, end in runs:
        span = []
        for edge in (int(edges[2 * first]), int(edges[2 * end - 1])):
            char += len(raw[byte:edge].decode())
            byte = edge
            span.append(char)
        spans.append({"start": span[0], "end": span[1]})
    return spans


MATCHERS: dict[str, Matcher] = {}  # one per worker process
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_hit, items and spans of every row.

    A word is hit inside any occurrence of a run of words of the benchmark. ``items`` has the
    ids of the items found, without nulls, and ``spans`` the hit stretches of the original text.
    Null and empty texts have no words and no hits; repeated and null doc_ids are kept.
    Equal texts under several item ids are all named. One automaton holds the benchmark;
    beyond MAX_WINDOWS runs of words it is dealt over several, which read the texts in turn.
    """
    shared_root(docs.sparkSession)
    runs = benchmark_windows(benchmark, window).distinct().checkpoint()
    parts = max(1, -(-runs.count() // MAX_WINDOWS))
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(None).cast("array<array<int>>").alias("runs"), F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        found = read_once(found, runs.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).toArrow(), last=part == parts - 1)
        if part < parts - 1:
            found = found.checkpoint()
    return found


def read_once(docs: DataFrame, runs: pa.Table, last: bool) -> DataFrame:
    """Add what one automaton finds to the rows; the last one gives the result."""
    shared = docs.sparkSession.sparkContext.broadcast(runs)  # about MAX_WINDOWS rows of a few words
    number = uuid.uuid4().hex

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if number not in MATCHERS:
            MATCHERS.clear()
            MATCHERS[number] = Matcher(shared.value)
        matcher = MATCHERS[number]
        for b in batches:
            rows = []
            for text, runs, items in zip(b["text"], b["runs"].to_pylist(), b["items"].to_pylist(), strict=True):
                text = text.as_py() or ""
                data = text.encode().translate(TABLE)
                n_words, hit, names = matcher.find(data)
                hit, names = joined([*(runs or []), *hit]), sorted({*(items or []), *names} - {None})
                if last:
                    rows.append({"n_words": n_words, "n_hit": sum(end - first for first, end in hit), "items": names, "spans": character_spans(text, data, hit) if hit else []})
                else:
                    rows.append({"runs": hit, "items": names})
            kept = {"doc_id": b["doc_id"]} if last else {"doc_id": b["doc_id"], "text": b["text"]}
            yield pa.record_batch(kept | {f.name: pa.array([r[f.name] for r in rows], f.type) for f in (RESULT if last else SO_FAR)})

    return docs.mapInArrow(read, f"doc_id long, {FOUND}" if last else "doc_id long, text string, runs array<array<int>>, items array<string>")


RESULT = pa.schema({"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})
SO_FAR = pa.schema({"runs": pa.list_(pa.list_(pa.int32())), "items": pa.list_(pa.string())})


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document repeats the stored benchmark, and which items it holds."""
    found = find_benchmarks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
