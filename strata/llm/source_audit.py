"""How far the sources of a corpus differ in their words, language by language.

``bytes.translate`` lowers the letters of a text and blanks everything between words in one
pass, ``bytes.split`` and a Counter for each document give its terms with their frequencies,
and Spark adds up the few terms that occur. Shares of terms are whole numbers of a billionth,
so all results are exact.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import split_words, translate_table
from strata.session import read_table, work_dir

TABLE = translate_table(string.ascii_lowercase)
MIN_DOCS = 3  # documents of a language that a term must occur in
TOP_TERMS = 200
ENTRIES = 1_000_000  # terms of documents that a task adds up at once
BUCKET_ROWS = 500_000  # shares of terms compared at once
TILE = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, in parts still to be added up.

    Null text, lang and source count as empty. Every group also has a row with a null term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        group: list[int] = []
        terms: list[bytes] = []
        n: list[int] = []

        def added() -> pa.RecordBatch:
            entries = pa.table({"group": pa.array(group, pa.int32()), "term": pa.array(terms, pa.binary()), "n": pa.array(n, pa.int64())})
            total = entries.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")])
            keys = list(groups)
            of = np.concatenate([total["group"].to_numpy(), np.arange(len(keys))]).astype(np.int64)
            none = pa.nulls(len(keys))
            join = lambda column, last, kind: pa.concat_arrays([*(c.cast(kind) for c in column.chunks), last.cast(kind)])
            zero = pa.array(np.zeros(len(keys), np.int64))
            columns = {c: pa.array([k[i] for k in keys], pa.string()).take(pa.array(of)) for i, c in enumerate(("lang", "source"))}
            columns |= {"term": join(total["term"], none, pa.string()), "n": join(total["n_sum"], zero, pa.int64()), "docs": join(total["n_count"], zero, pa.int64())}
            for kept in (groups, group, terms, n):
                kept.clear()
            return pa.record_batch(columns)

        for b in batches:
            for text, lang, source in zip(b["text"], b["lang"].to_pylist(), b["source"].to_pylist(), strict=True):
                counts: Counter[bytes] = Counter()
                for words in split_words((text.as_py() or "").encode().translate(TABLE)):
                    counts.update(words)
                group.extend(repeat(groups.setdefault((lang, source), len(groups)), len(counts)))
                terms.extend(counts)
                n.extend(counts.values())
                if len(terms) > ENTRIES:
                    yield added()
        if groups:
            yield added()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: str | Column, total: str, terms: str) -> Column:
    """1 + the whole part of 10^9 (n + 1) / (total + terms), exact for any count."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    top = (n + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", top, (total + terms).cast("decimal(20,0)"))


def excess(p: str, q: str) -> Column:
    """How far a share p departs from q: the whole part of (p - q)^2 / q."""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def compared(key: tuple, shares: pa.Table, groups: pa.Table) -> pa.Table:
    """The excess of every source's shares over every other source's, added up over the terms of a bucket."""
    lang = key[0].as_py()
    names = groups["source"].to_pylist()
    place = {s: i for i, s in enumerate(names)}
    rest = groups["rest"].to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    terms = shares["term"].combine_chunks().dictionary_encode()
    row, column = terms.indices.to_numpy(), np.fromiter(map(place.__getitem__, shares["source"].to_pylist()), np.int64, len(shares))
    order = np.argsort(row, kind="stable")
    row, column, p = row[order], column[order], shares["p"].to_numpy()[order]
    height = max(1, TILE // max(1, len(names)))
    for lo in range(0, len(terms.dictionary), height):
        hi = min(lo + height, len(terms.dictionary))
        at = slice(*np.searchsorted(row, [lo, hi]))
        tile = np.tile(rest, (hi - lo, 1))  # sources without a term have the share of zero occurrences
        tile[row[at] - lo, column[at]] = p[at]
        for j in range(len(names)):
            q = tile[:, j : j + 1]
            total[:, j] += ((tile - q) ** 2 // q).sum(axis=0)
    a, b = np.nonzero(total)
    pick = lambda i: pa.array(names, pa.string()).take(pa.array(i))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": pick(a), "item": pick(b), "value": total[a, b]})


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A language keeps the terms of at least ``min_docs`` of its documents. Part ``pair`` compares
    a source with each other source of its language, part ``term`` lists the terms it uses more
    than its language does, at most ``top_terms``. The higher the value, the larger the difference;
    ties rank by item. A language without kept terms has pairs of value 0; an empty table gives none.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "source-audit")
    term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    counts.where("term is not null").join(kept.drop("docs"), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n").write.parquet(f"{folder}/kept")
    uses = spark.read.parquet(f"{folder}/kept")

    langs = uses.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups.withColumn("rest", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms"))).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    uses = uses.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))

    typical = uses.withColumn("q", share("lang_n", "lang_total", "terms")).where("p > q")
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    by_term = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess("p", "q").alias("value"))
    by_term = by_term.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)

    buckets = max(1, -(-spark.read.parquet(f"{folder}/kept").count() // BUCKET_ROWS))
    dealt = uses.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"))
    sources = groups.where("terms > 0").select("lang", "source", "rest", F.expr(f"explode(sequence(0L, {buckets - 1}L)) AS bucket"))
    parts = dealt.groupBy("lang", "bucket").cogroup(sources.groupBy("lang", "bucket")).applyInArrow(compared, "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    by_pair = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranks).alias("rank"))
    return by_pair.unionByName(by_term)


def corpus_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all stored documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
