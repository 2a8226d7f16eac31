"""Removing repeated runs of lines by prefix doubling.

Every line gets a rank, its hash; doubling joins the ranks of neighbouring runs, so that after
k rounds two places have equal ranks exactly if their next 2^k lines are equal: they lie in one
common-prefix interval of that depth in the suffix array over line ids.

A line goes if it lies in any run of at least ``min_chars`` characters that stood earlier. Such
a run, however long, is covered by shortest runs of that size: the one that ends with the line,
or the one that opens the run. So each line names only two runs, each by the ranks of the two
doubled runs that cover it, and the earliest place of each name keeps its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

MIN_CHARS = 20  # shorter runs, such as a lone "Yes.", may repeat


def doubled(runs: Column, half: int) -> Column:
    """The runs of twice ``half`` lines, each from two neighbours."""

    def join(x: Column, i: Column) -> Column:
        other = F.get(runs, i + half)
        return F.struct(F.xxhash64(x["rank"], other["rank"]).alias("rank"), (x["chars"] + other["chars"]).alias("chars"))

    return F.transform(F.slice(runs, F.lit(1), F.greatest(F.lit(0), F.size(runs) - half)), join)


def shortest(levels: Column, depth: int, at: Column, min_chars: int, back: bool) -> Column:
    """How many lines from ``at`` on (or, ``back``, up to it) have ``min_chars`` characters; null if all together have fewer."""
    own = F.get(F.get(levels, F.lit(0)), at)["chars"]

    def step(reached: Column, k: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), k)
        place = at - reached["lines"] - size + 1 if back else at + reached["lines"]
        run = F.when(place >= 0, F.get(F.get(levels, k), place))["chars"]
        fits = F.coalesce(reached["chars"] + run < min_chars, F.lit(False))
        return F.struct((reached["lines"] + F.when(fits, size).otherwise(0)).alias("lines"), (reached["chars"] + F.when(fits, run).otherwise(0)).alias("chars"))

    # The longest stretch that is too short, from the largest doubled run to the smallest, and one line more.
    short = F.aggregate(F.array(*map(F.lit, range(depth, -1, -1))), F.struct(F.lit(0).alias("lines"), F.lit(0).alias("chars")), step)["lines"]
    lines = F.when(own >= min_chars, 1).otherwise(short + 1)
    return F.when(lines <= (at + 1 if back else F.size(F.get(levels, F.lit(0))) - at), lines)


def named(levels: Column, at: Column, lines: Column) -> Column:
    """A run of any length with a rank of its own; null without a length."""
    k = F.when(lines == 1, 0).otherwise(F.floor(F.log2(lines)).cast("int"))
    of = F.get(levels, k)
    end = F.get(of, at + lines - F.call_function("shiftleft", F.lit(1), k))["rank"]
    return F.when(lines.isNotNull(), F.struct(at.alias("at"), lines.alias("lines"), F.when(lines == 1, end).otherwise(F.xxhash64(F.get(of, at)["rank"], end)).alias("rank")))


def document() -> Column:
    """What tells documents apart and orders them: rows that share a doc_id differ by their text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def line_ranks(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, at, lines, rank): for each line the shortest runs of ``min_chars`` characters that begin and that end with it."""
    lines = docs.where("doc_id is not null and text is not null").select(document().alias("doc_id"), F.split("text", "\n").alias("lines"))
    longest = lines.agg(F.max(F.size("lines"))).first()[0] or 1
    level = lines.select(
        "doc_id",
        F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("rank"), F.length(x).alias("chars"))).alias("runs0"),
    )
    rounds = longest.bit_length() - 1
    for k in range(rounds):
        level = level.withColumn(f"runs{k + 1}", doubled(F.col(f"runs{k}"), 2**k))
    level = level.select("doc_id", F.array(*(f"runs{k}" for k in range(rounds + 1))).alias("levels"))
    levels, places = F.col("levels"), F.sequence(F.lit(0), F.size(F.get("levels", F.lit(0))) - 1)
    sizes = F.transform(places, lambda at: F.struct(at.alias("at"), shortest(levels, rounds, at, min_chars, False).alias("on"), shortest(levels, rounds, at, min_chars, True).alias("back")))
    sized = level.select("doc_id", "levels", sizes.alias("sizes"))
    starting = F.transform("sizes", lambda x: named(levels, x["at"], x["on"]))
    ending = F.transform(F.filter("sizes", lambda x: x["back"] > 1), lambda x: named(levels, x["at"] - x["back"] + 1, x["back"]))
    runs = F.array_distinct(F.filter(F.concat(starting, ending), lambda r: r.isNotNull()))
    return sized.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.at", "run.lines", "run.rank")


def repeated_spans(ranks: DataFrame) -> DataFrame:
    """Per document the merged spans [start, end) of lines that already stood earlier."""
    first = (
        ranks.groupBy("rank", "lines").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("rank", "lines", F.col("first.doc_id").alias("first_doc"), F.col("first.at").alias("first_at"))
    )
    later = ranks.join(first, ["rank", "lines"]).where("doc_id <> first_doc or at <> first_at")
    runs = later.groupBy("doc_id", "at").agg(F.max(F.col("at") + F.col("lines")).alias("end"))
    order = Window.partitionBy("doc_id").orderBy("at")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("opens", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int")).withColumn("span", F.sum("opens").over(order))
        .groupBy("doc_id", "span").agg(F.min("at").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """The rows of ``docs`` without lines that repeat an earlier run, and two columns with the lines they had and lost.

    Documents count in the order of doc_id. Every line of a repeated run of at least
    ``min_chars`` characters, line breaks not counted, goes. Null text stays null with 0 lines;
    rows without a doc_id stay as they are. Rows that share a doc_id are documents of their own,
    unless their texts are equal too: then they are one. Every column is kept; one that has the
    name of a count is replaced.
    """
    spans = repeated_spans(line_ranks(docs, min_chars)).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    lines = F.split("text", "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("_spans", lambda s: s["end"]))
    ends = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda g: F.slice(lines, g["a"] + 1, g["b"] - g["a"])))
    removed = F.aggregate("_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return docs.join(spans, document() == spans["_id"], "left").select(
        *[docs[c] if c != "text" else F.when(F.col("_spans").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n")).alias("text") for c in docs.columns if c not in counts],
        F.when(docs["text"].isNull(), 0).otherwise(F.size(lines)).alias(counts[0]),
        F.coalesce(removed, F.lit(0)).alias(counts[1]),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document without the lines that repeat an earlier run."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
