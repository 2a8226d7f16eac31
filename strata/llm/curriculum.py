"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that changes linearly over training time. The integral of
that schedule, scaled to the source's token target, is its cumulative demand; every
document (and every repeat of it) sits at some token offset of its source, and the
inverse of the demand turns that offset into the moment at which training reaches
it. Sorting by that position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import word_count
from strata.session import read_table

CYCLE = (5.0, 2.0, 1.0)
ROWS_EACH = 1000  # documents whose running total one window task adds up


def rotating_schedule(docs: DataFrame, cycle: tuple = CYCLE) -> DataFrame:
    """Weights for the sources of ``docs``: by code point, null last, they take the weights of ``cycle`` in turn.

    Every second source starts at 1.5 times its mean weight and ends at half of it; the others rise likewise.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("place") % len(cycle) + 1).cast("int"))
    early = F.when(F.col("place") % 2 == 0, 1.5).otherwise(0.5)
    return docs.select("source").distinct().withColumn("place", place).select("source", (weight * early).alias("start"), (weight * (2 - early)).alias("end"))


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float, most: float) -> DataFrame:
    """Tokens each source gives to the mix; one row per source.

    The total of ``share`` times all tokens is split by mean weight. No source gives more
    than ``most`` times its size; what it can't give is split among the others by weight.
    """
    per_source = sizes.join(schedule, sizes["source"].eqNullSafe(schedule["source"])).drop(schedule["source"])
    weight = (F.col("start") + F.col("end")) / 2
    cap = F.col("source_size") * most
    # The sources that reach their cap are those with the least size per weight; one row a source, in that order.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum(F.col("source_size")).over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        per_source.withColumn("weight", weight).withColumn("cap", cap.cast("double"))
        .withColumn("level", left / weights_left)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "start", "end", "target")
    )


def moment(share_done: Column) -> Column:
    """Training time from 0 to 1 at which a linear schedule has asked for this share of its demand."""
    a, b = F.col("start"), F.col("end")
    return F.when(F.abs(b - a) < 1e-12, share_done).otherwise((F.sqrt(a * a + (b - a) * (a + b) * share_done) - a) / (b - a))


def mix_sources(docs: DataFrame, schedule: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often and when training takes each document, in training order.

    ``docs`` has doc_id, source and text; ``schedule`` has source, start and end (weights).
    Returns one row per document: doc_id, source, size (words), source_size, target,
    positions (training times of its repeats, from 0 to 1; empty if not taken) and
    position (what the rows are range-sorted by: the first of these, or beyond 1).

    Null text has size 0, and null is a source of its own. Repeated rows count each.
    Sources are taken in a seeded hash order, so reruns agree.
    """
    columns = ["doc_id", "source", "size", "source_size", "target", "positions", "position"]
    return with_positions(docs, schedule, share, most, seed).select(columns).orderBy("position", "doc_id")


def with_positions(docs: DataFrame, schedule: DataFrame, share: float, most: float, seed: int) -> DataFrame:
    """The columns of ``mix_sources``, unsorted, and each document's whole row as the struct ``row``."""
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rows") / ROWS_EACH))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals, schedule, share, most).join(totals.select(F.col("source").alias("of"), parts.alias("parts")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("part", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("parts")))
    )
    # Running totals in two steps, so that a source with a third of all rows is spread over many tasks.
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(F.col("source").alias("of"), F.col("part").alias("at")).agg(F.sum("size").alias("part_size"))
        .withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0))).drop("part_size")
    )
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("part_start") + F.coalesce(F.col("inner_start"), F.lit(0)) + F.col("size") / 2  # a document's middle
    times = F.ceil((F.col("target") - F.col("offset")) / F.col("source_size"))
    reached = lambda turn: (F.col("offset") + turn * F.col("source_size")) / F.col("target")
    return (
        placed.withColumn("inner_start", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .withColumn("offset", offset)
        .withColumn("times", F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(times, F.lit(int(most))))).otherwise(0).cast("int"))
        .withColumn("positions", F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda turn: moment(reached(turn)))).otherwise(F.array().cast("array<double>")))
        .withColumn("position", F.when(F.col("times") > 0, F.col("positions")[0]).otherwise(1 + F.col("draw") / 2.0**64 + 0.5))
    )


def in_training_order(docs: DataFrame, schedule: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The documents' rows as training takes them: repeated and range-sorted by position, then doc_id.

    The column position is added, in place of any that ``docs`` has, as files written from
    these rows may be read in another order. Every row keeps its own turns, also where
    several share a doc_id or have none. Arguments are those of ``mix_sources``.
    """
    turns = with_positions(docs, schedule, share, most, seed).select("row", F.explode("positions").alias("at"))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "position"]
    return turns.select(*own, F.col("at").alias("position")).orderBy("position", "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all stored documents by source; per document the words that training takes from it."""
    docs = read_table(spark, tables_dir, "documents")
    mix = mix_sources(docs, rotating_schedule(docs))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "position")
