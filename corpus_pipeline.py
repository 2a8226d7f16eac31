"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, tables_dir), works on what the stage before has kept, and
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, curriculum, line_runs, ngram_join, toxicity
from strata.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the stored labels, doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier run; those with nothing else go."""
    counts = ("_lines_before", "_lines_removed")
    kept = line_runs.drop_repeated_lines(docs, counts=counts).where(F.col(counts[1]) < F.greatest(F.lit(1), F.col(counts[0]))).drop(*counts)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of every class of near copies."""
    copies = ngram_join.similar_documents(docs, count_links=False).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks."""
    return curriculum.in_training_order(docs, curriculum.rotating_schedule(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, position and token ids of every document of the mix; training takes them by position, then doc_id."""
    return bpe.encode(docs, bpe.vocabulary(), keep=("position",))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the token ids of the training corpus and their order."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
