"""Seeded synthetic tables for demos and load tests, drawn from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import synthetic
from strata.session import prepare, read_table


def generate_purchase_lines(
    spark: SparkSession, tables_dir: str, n: int = 20, start: str = "2022-01-01", end: str = "2023-01-01", seed: int = 42
) -> DataFrame:
    """Purchases of 0-10 lines sharing buyer and time, from people and products."""
    prepare(spark)
    return synthetic.purchase_lines(
        read_table(spark, tables_dir, "people"), read_table(spark, tables_dir, "products"), n, start, end, seed
    )


def generate_dirty_sales(spark: SparkSession, tables_dir: str, number_of_rows: int = 100, seed: int = 42) -> DataFrame:
    """Dirty sales rows shaped like the raw sales table's data columns."""
    prepare(spark)
    names = [c for c in read_table(spark, tables_dir, "sale_csv").columns if c not in ("file_name", "line_no")]
    return synthetic.dirty_sales(spark, number_of_rows, seed).toDF(*names)


def generate_nested_purchases(spark: SparkSession, tables_dir: str, rows: int = 20, seed: int = 42) -> DataFrame:
    """Nested purchase documents from people and products."""
    prepare(spark)
    return synthetic.nested_purchases(read_table(spark, tables_dir, "people"), read_table(spark, tables_dir, "products"), rows, seed)
