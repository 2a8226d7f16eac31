"""strata: layered (bronze, silver, gold) lakehouse jobs on stock Apache Spark.

The package turns landed CSV and JSON into typed tables, applies row-level table
changes over plain Parquet with an append-only change log, keeps quality metrics
and rollups current from that log, and offers parameterised queries, cleaning
helpers and access-controlled views.  Every job is a DataFrame plan: Spark does
the partitioning, shuffling and pushdown.
"""

__version__ = "0.1.0"
