"""Session settings and the shared work folder every job writes into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin what results depend on (UTC) and keep adaptive execution on.

    AQE re-plans at run time: it coalesces small shuffle partitions, splits
    skewed join partitions (one buyer holds a large share of purchase lines)
    and turns a join into a broadcast once a side is measured to be small.
    Coalescing aims at a partition size (128 MB) rather than at the most
    tasks, so a large shuffle gets partitions that fit executor memory and a
    small one is not spread over hundreds of near-empty tasks; the initial
    partition count stays the cluster's ``spark.sql.shuffle.partitions``.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Only when the session names none (a laptop or a test) is a private
    folder created and registered, so later calls agree on it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and sc.getCheckpointDir() is None:
        # DataFrame.checkpoint() writes below the context's folder; name the same one.
        sc.setCheckpointDir(root)
    if not root:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
            # The setting is fixed at start-up; register a private folder with the context instead.
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_id() -> str:
    """Identifier of one run, shared by every row the run writes."""
    return uuid.uuid4().hex
