"""Replacing one date range of the purchase lines with a corrected batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import mutations as mu
from strata.session import work_dir
from strata.sources import catalog

MONTH = "purchase_month"


def month_column(df: DataFrame, ts: str = "compra_ts") -> DataFrame:
    return df.withColumn(MONTH, F.date_format(ts, "yyyy-MM"))


def create_lines_table(lines: DataFrame, table: str) -> None:
    """Store purchase lines in one folder per purchase month."""
    catalog.create_partitioned(month_column(lines), table, MONTH)


def _months(first_day: str, last_day: str) -> list[str]:
    d, end = dt.date.fromisoformat(first_day).replace(day=1), dt.date.fromisoformat(last_day)
    out = []
    while d <= end:
        out.append(d.strftime("%Y-%m"))
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def replace_day_range(spark: SparkSession, table: str, batch: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Replace every line bought from first_day to last_day (UTC, both included) with ``batch``.

    The batch is validated first: a row outside the range or with a null time
    fails the job before anything is written.  Then only the month folders
    the range touches are rebuilt -- their rows outside the range plus the
    batch -- staged, and swapped in by dynamic partition overwrite; every
    other month is left as it is.
    """
    lo = F.to_timestamp(F.lit(first_day), "yyyy-MM-dd")
    hi = F.to_timestamp(F.lit(last_day), "yyyy-MM-dd") + F.expr("INTERVAL 1 DAY")
    in_range = (F.col("compra_ts") >= lo) & (F.col("compra_ts") < hi)
    cols = spark.table(table).columns
    data_cols = [c for c in cols if c != MONTH]
    months = _months(first_day, last_day)
    touched = spark.table(table).where(F.col(MONTH).isin(months))
    kept_in_months, _ = mu.delete_where(touched.select(*data_cols), in_range)
    new_state, _ = mu.replace_where(kept_in_months.limit(0), batch.select(*data_cols), in_range)
    stage = work_dir(spark, "range-replace")
    month_column(kept_in_months.unionByName(new_state)).write.parquet(stage)
    catalog.replace_partitions(spark, table, spark.read.parquet(stage), MONTH, months)
    return spark.table(table).select(*data_cols)
