"""Column-name helpers: cleaning, ordered renaming and per-user namespace names."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters deleted from column names: space, newline, tab and , ; { } ( ) =
NAME_JUNK = re.compile(r"[ \n\t,;{}()=]")


class BadColumnNames(ValueError):
    """Cleaning or renaming produced an empty or repeated column name."""


def clean_name(name: str) -> str:
    return NAME_JUNK.sub("", name)


def _check(names: list[str]) -> None:
    if any(n == "" for n in names):
        raise BadColumnNames(f"empty column name in {names}")
    seen = set()
    for n in names:
        if n in seen:
            raise BadColumnNames(f"repeated column name {n!r} in {names}")
        seen.add(n)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Delete spaces, line breaks, tabs and ,;{}()= from every name, in one projection."""
    new = [clean_name(c) for c in df.columns]
    _check(new)
    return df.toDF(*new)


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply old-to-new pairs one after another; an absent old name does nothing."""
    names = list(df.columns)
    for old, new in mapping.items():
        names = [new if n == old else n for n in names]
    _check(names)
    return df.toDF(*names)


def column_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The frame's column names by 0-based position."""
    return spark.createDataFrame(list(enumerate(df.columns)), "position int, name string")


def name_changes(spark: SparkSession, before: DataFrame, after: DataFrame) -> DataFrame:
    """Original and new name of each column by position."""
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(before.columns, after.columns))]
    return spark.createDataFrame(rows, "position int, original_name string, clean_name string")


def schema_name(login: Column | str) -> Column:
    """'<login before @>_schema'; null when there is no '@', the part is empty or holds white space."""
    c = F.col(login) if isinstance(login, str) else login
    user = F.substring_index(c, "@", 1)
    ok = c.contains("@") & (F.length(user) > 0) & ~user.rlike(r"\s")
    return F.when(ok, F.concat(user, F.lit("_schema")))
