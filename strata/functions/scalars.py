"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Change-row kinds of a row-level change feed.
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
CHANGE_TYPES = (INSERT, DELETE, PREIMAGE, POSTIMAGE)


def change_sign(change_type: Column | str = "_change_type") -> Column:
    """+1 for a row entering the table, -1 for a row leaving it, else null."""
    c = F.col(change_type) if isinstance(change_type, str) else change_type
    return (
        F.when(c.isin(INSERT, POSTIMAGE), F.lit(1))
        .when(c.isin(DELETE, PREIMAGE), F.lit(-1))
        .cast("int")
    )


def signed(measure: Column, change_type: Column | str = "_change_type") -> Column:
    """A measure weighted by the change sign; null when either side is null."""
    return change_sign(change_type) * measure


def null_flag(c: Column | str) -> Column:
    """1 when the value is null, else 0."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull().cast("int")


def month_key(ts: Column | str) -> Column:
    """Month label 'yyyy_MM' of a timestamp in the session time zone (UTC)."""
    return F.date_format(ts, "yyyy_MM")


def utc_day(ts: Column | str) -> Column:
    """Day label 'yyyy-MM-dd' of a timestamp in the session time zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd")


def clean_country(c: Column | str) -> Column:
    """Trimmed upper-case country code; 'NONE', empty text and null become null."""
    c = F.col(c) if isinstance(c, str) else c
    up = F.upper(strip_space(c))
    return F.when(up.isin("NONE", ""), F.lit(None).cast("string")).otherwise(up)


def strip_space(c: Column | str) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")


def text_to_long(c: Column | str) -> Column:
    """Whole number from text, ignoring surrounding white space; anything else is null."""
    t = strip_space(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def text_to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal from text such as '150', ' 150.0 ' or '1e2'; anything else is null."""
    t = strip_space(c)
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast(f"decimal({precision},{scale})"))
