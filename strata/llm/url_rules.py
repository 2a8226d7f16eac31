"""Allow and block rules for URLs, looked up by hashed host suffixes and path prefixes.

A URL is expanded into every (host suffix, path prefix) a rule could name. Short
hash prefixes of these meet the rules' in an equi-join, which stays small and
works for rule lists of any size; the full digest then confirms a match, and the
longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
PREFIX_BITS = 32


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without '://'."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    host, path = part(1), part(2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def expressions(host: Column, path: Column) -> Column:
    """Every 'host suffix + path prefix' of a URL, cut at the dots of the host and the slashes of the path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(path, "/")  # '/a/b' gives '', 'a', 'b'; each but the last ends in a slash
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict of the longest matching rule for every URL.

    ``rules`` has rule ('host/path/', ending in a slash) and verdict. A rule fits its
    host and all subdomains if the path starts with the rule's. Returns page_id, host,
    path, rule (null if none fits) and verdict (``default`` then). Null URLs and URLs
    without '://' have an empty host and path, which no rule fits. Repeated pages are
    judged each; of repeated rules 'block' wins.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    digest = lambda c: F.sha2(c, 256)
    short = lambda c: F.substring(c, 1, PREFIX_BITS // 4)
    known = (
        rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
        .select("rule", "verdict", digest(F.col("rule")).alias("rule_digest")).withColumn("short", short(F.col("rule_digest")))
    )
    asked = (
        pages.select("host", "path").distinct().select("host", "path", F.explode(expressions(F.col("host"), F.col("path"))).alias("expression"))
        .withColumn("digest", digest(F.col("expression"))).withColumn("short", short(F.col("digest")))
    )
    fits = asked.join(known, "short").where(F.col("digest") == F.col("rule_digest"))
    decided = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return (
        pages.join(decided, ["host", "path"], "left")
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored page's URL by the standing rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
