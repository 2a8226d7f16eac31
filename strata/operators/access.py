"""Row-level filtering and column masking by group membership.

Membership is ``(login, group_name)``; entitlement is
``(group_name, country_code, sees_all)``.  A login in no group sees nothing,
groups add up, logins compare exactly (case matters) and a null country is
visible only through ``sees_all``.  The stored views read the viewer with
``current_user()`` at query time; the same SQL runs with a bound viewer for
an explicit login.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_FILTER_SQL = """
SELECT p.*
FROM {people} p
WHERE EXISTS (
  SELECT 1
  FROM {members} m JOIN {countries} g ON m.group_name = g.group_name
  WHERE m.login = {viewer}
    AND (g.sees_all OR g.country_code = p.pais)
)
"""

MASKED_SQL = """
SELECT l.compra_id,
       CASE WHEN l.id_pessoa IS NULL THEN NULL
            WHEN EXISTS (
              SELECT 1 FROM {members} m JOIN {countries} g ON m.group_name = g.group_name
              WHERE m.login = {viewer} AND g.sees_all)
            THEN CAST(l.id_pessoa AS STRING)
            ELSE sha2(concat({salt}, CAST(l.id_pessoa AS STRING)), 256)
       END AS user_ref,
       l.id_product, l.compra_ts, l.valor, l.pais, l.loaded_at
FROM {lines} l
"""


def row_filter_sql(people: str, members: str, countries: str, viewer: str = "current_user()") -> str:
    return ROW_FILTER_SQL.format(people=people, members=members, countries=countries, viewer=viewer)


def masked_sql(lines: str, members: str, countries: str, salt: str, viewer: str = "current_user()") -> str:
    return MASKED_SQL.format(lines=lines, members=members, countries=countries, viewer=viewer, salt=salt)


def visible_rows_per_login(people: DataFrame, members: DataFrame, countries: DataFrame) -> DataFrame:
    """For every login with a group, how many people rows its row filter shows.

    People are first counted per country, so the work joins a handful of
    (login, country) pairs to per-country counts instead of pairing every
    login with every person; a login with ``sees_all`` sees the total.
    """
    logins = members.select("login").distinct()
    grants = members.select("login", "group_name").distinct().join(countries, "group_name")
    admins = grants.where(F.col("sees_all")).select("login").distinct().withColumn("_all", F.lit(True))
    pairs = grants.where(F.col("country_code").isNotNull()).select("login", "country_code").distinct()
    per_country = people.where(F.col("pais").isNotNull()).groupBy(F.col("pais").alias("country_code")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    by_country = pairs.join(per_country, "country_code").groupBy("login").agg(F.sum("_n").alias("_n"))
    total = people.count()
    out = logins.join(admins, "login", "left").join(by_country, "login", "left")
    return out.select(
        "login",
        F.when(F.col("_all"), F.lit(total)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias(
            "visible_rows"
        ),
    )
