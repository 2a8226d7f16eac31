"""Gold reports on buyers and products, each rebuilt from the raw or silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.scalars import month_key
from strata.plans import sales
from strata.plans.purchases import read_lines
from strata.session import read_table
from strata.sources import catalog


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of products bought together: the purchases with both and how far that exceeds chance.

    The pairs of a purchase come from a join, whose skewed partitions adaptive execution
    splits, so that a purchase with very many products doesn't keep one task busy.
    """
    baskets = read_lines(spark, tables_dir).where("id_product is not null").select("compra_id", "id_product").distinct()
    a, b = (baskets.select("compra_id", F.col("id_product").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "compra_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("purchases"))
    single = baskets.groupBy("id_product").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("id_product").alias(f"product_{side}"), F.col("n").alias(f"purchases_{side}")), f"product_{side}")
    total = baskets.agg(F.count_distinct("compra_id").alias("total"))
    lift = F.col("purchases") * F.col("total") / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return pairs.crossJoin(F.broadcast(total)).select("product_a", "product_b", "purchases", "purchases_a", "purchases_b", lift.alias("lift"))  # one row


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buyers of each month of first purchase come back in later months, and what they spend.

    Lines are added up per buyer and month first, so a buyer with very many lines is a few rows.
    """
    months = read_lines(spark, tables_dir).where("id_pessoa is not null").groupBy("id_pessoa", F.trunc("compra_ts", "month").alias("month")).agg(F.sum("valor").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("id_pessoa"))
    since = F.months_between("month", "first").cast("int").alias("months_since")
    counts = months.withColumn("first", first).groupBy(month_key("first").alias("cohort"), since).agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", everyone.alias("cohort_buyers"), "buyers", "revenue")


def active_buyers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct buyers of every day, of the week and of the 30 days that end with it.

    A buyer counts from an active day until the window has passed or the next active day takes
    over. So each active day gives one entry and one exit for each window, however long it is.
    """
    lines = read_lines(spark, tables_dir).select("id_pessoa", F.to_date("compra_ts").alias("day"))
    active = lines.where("id_pessoa is not null").distinct()
    gap = F.date_diff(F.lead("day").over(Window.partitionBy("id_pessoa").orderBy("day")), "day")
    windows = {"buyers_day": 1, "buyers_7_days": 7, "buyers_30_days": 30}
    moves = [F.struct("day", *(F.lit(1).alias(w) for w in windows))]
    for name, days in windows.items():
        exits = F.date_add("day", F.least(F.lit(days), F.coalesce("gap", F.lit(days))))
        moves.append(F.struct(exits.alias("day"), *(F.lit(-1 if w == name else 0).alias(w) for w in windows)))
    daily = active.withColumn("gap", gap).select(F.inline(F.array(*moves))).groupBy("day").agg(*(F.sum(w).alias(w) for w in windows))
    calendar = lines.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    return calendar.join(daily, "day", "left").select("day", *(F.coalesce(F.sum(w).over(so_far), F.lit(0)).alias(w) for w in windows))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the revenue reported for each month changed with every later month's late lines."""
    amount = lambda rows: F.coalesce(F.sum(rows), F.lit(0.0))
    added = read_lines(spark, tables_dir).groupBy(month_key("compra_ts").alias("purchase_month"), month_key("loaded_at").alias("load_month")).agg(F.count("*").alias("lines_added"), amount("valor").alias("revenue_added"))
    month = Window.partitionBy("purchase_month")
    until = month.orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_time = F.when(F.col("load_month") <= F.col("purchase_month"), F.col("revenue_added"))
    return added.select("*", F.sum("revenue_added").over(until).alias("revenue_reported"), F.coalesce(F.sum(in_time).over(month), F.lit(0.0)).alias("revenue_at_close"))


def customer_overview(people: DataFrame, lines: DataFrame, csv_sales: DataFrame) -> DataFrame:
    """One row per customer of any source; rows without a customer share one with a null id.

    Each source is added up on its own and the parts are stacked and grouped, which matches
    null ids and needs no outer join.
    """
    registered = people.select("id_pessoa", F.lit(True).alias("registered"), "nome", "pais")
    bought = lines.groupBy("id_pessoa").agg(
        F.count_distinct("compra_id").alias("purchases"), F.sum("valor").alias("lines_value"), F.min("compra_ts").alias("first_purchase"), F.max("compra_ts").alias("last_purchase")
    )
    sold = csv_sales.groupBy(F.col("user_id").alias("id_pessoa")).agg(F.count("*").alias("csv_sales"), F.sum("value").alias("csv_value"))
    parts = registered.unionByName(bought, allowMissingColumns=True).unionByName(sold, allowMissingColumns=True)
    one = lambda c, missing: F.coalesce(F.max(c), F.lit(missing))  # at most one part has a value
    return parts.groupBy("id_pessoa").agg(
        one("registered", False).alias("registered"), F.max("nome").alias("nome"), F.max("pais").alias("pais"),
        one("purchases", 0).alias("purchases"), one("lines_value", 0.0).alias("lines_value"), F.max("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        one("csv_sales", 0).alias("csv_sales"), one("csv_value", 0).cast("decimal(38,2)").alias("csv_value"),
    )


def gold_customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the gold table of customers with one built from people, purchase lines and CSV sales."""
    silver = sales.silver_rows(sales.read_sales(spark, tables_dir))
    table = f"{catalog.scratch_namespace(spark, 'gold')}.customer_overview"
    catalog.overwrite(customer_overview(read_table(spark, tables_dir, "people"), read_lines(spark, tables_dir), silver), table)
    return spark.table(table)


# -- expected-result SQL (DuckDB dialect, raw tables as views under their names) ----------------------
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT compra_id, id_product FROM purchase_lines WHERE id_product IS NOT NULL),
s AS (SELECT id_product, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.id_product AS product_a, y.id_product AS product_b, COUNT(*) AS purchases
      FROM b x JOIN b y ON x.compra_id = y.compra_id AND x.id_product < y.id_product GROUP BY 1, 2)
SELECT product_a, product_b, purchases, sa.n AS purchases_a, sb.n AS purchases_b,
       purchases * (SELECT COUNT(DISTINCT compra_id) FROM b) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.id_product = product_a JOIN s sb ON sb.id_product = product_b
"""

BUYER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT id_pessoa, date_trunc('month', compra_ts AT TIME ZONE 'UTC') AS m, valor FROM purchase_lines WHERE id_pessoa IS NOT NULL),
f AS (SELECT id_pessoa, MIN(m) AS c FROM l GROUP BY 1),
n AS (SELECT c, COUNT(*) AS cohort_buyers FROM f GROUP BY 1)
SELECT strftime(c, '%Y_%m') AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, cohort_buyers,
       COUNT(DISTINCT id_pessoa) AS buyers, SUM(valor) AS revenue
FROM l JOIN f USING (id_pessoa) JOIN n USING (c) GROUP BY c, m, cohort_buyers
"""

ACTIVE_BUYERS_BY_DAY_SQL = """
WITH l AS (SELECT DISTINCT id_pessoa, CAST(compra_ts AT TIME ZONE 'UTC' AS DATE) AS d FROM purchase_lines),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, COUNT(DISTINCT id_pessoa) FILTER (WHERE d = day) AS buyers_day,
       COUNT(DISTINCT id_pessoa) FILTER (WHERE d > day - 7) AS buyers_7_days, COUNT(DISTINCT id_pessoa) AS buyers_30_days
FROM days LEFT JOIN l ON d <= day AND d > day - 30 GROUP BY day
"""

REVENUE_RESTATEMENTS_SQL = """
WITH l AS (SELECT strftime(compra_ts AT TIME ZONE 'UTC', '%Y_%m') AS purchase_month, strftime(loaded_at AT TIME ZONE 'UTC', '%Y_%m') AS load_month, valor FROM purchase_lines),
g AS (SELECT purchase_month, load_month, COUNT(*) AS lines_added, COALESCE(SUM(valor), 0) AS revenue_added FROM l GROUP BY 1, 2)
SELECT g.*, (SELECT COALESCE(SUM(valor), 0) FROM l WHERE l.purchase_month = g.purchase_month AND l.load_month <= g.load_month) AS revenue_reported,
       (SELECT COALESCE(SUM(valor), 0) FROM l WHERE l.purchase_month = g.purchase_month AND l.load_month <= g.purchase_month) AS revenue_at_close
FROM g
"""

GOLD_CUSTOMER_OVERVIEW_SQL = f"""
WITH c AS (SELECT {sales._whole('user_id')} AS id, COUNT(*) AS n, SUM({sales._money('value')}) AS v FROM sale_csv GROUP BY 1),
l AS (SELECT id_pessoa AS id, COUNT(DISTINCT compra_id) AS n, SUM(valor) AS v, MIN(compra_ts) AS a, MAX(compra_ts) AS b FROM purchase_lines GROUP BY 1),
i AS (SELECT id FROM c UNION SELECT id FROM l UNION SELECT id_pessoa FROM people)
SELECT i.id AS id_pessoa, p.id_pessoa IS NOT NULL AS registered, nome, pais, COALESCE(l.n, 0) AS purchases, COALESCE(l.v, 0) AS lines_value,
       l.a AS first_purchase, l.b AS last_purchase, COALESCE(c.n, 0) AS csv_sales, CAST(COALESCE(c.v, 0) AS DECIMAL(38,2)) AS csv_value
FROM i LEFT JOIN c ON c.id IS NOT DISTINCT FROM i.id LEFT JOIN l ON l.id IS NOT DISTINCT FROM i.id LEFT JOIN people p ON p.id_pessoa = i.id
"""
