"""Physical plans: filters reach the scan, columns are pruned, no Python evaluation."""

from __future__ import annotations

from strata.plans import orders, purchase_files, purchases


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(purchases.purchases_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(pais), EqualTo(pais,BR)]" in p


def test_date_range_is_pushed_and_columns_pruned(spark, sf001):
    p = plan(purchases.purchases_in_date_range(spark, sf001))
    assert "GreaterThanOrEqual(compra_ts" in p and "LessThan(compra_ts" in p
    q = plan(purchases.purchases_in_dollars(spark, sf001))
    assert "ReadSchema: struct<id_pessoa:bigint,valor:double>" in q


def test_version_range_is_pushed(spark, sf001):
    p = plan(orders.order_changes_in_range(spark, sf001))
    assert "GreaterThanOrEqual(_commit_version,101)" in p


def test_small_dimension_is_broadcast(spark, sf001):
    p = plan(purchases.lines_with_supplier(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_no_python_evaluation(spark, sf001):
    for df in (
        purchase_files.explode_purchase_items(spark, sf001),
        purchase_files.flatten_purchases_by_variant(spark, sf001),
        orders.order_monthly_rollup(spark, sf001),
        purchases.purchase_profile(spark, sf001),
    ):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "CartesianProduct" not in p


def test_rollup_aggregates_partially_before_the_shuffle(spark, sf001):
    p = orders.order_monthly_rollup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert p.count("HashAggregate") >= 2
