"""Physical plans: JVM-only expressions, pushdown, and distributed numbering."""

import pytest

from marketlens.plans import customers, delivery, model, quality, report, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [
    (revenue, "revenue_trend"), (revenue, "category_revenue"), (revenue, "top_sellers"),
    (customers, "customer_spend"), (customers, "tier_summary"), (delivery, "review_share"),
    (quality, "health_check"), (model, "delivery_features"), (model, "impute_features"),
    (report, "kpis"),
]


@pytest.mark.parametrize("module,name", LAZY, ids=[n for _, n in LAZY])
def test_no_python_evaluation(spark, small, module, name):
    plan = _plan(getattr(module, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_scans_are_pruned_and_filtered(spark, small):
    df = revenue.revenue_trend(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in text
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in text
    assert "ReadSchema: struct<order_id:string,price:double,freight_value:double>" in text


def test_tiers_and_ranks_use_range_numbering(spark, small):
    tiers = customers.spend_tiers(spark, small)
    ranks = revenue.seller_ranking(spark, small)
    for df in (tiers, ranks):
        text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
        assert "ntile" not in text.lower()
        assert "rank(" not in text.lower()


def test_top_sellers_limits_before_the_shuffle(spark, small):
    df = revenue.top_sellers(spark, small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
