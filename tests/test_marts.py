"""Customer, delivery, quality, model-input and KPI marts against reference SQL."""

import os

import pytest

from marketlens.plans import customers, delivery, model, payments, quality, report, revenue
from tests import expected
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (customers, "customer_spend", customers.CUSTOMER_SPEND_SQL),
    (customers, "spend_tiers", customers.SPEND_TIERS_SQL),
    (customers, "tier_summary", customers.TIER_SUMMARY_SQL),
    (delivery, "delivery_status", delivery.DELIVERY_STATUS_SQL),
    (payments, "payment_mix", payments.PAYMENT_MIX_SQL),
    (quality, "order_diagnostics", quality.ORDER_DIAGNOSTICS_SQL),
    (quality, "health_check", quality.HEALTH_CHECK_SQL),
]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, snapshot, module, name, sql):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(getattr(module, name)(spark, folder), folder, sql)


ROW_BY_ROW = [
    (delivery, "review_distribution"), (delivery, "review_pivot"), (delivery, "review_share"), (delivery, "seller_late_rate"),
    (quality, "label_balance"), (model, "delivery_features"), (model, "impute_features"), (model, "training_readiness"),
    (model, "majority_baseline"), (report, "kpis"),
]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", ROW_BY_ROW, ids=[c[1] for c in ROW_BY_ROW])
def test_matches_rows_worked_out_one_by_one(spark, data_root, snapshot, module, name):
    folder = os.path.join(data_root, snapshot)
    expected.assert_rows(getattr(module, name)(spark, folder), getattr(expected, name)(folder))


def test_build_marts_counts_and_rerun(spark, data_root):
    from marketlens.plans import marts

    folder = os.path.join(data_root, "sf0.01")
    first = marts.build_marts(spark, folder)
    sql = {"category_revenue": revenue.CATEGORY_REVENUE_SQL, "seller_ranking": revenue.SELLER_RANKING_SQL, "spend_tiers": customers.SPEND_TIERS_SQL}
    sizes = {name: len(duck_rows(folder, text)) for name, text in sql.items()} | {"order_diagnostics": 1}
    sizes |= {name: len(getattr(expected, name)(folder)) for name in ("revenue_trend", "review_distribution", "delivery_features")}
    assert dict(first.collect()) == sizes
    root = marts.marts_root(spark, folder)
    # A rerun commits a new manifest; every mart is replaced whole.
    marts.build_marts(spark, folder)
    trend = marts.read_mart(spark, root, "revenue_trend")
    assert trend.count() == dict(first.collect())["revenue_trend"]
    committed = marts.committed_manifest(spark, root).collect()
    assert sorted(r["mart"] for r in committed) == sorted(marts.MART_NAMES)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_approximate_figures_within_bounds(spark, data_root, snapshot):
    folder = os.path.join(data_root, snapshot)
    exact = {r["month"]: r["order_count"] for r in revenue.monthly_revenue(spark, folder).collect()}
    for r in revenue.approx_monthly_orders(spark, folder).collect():
        n = exact[r["month"]]
        assert abs(r["approx_order_count"] - n) <= max(2, 0.05 * n)
    k = report.kpis(spark, folder).first()
    a = report.approx_kpis(spark, folder).first()
    assert abs(a["approx_total_orders"] - k["total_orders"]) <= 0.02 * k["total_orders"]
    assert (a["total_revenue"], a["late_rate"], a["avg_review"]) == (k["total_revenue"], k["late_rate"], k["avg_review"])
    cuts = customers.approx_spend_tiers(spark, folder).collect()
    spend = sorted((r["total_spent"] for r in customers.customer_spend(spark, folder).collect()
                    if r["total_spent"] is not None), reverse=True)
    n = len(spend)
    for row in cuts:
        target = -(-row["quartile"] * n // 4)
        slack = max(1, int(0.01 * n))
        window = spend[max(0, target - 1 - slack): target + slack]
        assert row["cut_spent"] in window
