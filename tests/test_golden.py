"""A seven-order marketplace, written as CSV exports and loaded through the
catalog, with every expected figure worked out by hand.

The rows are made up for the test. They pin the edge cases: an order whose
purchase time is junk, one without lines, one without a delivery, one
without an estimate, a line of an unknown product, a NULL freight, a
product without category, two records of one person, and two reviews of one
order.
"""

import datetime as dt
import os

import pytest

from marketlens.operators import customers, delivery, quality, report, revenue, risk
from marketlens.sources.catalog import load_catalog

FILES = {
    "orders_dataset.csv": """order_id,customer_id,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,2017-01-10 23:00:00,2017-01-15 10:00:00,2017-01-20
o2,c2,2017/01/25,2017-02-05 09:00:00,2017-02-05
o3,c3,2017-03-01 08:00:00,2017-03-10 00:00:00,2017-03-10
o4,c4,2017-03-05 12:00:00,,2017-03-20
o5,c5,junk,2017-04-10 12:00:00,2017-04-01
o6,c6,2017-03-20 09:00:00,2017-03-25 09:00:00,
o7,c7,2017-04-02 10:00:00,2017-04-05 10:00:00,2017-04-12
""",
    "order_items_dataset.csv": """order_id,product_id,seller_id,price,freight_value
o1,p1,aaaaaaaa01,100,10
o1,p2,bbbbbbbb02,50,5
o2,p1,bbbbbbbb02,100,10
o3,p3,aaaaaaaa01,30,5
o4,p1,cccccccc03,20,5
o5,p2,aaaaaaaa01,70,10
o6,p9,aaaaaaaa01,10,2
o6,p2,cccccccc03,40,
""",
    "customers_dataset.csv": """customer_id,customer_unique_id,customer_zip_code_prefix
c1,u1,01037
c2,u1,01037
c3,u2,20000
c4,u3,30000
c5,u4,40000
c6,u5,50000
c7,u6,60000
""",
    "products_dataset.csv": """product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,audio,500,20,10,15
p2,books,300,25,3,18
p3,,,,,
""",
    "sellers_dataset.csv": """seller_id,seller_zip_code_prefix
aaaaaaaa01,11000
bbbbbbbb02,22000
cccccccc03,33000
""",
    "order_reviews_dataset.csv": """order_id,review_score
o1,5
o1,4
o2,1
o3,5
o4,2
o5,1
o7,3
""",
    "order_payments_dataset.csv": "order_id,payment_value\no1,165\n",
    "product_category_name_translation.csv": "product_category_name,product_category_name_english\naudio,audio\n",
}


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return load_catalog(spark, folder, register=False)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_monthly_series(t):
    m = revenue.running_revenue(revenue.monthly_revenue(t["orders"], t["order_items"]))
    assert _rows(m, "month", "revenue", "order_count", "running_total") == [
        (dt.datetime(2017, 1, 1), 275.0, 2, 275.0),
        (dt.datetime(2017, 3, 1), 72.0, 3, 347.0),
    ]
    growth = revenue.revenue_growth(revenue.monthly_revenue(t["orders"], t["order_items"]))
    assert [r["mom_growth_pct"] for r in growth.orderBy("month").collect()] == [None, None]
    low = revenue.revenue_growth(revenue.monthly_revenue(t["orders"], t["order_items"]), min_orders=2)
    assert [r["mom_growth_pct"] for r in low.orderBy("month").collect()] == [None, -73.82]
    trend = revenue.revenue_trend(t["orders"], t["order_items"])
    assert [r["month"] for r in trend.collect()] == ["2017-01", "2017-03"]


def test_categories_and_sellers(t):
    cats = revenue.category_revenue(t["order_items"], t["products"])
    assert [(r[0], r[1]) for r in cats.collect()] == [("audio", 245.0), ("books", 135.0), (None, 35.0)]
    assert [r[0] for r in revenue.top_categories(cats).collect()] == ["audio", "books"]
    ranking = revenue.seller_ranking(t["order_items"], t["products"], ranges=3)
    assert _rows(ranking, "product_category_name", "seller_id", "total_revenue", "seller_rank") == sorted([
        ("audio", "aaaaaaaa01", 110.0, 1), ("audio", "bbbbbbbb02", 110.0, 1), ("audio", "cccccccc03", 25.0, 3),
        ("books", "aaaaaaaa01", 80.0, 1), ("books", "bbbbbbbb02", 55.0, 2), ("books", "cccccccc03", None, 3),
        (None, "aaaaaaaa01", 35.0, 1),
    ], key=repr)
    top = revenue.top_sellers(ranking, k=1)
    assert _rows(top, "product_category_name", "label") == [("audio", "#1 aaaaaaaa"), ("books", "#1 aaaaaaaa")]
    assert [r[0] for r in revenue.category_list(t["order_items"], t["products"]).collect()] == ["audio", "books"]


def test_customer_tiers(t):
    spend = customers.customer_spend(t["customers"], t["orders"], t["order_items"])
    tiers = customers.spend_tiers(spend, ranges=2)
    assert _rows(tiers, "customer_unique_id", "total_spent", "quartile") == sorted([
        ("u1", 275.0, 1), ("u4", 80.0, 1), ("u2", 35.0, 2), ("u3", 25.0, 3), ("u5", 12.0, 4),
    ], key=repr)
    summary = customers.tier_summary(tiers)
    assert [(r["tier"], r["avg_spent"]) for r in summary.collect()] == [
        ("Tier 1", 177.5), ("Tier 2", 35.0), ("Tier 3", 25.0), ("Tier 4", 12.0)]


def test_delivery_and_reviews(t):
    status = delivery.delivery_status(t["orders"])
    assert _rows(status, "order_id", "delivery_status") == [
        ("o1", "On Time"), ("o2", "Late"), ("o3", "On Time"), ("o5", "Late"), ("o7", "On Time")]
    dist = delivery.review_distribution(t["orders"], t["order_reviews"])
    assert _rows(dist, "delivery_status", "review_score", "reviews") == [
        ("Late", 1, 2), ("On Time", 3, 1), ("On Time", 4, 1), ("On Time", 5, 2)]
    share = delivery.review_share(delivery.review_pivot(dist))
    assert _rows(share, "review_score", "late_pct", "on_time_pct") == [
        (1, 100.0, 0.0), (3, 0.0, 25.0), (4, 0.0, 25.0), (5, 0.0, 50.0)]


def test_share_rounds_halves_to_even(spark):
    dist = spark.createDataFrame([("Late", 1, 1), ("Late", 2, 15)], "delivery_status string, review_score int, reviews long")
    share = delivery.review_share(delivery.review_pivot(dist))
    assert _rows(share, "review_score", "late_pct", "on_time_pct") == [(1, 6.2, None), (2, 93.8, None)]


def test_health_features_and_kpis(t):
    diag = quality.health_check(t["orders"], t["order_items"]).first()
    assert tuple(diag)[:4] == (7, 6, 6, 6) and diag["unhealthy"] is False
    f = risk.delivery_features(t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"])
    assert _rows(f, "order_id", "estimated_delivery_days", "is_late") == sorted([
        ("o1", 10, 0), ("o1", 10, 0), ("o2", 11, 1), ("o3", 9, 0), ("o5", None, 1)], key=repr)
    ready = risk.training_readiness(f).first()
    assert ready["status"] == "too_few_rows"
    balance = quality.label_balance(f)
    assert _rows(balance, "is_late", "n_rows", "total_rows") == [(0, 3, 5), (1, 2, 5)]
    k = report.kpis(t["orders"], t["order_items"], t["order_reviews"], risk.impute_features(f)).first()
    assert (k["total_revenue"], k["total_orders"], k["late_rate"], k["avg_review"]) == (347.0, 7, None, 3.0)


@pytest.mark.parametrize("est,dlv,unhealthy", [(5, 10, False), (4, 10, True), (10, 1, False), (10, 0, True)])
def test_health_limits(spark, est, dlv, unhealthy):
    # Ten made-up orders: ``est`` with an estimate, ``dlv`` with a delivery date.
    rows = [(f"o{i}", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2) if i < dlv else None,
             dt.datetime(2020, 1, 3) if i < est else None) for i in range(10)]
    orders = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, "
                                   "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o0", 1.0, 1.0)], "order_id string, price double, freight_value double")
    assert quality.health_check(orders, items).first()["unhealthy"] is unhealthy


def test_growth_guard_and_zero_base(spark):
    months = [dt.datetime(2020, m, 1) for m in range(1, 6)]
    counts = [10, 10, 9, 10, 10]
    monthly = spark.createDataFrame([(m, 100.0 * (i + 1), c) for i, (m, c) in enumerate(zip(months, counts))],
                                    "month timestamp_ntz, revenue double, order_count long")
    got = [r["mom_growth_pct"] for r in revenue.revenue_growth(monthly).orderBy("month").collect()]
    assert [g is not None for g in got] == [False, True, False, False, True]
    zero = spark.createDataFrame([(months[0], 0.0, 10), (months[1], 5.0, 10)],
                                 "month timestamp_ntz, revenue double, order_count long")
    assert [r["mom_growth_pct"] for r in revenue.revenue_growth(zero).orderBy("month").collect()] == [None, None]
