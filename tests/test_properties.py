"""Laws the marts obey, on the snapshot and on random small tables.

The random tables are made up by Hypothesis: order rows (some repeated, some
without a purchase time) and lines (some of unknown orders, some with NULL
money). A brute-force pandas computation gives the expected figures.
"""

import datetime as dt
from collections import Counter

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import customers, revenue
from marketlens.plans import customers as customer_plans
from marketlens.plans import report
from marketlens.plans import revenue as revenue_plans
from marketlens.sources.tables import ParquetCatalog


def test_last_running_total_is_total_revenue(spark, medium):
    trend = revenue_plans.revenue_trend(spark, medium).collect()
    assert trend[-1]["running_total"] == report.kpis(spark, medium).first()["total_revenue"]


def test_tier_sizes_differ_by_at_most_one(spark, medium):
    sizes = Counter(r["quartile"] for r in customer_plans.spend_tiers(spark, medium).collect())
    assert sorted(sizes) == [1, 2, 3, 4]
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert [sizes[q] for q in (1, 2, 3, 4)] == sorted(sizes.values(), reverse=True)


def test_repartitioning_changes_no_result(spark, medium):
    t = ParquetCatalog(spark, medium)
    items, products, orders = t["order_items"], t["products"], t["orders"]
    shuffled = items.repartition(7, "seller_id")
    for a, b in [
        (revenue.revenue_trend(orders, items), revenue.revenue_trend(orders.repartition(3), shuffled)),
        (revenue.seller_ranking(items, products), revenue.seller_ranking(shuffled, products.repartition(2))),
    ]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


money = st.one_of(st.none(), st.integers(0, 50_000).map(lambda c: c / 100))
order_ids = st.sampled_from([f"o{i}" for i in range(8)])
months = st.sampled_from([None, dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 30, 23), dt.datetime(2021, 3, 1)])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.tuples(order_ids, months, st.sampled_from(["c1", "c2", "c3"])), min_size=1, max_size=8),
    lines=st.lists(st.tuples(st.sampled_from([f"o{i}" for i in range(10)]), money, money), max_size=15),
)
def test_money_marts_equal_brute_force(spark, orders, lines):
    # Copies of an order row must be identical, as in an export.
    first = {}
    for oid, ts, cid in orders:
        first.setdefault(oid, (oid, ts, cid))
    order_rows = [first[oid] for oid, _, _ in orders]
    o = spark.createDataFrame(order_rows, "order_id string, order_purchase_timestamp timestamp_ntz, customer_id string")
    i = spark.createDataFrame(lines, "order_id string, price double, freight_value double").withColumn(
        "product_id", F.lit("p")).withColumn("seller_id", F.lit("s"))
    cust = spark.createDataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2")], "customer_id string, customer_unique_id string")

    po = pd.DataFrame(order_rows, columns=["order_id", "ts", "customer_id"])
    pl = pd.DataFrame(lines, columns=["order_id", "price", "freight"])
    pairs = po.merge(pl, on="order_id")
    pairs["cents"] = [None if (pd.isna(p) or pd.isna(f)) else round(p * 100) + round(f * 100)
                      for p, f in zip(pairs["price"], pairs["freight"])]

    dated = pairs[pairs["ts"].notna()].copy()
    want = {}
    for m, grp in dated.groupby(dated["ts"].map(lambda t: dt.datetime(t.year, t.month, 1))):
        vals = [c for c in grp["cents"] if c is not None and not pd.isna(c)]
        want[m.to_pydatetime()] = (sum(vals) / 100 if vals else None, grp["order_id"].nunique())
    got = {r["month"]: (r["revenue"], r["order_count"]) for r in revenue.monthly_revenue(o, i).collect()}
    assert got == want

    people = pairs.merge(pd.DataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2")],
                                      columns=["customer_id", "uid"]), on="customer_id")
    want_spend = {}
    for uid, grp in people.groupby("uid"):
        vals = [c for c in grp["cents"] if c is not None and not pd.isna(c)]
        want_spend[uid] = sum(vals) / 100 if vals else None
    got_spend = {r[0]: r[1] for r in customers.customer_spend(cust, o, i).collect()}
    assert got_spend == want_spend
