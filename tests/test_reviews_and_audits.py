"""Audits, reconciliation, cohorts, offers and regional reviews: hand-worked cases and reference SQL.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from marketlens.operators import customers, fulfilment, keys, payments, revenue
from marketlens.plans import audit, delivery
from marketlens.plans import customers as customer_plans
from marketlens.plans import payments as payment_plans
from marketlens.plans import revenue as revenue_plans
from tests.compare import assert_same_rows

CASES = [
    (audit, "unmatched_rows_audit", audit.UNMATCHED_ROWS_AUDIT_SQL),
    (payment_plans, "payment_reconciliation", payment_plans.PAYMENT_RECONCILIATION_SQL),
    (customer_plans, "repeat_purchase_cohorts", customer_plans.REPEAT_PURCHASE_COHORTS_SQL),
    (customer_plans, "retention_offer_list", customer_plans.RETENTION_OFFER_LIST_SQL),
    (revenue_plans, "seller_ranking_by_state", revenue_plans.SELLER_RANKING_BY_STATE_SQL),
    (delivery, "fulfilment_review", delivery.FULFILMENT_REVIEW_SQL),
]


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, snapshot, module, name, sql):
    folder = os.path.join(data_root, snapshot)
    assert_same_rows(getattr(module, name)(spark, folder), folder, sql)


def day(month, day_of_month, hour=0, year=2021):
    return dt.datetime(year, month, day_of_month, hour)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unmatched_keys_with_repeats_and_nulls(spark):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("x", 2), ("x", 3), ("X", 4), (None, 5), ("y ", 6)], "k string, n int")
    parent = spark.createDataFrame([("a",), ("a",), ("y",), ("b",), (None,)], "k string")
    assert rows(keys.key_figures(child, parent, "k")) == [(7, 1, 4, 3, 2)]
    assert rows(keys.unmatched_rows(child, parent, "k")) == sorted([("x", 2), ("x", 3), ("X", 4), ("y ", 6)], key=repr)
    assert rows(keys.key_figures(child.limit(0), parent, "k")) == [(0, 0, 0, 0, 3)]
    assert rows(keys.key_figures(child.limit(0), parent.limit(0), "k")) == [(0, 0, 0, 0, 0)]


def test_audit_keeps_the_unmatched_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    figures = {(r["child_table"], r["key_column"]): r["unmatched_rows"] for r in audit.unmatched_rows_audit(spark, folder).collect()}
    assert len(figures) == 7 and sum(figures.values()) > 0
    root = audit.audit_root(spark, folder)
    newest = max(r["run"] for r in spark.read.parquet(f"{root}/audits").select("run").collect())
    for (child, key), count in figures.items():
        kept = spark.read.parquet(f"{root}/{child}.{key}/run={newest}")
        assert kept.count() == count and kept.columns == spark.read.parquet(f"{folder}/{child}.parquet").columns


def test_copies_make_no_payment_difference(spark):
    items = [("even", 1, 10.0, 0.1), ("even", 1, 10.0, 0.1), ("even", 2, 0.2, 0.0), ("open", 1, 5.0, 1.0), ("part", 1, 3.0, None),
             ("part", 2, 4.0, 1.0), ("free", 1, None, None)]
    paid = [("even", 1, 10.2), ("even", 2, 0.1), ("even", 2, 0.1), ("part", 1, 8.5), ("odd", 1, 2.0), ("free", 1, 0.0)]
    got = payments.payment_reconciliation(
        spark.createDataFrame(items, "order_id string, order_item_id int, price double, freight_value double"),
        spark.createDataFrame(paid, "order_id string, payment_sequential int, payment_value double"),
    )
    assert rows(got) == [("odd", None, 2.0, 2.0, 0), ("open", 6.0, None, -6.0, 0), ("part", 5.0, 8.5, 3.5, 1)]


PEOPLE = [("c1", "ann"), ("c2", "ann"), ("c3", "bob"), ("c4", "cy"), ("c5", "dee")]


def test_people_who_come_back(spark):
    people = spark.createDataFrame(PEOPLE, "customer_id string, customer_unique_id string")
    bought = [("o1", "c1", day(1, 31)), ("o2", "c2", day(2, 1)), ("o2", "c2", day(2, 1)), ("o3", "c3", day(1, 5)), ("o4", "c3", day(1, 9)),
              ("o5", "c4", None), ("o6", "c2", day(1, 1, year=2022)), ("o7", "lost", day(1, 1)), ("o8", "c4", day(2, 28))]
    orders = spark.createDataFrame(bought, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    assert rows(customers.repeat_purchase_cohorts(people, orders)) == [
        (day(1, 1), 0, 2, 2, 1.0), (day(1, 1), 1, 2, 1, 0.5), (day(1, 1), 12, 2, 1, 0.5), (day(2, 1), 0, 1, 1, 1.0)
    ]


def test_offers_count_each_order_once(spark):
    people = spark.createDataFrame(PEOPLE, "customer_id string, customer_unique_id string")
    late, punctual = (day(3, 2, 1), day(3, 2)), (day(3, 2), day(3, 2))
    made = [("o1", "c1", day(1, 1), *late), ("o1", "c1", day(1, 1), *late), ("o2", "c2", day(2, 1), *punctual), ("o3", "c2", None, None, day(3, 1)),
            ("o4", "c1", day(9, 9), *late), ("o5", "c3", day(1, 1), *late)]
    orders = spark.createDataFrame(made, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
                                         "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o1",), ("o1",), ("o2",), ("o3",), ("o5",)], "order_id string")
    tiers = spark.createDataFrame([("ann", 30.0, 1), ("dee", None, 1), ("bob", 10.0, 2)], "customer_unique_id string, total_spent double, quartile long")
    assert rows(customers.retention_offers(tiers, people, orders, items)) == [("ann", 30.0, 0.75, 3, day(2, 1), 1)]


PRODUCTS = [("p1", "toys"), ("p2", "toys"), ("p3", None), ("p4", "books")]


def test_ranks_per_state_and_category(spark):
    items = [("o", "p1", "s1", 5.0, 1.0), ("o", "p2", "s1", 4.0, 0.0), ("o", "p1", "s2", 10.0, 0.0), ("o", "p1", "s3", 9.0, 1.0),
             ("o", "p1", "s4", None, 1.0), ("o", "p3", "s1", 1.0, 0.0), ("o", "p1", "s5", 1.0, 0.0), ("o", "gone", "s1", 9.0, 9.0)]
    got = revenue.seller_ranking_by_state(
        spark.createDataFrame(items, "order_id string, product_id string, seller_id string, price double, freight_value double"),
        spark.createDataFrame(PRODUCTS, "product_id string, product_category_name string"),
        spark.createDataFrame([("s1", "SP"), ("s2", " sp"), ("s3", "Sp "), ("s4", "SP"), ("s5", "RJ")], "seller_id string, seller_state string"),
    )
    assert rows(got) == sorted([
        ("SP", "toys", 30.0, "s1", 10.0, 1), ("SP", "toys", 30.0, "s2", 10.0, 1), ("SP", "toys", 30.0, "s3", 10.0, 1),
        ("SP", "toys", 30.0, "s4", None, 4), ("SP", None, 1.0, "s1", 1.0, 1), ("RJ", "toys", 1.0, "s5", 1.0, 1),
    ], key=repr)


def test_fulfilment_of_leading_sellers(spark):
    limit = day(5, 10)
    items = [("o1", "p1", "s1", limit, 9.0, 1.0), ("o1", "p1", "s1", limit, 9.0, 1.0), ("o2", "p1", "s1", limit, None, 1.0), ("o3", "p1", "s2", limit, 5.0, 0.0),
             ("o9", "p4", "s1", limit, 50.0, 0.0), ("o1", "p3", "s1", limit, 99.0, 0.0), ("o1", "p1", "s3", limit, 1.0, 0.0)]
    made = [("o1", day(5, 20), day(5, 19), day(5, 11)), ("o2", day(5, 19), day(5, 19), limit), ("o2", day(5, 19), day(5, 19), limit), ("o3", None, day(5, 19), None)]
    got = fulfilment.fulfilment_review(
        spark.createDataFrame(items, "order_id string, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double"),
        spark.createDataFrame(PRODUCTS, "product_id string, product_category_name string"),
        spark.createDataFrame(made, "order_id string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
                                    "order_delivered_carrier_date timestamp_ntz"),
        k=2,
    )
    assert rows(got) == [
        ("books", 50.0, "s1", 50.0, 1, 0, None, 0, None), ("toys", 26.0, "s1", 20.0, 1, 4, 0.5, 4, 0.5), ("toys", 26.0, "s2", 5.0, 2, 0, None, 0, None)
    ]
