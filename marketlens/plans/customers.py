"""Customer spend marts over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as ops
from marketlens.sources.tables import ParquetCatalog


def _spend(t) -> DataFrame:
    return ops.customer_spend(t["customers"], t["orders"], t["order_items"])


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime line value per person, over all of their customer records."""
    return _spend(ParquetCatalog(spark, folder))


def spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """People in four equal-count spend tiers, tier 1 spending most."""
    return ops.spend_tiers(_spend(ParquetCatalog(spark, folder)))


def tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average lifetime spend per tier, labelled Tier 1 to Tier 4."""
    return ops.tier_summary(ops.spend_tiers(_spend(ParquetCatalog(spark, folder))))


def approx_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate spend at the cuts between tiers, from one sketch."""
    return ops.approx_spend_tiers(_spend(ParquetCatalog(spark, folder)))


def repeat_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase, the people who buy again in each later month."""
    t = ParquetCatalog(spark, folder)
    return ops.repeat_purchase_cohorts(t["customers"], t["orders"])


def retention_offer_list(spark: SparkSession, folder: str) -> DataFrame:
    """The top-tier people with their share of all spend, latest purchase and late deliveries."""
    t = ParquetCatalog(spark, folder)
    return ops.retention_offers(ops.spend_tiers(_spend(t)), t["customers"], t["orders"], t["order_items"])


# Reference SQL over the snapshot tables, used by the tests.

CUSTOMER_SPEND_SQL = """
SELECT c.customer_unique_id,
       CAST(SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM customers c
JOIN shop_orders o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1
"""

SPEND_TIERS_SQL = f"""
SELECT customer_unique_id, total_spent,
       CAST(NTILE(4) OVER (ORDER BY total_spent DESC NULLS LAST, customer_unique_id) AS BIGINT) AS quartile
FROM ({CUSTOMER_SPEND_SQL}) s
"""

TIER_SUMMARY_SQL = f"""
SELECT quartile, 'Tier ' || CAST(quartile AS VARCHAR) AS tier,
       CAST(SUM(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) / COUNT(total_spent) AS avg_spent
FROM ({SPEND_TIERS_SQL}) t
GROUP BY quartile ORDER BY quartile
"""

REPEAT_PURCHASE_COHORTS_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
           FROM customers JOIN shop_orders USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT person, MIN(month) AS cohort FROM b GROUP BY person),
s AS (SELECT cohort, COUNT(*) AS people FROM c GROUP BY cohort)
SELECT CAST(cohort AS TIMESTAMP) AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       ANY_VALUE(people) AS cohort_size, COUNT(*) AS buyers, COUNT(*) / ANY_VALUE(people) AS buyer_share
FROM b JOIN c USING (person) JOIN s USING (cohort) GROUP BY cohort, month
"""

RETENTION_OFFER_LIST_SQL = f"""
WITH t AS ({SPEND_TIERS_SQL}),
o AS (SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS bought,
             COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS late
      FROM customers c JOIN shop_orders o USING (customer_id) WHERE o.order_id IN (SELECT order_id FROM order_items))
SELECT t.customer_unique_id, ANY_VALUE(t.total_spent) AS total_spent,
       ANY_VALUE(t.total_spent) / (SELECT CAST(SUM(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) FROM t) AS spend_share,
       COUNT(*) AS order_count, MAX(bought) AS last_purchase, COUNT(*) FILTER (late) AS late_orders
FROM t JOIN o USING (customer_unique_id) WHERE t.quartile = 1 GROUP BY t.customer_unique_id
"""
