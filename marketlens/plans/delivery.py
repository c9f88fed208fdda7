"""Delivery outcome and review marts over a Parquet snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import delivery as ops
from marketlens.operators import fulfilment
from marketlens.operators import risk
from marketlens.sources.tables import ParquetCatalog


def _distribution(t) -> DataFrame:
    return ops.review_distribution(t["orders"], t["order_reviews"])


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each assessable order flagged late or on time."""
    return ops.delivery_status(ParquetCatalog(spark, folder)["orders"])


def review_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Review count per delivery status and review score."""
    return _distribution(ParquetCatalog(spark, folder))


def review_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Score-by-status review count matrix, empty cells zero."""
    return ops.review_pivot(_distribution(ParquetCatalog(spark, folder)))


def review_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each score within late and within on-time deliveries."""
    return ops.review_share(ops.review_pivot(_distribution(ParquetCatalog(spark, folder))))


def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery share and line count per seller."""
    t = ParquetCatalog(spark, folder)
    features = risk.delivery_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"]
    )
    return ops.seller_late_rate(features)


def fulfilment_review(spark: SparkSession, folder: str) -> DataFrame:
    """How well the leading sellers of the leading categories hand over and deliver."""
    t = ParquetCatalog(spark, folder)
    return fulfilment.fulfilment_review(t["order_items"], t["products"], t["orders"])


# Reference SQL over the snapshot tables, used by the tests.

DELIVERY_STATUS_SQL = """
SELECT order_id, customer_id, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER) AS is_late,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'Late' ELSE 'On Time' END AS delivery_status
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""

FULFILMENT_REVIEW_SQL = """
WITH v AS (SELECT product_category_name AS category, seller_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v
           FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL GROUP BY ALL),
c AS (SELECT category, SUM(v) AS revenue FROM v GROUP BY category ORDER BY revenue DESC NULLS LAST, category LIMIT 10),
s AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY v DESC NULLS LAST) AS seller_rank FROM v JOIN c USING (category)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY category ORDER BY v DESC NULLS LAST, seller_id) <= 10),
l AS (SELECT p.product_category_name AS category, i.seller_id, o.order_delivered_customer_date AS came,
             o.order_estimated_delivery_date AS due, o.order_delivered_carrier_date AS handed, i.shipping_limit_date AS deadline
      FROM order_items i JOIN products p USING (product_id) JOIN shop_orders o USING (order_id))
SELECT category AS product_category_name, CAST(ANY_VALUE(revenue) AS DOUBLE) AS category_revenue, seller_id,
       CAST(ANY_VALUE(v) AS DOUBLE) AS seller_revenue, ANY_VALUE(seller_rank) AS seller_rank,
       COUNT(*) FILTER (came IS NOT NULL AND due IS NOT NULL) AS delivered_lines,
       AVG(CASE WHEN came > due THEN 1.0 WHEN came <= due THEN 0.0 END) AS late_share, COUNT(handed) AS handed_over_lines,
       AVG(CASE WHEN handed > deadline THEN 1.0 WHEN handed <= deadline THEN 0.0 END) AS late_handover_share
FROM s LEFT JOIN l USING (category, seller_id) GROUP BY category, seller_id
"""
