"""Delivery outcome per order and review scores by outcome.

An order is assessable when both its delivery date and its estimated date
are known. It is late when delivered strictly after the estimate, comparing
full timestamps: 09:00 on the day of a midnight estimate is late, equality is
on time. Undelivered orders are never assessed, however overdue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rounding import round_tenths_half_even

DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
LATE, ON_TIME = "Late", "On Time"


def is_assessable() -> Column:
    return F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()


def late_flag() -> Column:
    """1 when delivered strictly after the estimate, else 0 (int)."""
    return F.when(F.col(DELIVERED) > F.col(ESTIMATED), F.lit(1)).otherwise(F.lit(0))


def status_of(flag: Column) -> Column:
    return F.when(flag == 1, F.lit(LATE)).otherwise(F.lit(ON_TIME))


def delivery_status(orders: DataFrame) -> DataFrame:
    """Assessable orders with ``is_late`` (0/1) and ``delivery_status``.

    One row per assessable order row; repeated rows are kept and order
    status is ignored.
    """
    flag = late_flag()
    return orders.where(is_assessable()).select(
        "order_id", "customer_id", DELIVERED, ESTIMATED,
        flag.alias("is_late"), status_of(flag).alias("delivery_status"),
    )


def review_distribution(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count per delivery status and review score.

    Every (order row, review row) pair counts: an order with two reviews
    counts twice. A NULL score is a group of its own. Both sides are counted
    per order first, so a hot order costs one row per side.
    """
    order_side = (
        orders.where(is_assessable())
        .select("order_id", late_flag().alias("is_late"))
        .groupBy("order_id")
        .agg(F.min("is_late").alias("is_late"), F.count(F.lit(1)).alias("copies"))
    )
    review_side = reviews.groupBy("order_id", "review_score").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        order_side.join(review_side, "order_id")
        .groupBy(status_of(F.col("is_late")).alias("delivery_status"), "review_score")
        .agg(F.sum(F.col("n") * F.col("copies")).alias("reviews"))
        .orderBy("delivery_status", F.col("review_score").asc_nulls_last())
    )


def review_pivot(distribution: DataFrame) -> DataFrame:
    """Score-by-status count matrix: ``late`` and ``on_time`` per score.

    The two status columns always exist and absent cells are 0; a NULL score
    stays a row of its own.
    """
    wide = (
        distribution.groupBy("review_score")
        .pivot("delivery_status", [LATE, ON_TIME])
        .agg(F.sum("reviews"))
    )
    return wide.select(
        "review_score",
        F.coalesce(F.col(f"`{LATE}`"), F.lit(0)).cast("long").alias("late"),
        F.coalesce(F.col(f"`{ON_TIME}`"), F.lit(0)).cast("long").alias("on_time"),
    ).orderBy(F.col("review_score").asc_nulls_last())


def _share(col: str) -> Column:
    # 1000 * count / total is the percent in tenths; one correctly rounded
    # division keeps exact halves exact before rounding them to even.
    total = F.sum(col).over(Window.partitionBy())
    tenths = F.try_divide(F.col(col) * F.lit(1000), total.cast("double"))
    return round_tenths_half_even(tenths)


def review_share(pivot: DataFrame) -> DataFrame:
    """Percent of each score within late and within on-time deliveries.

    One decimal, halves to even (1 of 16 gives 6.2). A status without any
    review gives NULL shares. The window spans the pivot, one row per score.
    """
    return pivot.select(
        "review_score",
        _share("late").alias("late_pct"),
        _share("on_time").alias("on_time_pct"),
    ).orderBy(F.col("review_score").asc_nulls_last())


def seller_late_rate(features: DataFrame) -> DataFrame:
    """Late-delivery share per seller over the model's line-level rows.

    One row per seller with assessable lines: lines, late_lines, and
    late_rate = late_lines / lines. Sellers with the most lines and a high
    share are where a fulfilment review pays most.
    """
    return (
        features.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("is_late").cast("long")).alias("late_lines"))
        .select("seller_id", "lines", "late_lines",
                (F.col("late_lines") / F.col("lines")).alias("late_rate"))
        .orderBy(F.col("lines").desc(), "seller_id")
    )
