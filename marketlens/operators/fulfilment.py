"""How well the sellers that matter most hand over and deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import cents, to_amount
from marketlens.operators.delivery import DELIVERED, ESTIMATED
from marketlens.operators.revenue import CATEGORY, leading_sellers, seller_category_revenue, top_categories
from marketlens.workspace import ensure_checkpoint_dir

HANDED_OVER = "order_delivered_carrier_date"


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def fulfilment_review(items: DataFrame, products: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Delivery record of the ``k`` leading sellers in each of the ``k`` leading categories.

    Beside the revenue of category and seller and the seller's rank: ``delivered_lines``
    with both delivery dates and the share of them delivered late, and
    ``handed_over_lines`` with a carrier date and the share handed over after the line's
    shipping limit. Every pair of a line and an order row counts. A seller without
    such lines stays, with counts 0 and NULL shares.

    The ``k * k`` pairs are known first and sent to all tasks, where they cut the
    lines down before these meet the orders.
    """
    totals = seller_category_revenue(items, products)
    revenue = totals.groupBy(CATEGORY).agg(to_amount(F.sum(cents(F.col("total_revenue")))).alias("revenue"))
    leaders = leading_sellers(totals, k).join(top_categories(revenue, k), CATEGORY)
    ensure_checkpoint_dir(items.sparkSession)
    pairs = leaders.select(
        CATEGORY, F.col("revenue").alias("category_revenue"), "seller_id", F.col("total_revenue").alias("seller_revenue"), "seller_rank"
    ).checkpoint()  # used three times, and behind it stands a pass over all lines
    chosen = F.broadcast(pairs.select(CATEGORY, "seller_id"))  # at most k * k rows
    lines = (
        items.select("order_id", "product_id", "seller_id", "shipping_limit_date")
        .join(F.broadcast(pairs.select("seller_id").distinct()), "seller_id", "left_semi")
        .join(products.select("product_id", CATEGORY), "product_id").join(chosen, [CATEGORY, "seller_id"], "left_semi")
    )
    met = lines.join(orders.select("order_id", DELIVERED, ESTIMATED, HANDED_OVER), "order_id")
    known = F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
    record = met.groupBy(CATEGORY, "seller_id").agg(
        F.count_if(known).alias("delivered"), F.count_if(known & (F.col(DELIVERED) > F.col(ESTIMATED))).alias("late"),
        F.count(HANDED_OVER).alias("handed_over"), F.count_if(F.col(HANDED_OVER) > F.col("shipping_limit_date")).alias("late_handover"),
    )
    return pairs.join(record, [CATEGORY, "seller_id"], "left").fillna(0, ["delivered", "late", "handed_over", "late_handover"]).select(
        CATEGORY, "category_revenue", "seller_id", "seller_revenue", "seller_rank", F.col("delivered").alias("delivered_lines"),
        _share(F.col("late"), F.col("delivered")).alias("late_share"), F.col("handed_over").alias("handed_over_lines"),
        _share(F.col("late_handover"), F.col("handed_over")).alias("late_handover_share"),
    )
