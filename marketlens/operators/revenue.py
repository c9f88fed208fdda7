"""Revenue, category and seller marts.

Line value is ``price + freight_value``; a line with either part NULL adds
nothing. All sums run over long cents (see ``functions.money``) and are
exact; amounts become doubles only on output.

Every plan pre-aggregates order lines on the join key before joining, so the
map side combines hot keys (one seller or product may hold a large share of
the lines) and each join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import cents, line_value_cents, to_amount
from marketlens.functions.rounding import round_half_away
from marketlens.operators.ranking import rank_within

PURCHASE = "order_purchase_timestamp"
CATEGORY = "product_category_name"


def line_values(items: DataFrame) -> DataFrame:
    """Order lines reduced to their keys and value in cents."""
    return items.select(
        "order_id",
        "product_id",
        "seller_id",
        line_value_cents(F.col("price"), F.col("freight_value")).alias("value_cents"),
    )


def order_months(orders: DataFrame) -> DataFrame:
    """One row per order with a purchase time: its month and its copies.

    Repeated order rows are exact copies, so every copy names the same month;
    ``copies`` keeps how often each line of the order must count.
    """
    return (
        orders.where(F.col(PURCHASE).isNotNull())
        .select("order_id", F.trunc(PURCHASE, "month").cast("timestamp_ntz").alias("month"))
        .groupBy("order_id")
        .agg(F.min("month").alias("month"), F.count(F.lit(1)).alias("copies"))
    )


def order_values(items: DataFrame) -> DataFrame:
    """Per order: summed line value in cents (NULL when every line is NULL)."""
    return (
        line_values(items)
        .groupBy("order_id")
        .agg(F.sum("value_cents").alias("value_cents"))
    )


def monthly_revenue_cents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """month, revenue_cents, order_count over orders with a purchase time."""
    per_order = order_months(orders).join(order_values(items), "order_id")
    return per_order.groupBy("month").agg(
        F.sum(F.col("value_cents") * F.col("copies")).alias("revenue_cents"),
        F.count(F.lit(1)).alias("order_count"),
    )


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue and distinct order count per purchase month.

    Orders join their lines inner on ``order_id``: orders without lines and
    lines of unknown orders drop out, repeated rows count again, and orders
    without a purchase time are skipped. Months without sales are absent.
    Columns: month (timestamp_ntz, first instant), revenue, order_count.
    """
    m = monthly_revenue_cents(orders, items)
    return m.select("month", to_amount(F.col("revenue_cents")).alias("revenue"), "order_count")


def approx_monthly_orders(orders: DataFrame, items: DataFrame, lg_k: int = 14) -> DataFrame:
    """Monthly revenue (exact) with an estimated distinct order count.

    Skips the per-order grouping of the orders table that the exact count
    needs: each order row joins its order's summed lines and the month
    aggregate keeps a HyperLogLog sketch of order ids (Apache DataSketches,
    2^``lg_k`` buckets; 14 gives about 0.8% relative error and is exact for
    small months). Sketches are compact binaries, merged map-side.
    """
    dated = orders.where(F.col(PURCHASE).isNotNull()).select(
        "order_id", F.trunc(PURCHASE, "month").cast("timestamp_ntz").alias("month")
    )
    return (
        dated.join(order_values(items), "order_id")
        .groupBy("month")
        .agg(
            to_amount(F.sum("value_cents")).alias("revenue"),
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).cast("long").alias("approx_order_count"),
        )
    )


def _months():
    return Window.orderBy("month")


def running_revenue(monthly: DataFrame) -> DataFrame:
    """Add ``running_total``: revenue of this and every earlier month present.

    The window has no partition key on purpose: it runs over one row per
    month, a series bounded by the calendar.
    """
    upto = _months().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(
        "running_total", to_amount(F.sum(cents(F.col("revenue"))).over(upto))
    )


def revenue_growth(monthly: DataFrame, min_orders: int = 10) -> DataFrame:
    """Add ``mom_growth_pct``, percent change from the previous month present.

    NULL for the first row, where either of the two months has fewer than
    ``min_orders`` orders, and after a month without revenue. Rounded to 2 places,
    halves away from zero.
    """
    now = cents(F.col("revenue"))
    prev = F.lag(now).over(_months())
    prev_count = F.lag("order_count").over(_months())
    pct = F.try_divide((now - prev) * F.lit(100), prev.cast("double"))
    guarded = F.when(
        (F.col("order_count") >= min_orders)
        & (prev_count >= min_orders)
        & (prev != F.lit(0)),
        round_half_away(pct, 2),
    )
    return monthly.withColumn("mom_growth_pct", guarded.cast("double"))


def revenue_trend(orders: DataFrame, items: DataFrame, min_orders: int = 10) -> DataFrame:
    """The headline series: month as ``YYYY-MM``, revenue, order_count,
    running_total and guarded growth, ordered by month."""
    monthly = monthly_revenue(orders, items)
    series = revenue_growth(running_revenue(monthly), min_orders)
    return series.select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "revenue",
        "order_count",
        "running_total",
        "mom_growth_pct",
    ).orderBy("month")


def _product_values(items: DataFrame, by: list[str]) -> DataFrame:
    return line_values(items).groupBy(*by).agg(F.sum("value_cents").alias("value_cents"))


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line value per product category, highest first, NULL revenue last.

    Lines join products inner on ``product_id`` (lines of unknown products
    drop out). A NULL category is a group of its own. Order purchase times
    do not filter here, so totals need not match the monthly series.
    """
    per_product = _product_values(items, ["product_id"])
    cats = products.select("product_id", CATEGORY)
    return (
        per_product.join(cats, "product_id")
        .groupBy(CATEGORY)
        .agg(to_amount(F.sum("value_cents")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last())
    )


def label_categories(categories: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` to per-category rows.

    A left join on the category code: codes without a translation (and the
    NULL category) keep their rows with a NULL English name. Names are kept
    exactly as listed, blanks included.
    """
    english = names.select(CATEGORY, "product_category_name_english")
    return categories.join(english, CATEGORY, "left").select(
        CATEGORY, "product_category_name_english", *[c for c in categories.columns if c != CATEGORY]
    )


def category_revenue_english(items: DataFrame, products: DataFrame, names: DataFrame) -> DataFrame:
    """Category revenue with the English category name, highest first."""
    labelled = label_categories(category_revenue(items, products), names)
    return labelled.orderBy(F.col("revenue").desc_nulls_last(), F.col(CATEGORY).asc_nulls_last())


def top_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named categories with the highest revenue (NULL dropped first)."""
    return (
        categories.where(F.col(CATEGORY).isNotNull())
        .orderBy(F.col("revenue").desc_nulls_last(), F.col(CATEGORY))
        .limit(k)
    )


def seller_category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """total_revenue per (category, seller); does not read the sellers table."""
    per_pair = _product_values(items, ["product_id", "seller_id"])
    cats = products.select("product_id", CATEGORY)
    return (
        per_pair.join(cats, "product_id")
        .groupBy(CATEGORY, "seller_id")
        .agg(to_amount(F.sum("value_cents")).alias("total_revenue"))
    )


def rank_sellers(totals: DataFrame, ranges: int | None = None) -> DataFrame:
    """Rank sellers within each category by total_revenue, highest first.

    Ties share a rank and leave a gap; NULL totals rank last and tie. The
    ranking is computed without a per-category window, so a category holding
    most sellers is still spread over many tasks.
    """
    ranked = rank_within(totals, [CATEGORY], "total_revenue", ["seller_id"], ranges)
    return ranked.select(
        CATEGORY, "seller_id", "total_revenue", F.col("_rank").alias("seller_rank")
    )


def seller_ranking(items: DataFrame, products: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every seller ranked within each product category by line value."""
    return rank_sellers(seller_category_revenue(items, products), ranges)


def top_sellers(ranking: DataFrame, k: int = 10, category: str | None = None) -> DataFrame:
    """First ``k`` rows (not ranks) per named category, with a display label.

    Rows are taken by rank, ties by seller_id. ``label`` is ``#<rank>``, a
    blank and the first 8 characters of the seller id. With ``category``
    given, only that category is returned.
    """
    named = ranking.where(F.col(CATEGORY).isNotNull())
    if category is not None:
        named = named.where(F.col(CATEGORY) == F.lit(category))
    w = Window.partitionBy(CATEGORY).orderBy("seller_rank", "seller_id")
    return (
        named.withColumn("_row", F.row_number().over(w))
        .where(F.col("_row") <= k)
        .drop("_row")
        .withColumn(
            "label",
            F.concat(
                F.lit("#"),
                F.col("seller_rank").cast("string"),
                F.lit(" "),
                F.substring("seller_id", 1, 8),
            ),
        )
    )


def leading_sellers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Ranked first ``k`` sellers of every named category, straight from the totals.

    Rows with a higher value are always among those kept, so ranks over the kept
    rows are the ranks over all. Each task keeps ``k`` rows per category at most.
    """
    value = F.col("total_revenue").desc_nulls_last()
    in_order = Window.partitionBy(CATEGORY).orderBy(value, "seller_id")
    first = totals.where(F.col(CATEGORY).isNotNull()).withColumn("_row", F.row_number().over(in_order))
    return first.where(F.col("_row") <= k).drop("_row").withColumn(
        "seller_rank", F.rank().over(Window.partitionBy(CATEGORY).orderBy(value)).cast("long")
    )


def category_list(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sorted distinct named categories that have at least one line.

    Semi-joins products to the distinct product ids of the lines, so lines
    are reduced to their product keys before any shuffle.
    """
    sold = items.select("product_id").distinct()
    return (
        products.join(sold, "product_id", "left_semi")
        .where(F.col(CATEGORY).isNotNull())
        .select(CATEGORY)
        .distinct()
        .orderBy(CATEGORY)
    )


def seller_ranking_by_state(items: DataFrame, products: DataFrame, sellers: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every seller ranked within each seller state and product category.

    Lines join products and sellers inner. States are compared in upper case and
    without outer blanks, categories as stored; a NULL category is one of its own.
    ``category_revenue`` is the sum over the state's sellers in the category. Ranks
    follow ``rank_sellers``.
    """
    places = sellers.select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state"))
    totals = (
        _product_values(items, ["product_id", "seller_id"]).join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(CATEGORY, "seller_id").agg(F.sum("value_cents").alias("value_cents")).join(places, "seller_id")
    )
    ranked = rank_within(totals, ["seller_state", CATEGORY], "value_cents", ["seller_id"], ranges)
    sums = ranked.groupBy(F.col("seller_state").alias("_state"), F.col(CATEGORY).alias("_category")).agg(F.sum("value_cents").alias("_sum"))
    same = (F.col("seller_state") == F.col("_state")) & F.col(CATEGORY).eqNullSafe(F.col("_category"))
    return ranked.join(sums, same).select(
        "seller_state", CATEGORY, to_amount(F.col("_sum")).alias("category_revenue"), "seller_id",
        to_amount(F.col("value_cents")).alias("total_revenue"), F.col("_rank").alias("seller_rank"),
    )
