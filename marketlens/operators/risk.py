"""Late-delivery risk model: features, guard, split, scaling, fit, scoring.

The model is a class-balanced, L2-penalised logistic regression over eight
z-scored features of each order line. Every step is a DataFrame plan; only
class counts, scaler statistics (8 means and deviations) and 9 coefficients
ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.delivery import DELIVERED, ESTIMATED, is_assessable, late_flag
from marketlens.operators.ranking import hash_range
from marketlens.operators.revenue import PURCHASE

# Model inputs, in the order the coefficients are reported.
FEATURES = [
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "seller_zip_code_prefix",
    "customer_zip_code_prefix",
    "estimated_delivery_days",
]
IDS = ["order_id", "order_item_id", "product_id", "seller_id"]
LABEL = "is_late"
OK, TOO_FEW_ROWS, SINGLE_CLASS = "ok", "too_few_rows", "single_class"
SPLIT_BITS = 12  # the split counts rows in 2^12 ranges for each class


def _line_columns(items: DataFrame) -> DataFrame:
    # An export without line numbers still yields features; the id is NULL.
    line_no = (F.col("order_item_id") if "order_item_id" in items.columns
               else F.lit(None).cast("int")).alias("order_item_id")
    return items.select("order_id", line_no, "product_id", "seller_id", "freight_value")


def _with_dimensions(lines: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows with a seller and product, and the model inputs of both (inner joins)."""
    s = sellers.select("seller_id", "seller_zip_code_prefix")
    p = products.select(
        "product_id", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm",
    )
    return lines.join(s, "seller_id").join(p, "product_id")


def _lead_time() -> Column:
    # Calendar-date boundaries crossed: 23:00 to the next midnight is 1.
    return F.datediff(F.col(ESTIMATED), F.col(PURCHASE)).cast("long").alias("estimated_delivery_days")


def delivery_features(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                      products: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Line-level features of assessable orders with the ``is_late`` label.

    One row per matching (order row, line, seller, product, customer);
    repeated rows count again and NULLs pass through. ``keep`` names order times
    to add: purchase, delivery or estimate.
    """
    # Orders meet their customer and shrink to a few numbers before they meet the
    # lines, so the long rows move once. No side is forced to broadcast: AQE does so
    # when its measured size allows it, and else splits hot keys across tasks.
    assessable = orders.where(is_assessable()).select("order_id", "customer_id", _lead_time(), late_flag().alias(LABEL), *keep)
    people = customers.select("customer_id", "customer_zip_code_prefix")
    lines = _with_dimensions(_line_columns(items), sellers, products)
    rows = assessable.join(people, "customer_id").drop("customer_id").join(lines, "order_id")
    return rows.select(*IDS, *FEATURES, LABEL, *keep)


def pending_features(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                     products: DataFrame, customers: DataFrame) -> DataFrame:
    """Line-level features of orders not yet delivered but with an estimate.

    These are few among all orders, so they pick their lines first, and only those
    lines meet sellers, products and customers. ``orders`` may be a stream.
    """
    pending = orders.where(F.col(DELIVERED).isNull() & F.col(ESTIMATED).isNotNull())
    lines = pending.select("order_id", "customer_id", _lead_time()).join(_line_columns(items), "order_id")
    people = customers.select("customer_id", "customer_zip_code_prefix")
    return _with_dimensions(lines, sellers, products).join(people, "customer_id").select(*IDS, *FEATURES)


def impute_features(df: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Every feature as a double; NULL, NaN or unparseable values become 0.

    No row is dropped or added; other columns pass through.
    """
    def clean(c: str) -> Column:
        as_double = F.col(c).cast("string").try_cast("double")
        return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0)).alias(c)

    wanted = set(columns)
    return df.select(*[clean(c) if c in wanted else F.col(c) for c in df.columns])


def class_counts(features: DataFrame) -> DataFrame:
    """One row: n_rows and n_late (rows with is_late = 1)."""
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col(LABEL).cast("long")), F.lit(0)).cast("long").alias("n_late"),
    )


def readiness_of(counts: DataFrame, min_rows: int = 10) -> DataFrame:
    """Turn class counts into the training decision.

    ``single_class`` when fewer than two classes are present (checked first,
    also for no rows), else ``too_few_rows`` below ``min_rows``, else ``ok``.
    The split is stratified when the rarer class has at least two rows.
    """
    n, n1 = F.col("n_rows"), F.col("n_late")
    n0 = n - n1
    n_classes = (F.when(n0 > 0, 1).otherwise(0) + F.when(n1 > 0, 1).otherwise(0)).cast("long")
    min_class = (
        F.when((n0 > 0) & (n1 > 0), F.least(n0, n1))
        .when(n0 > 0, n0).when(n1 > 0, n1).otherwise(F.lit(0))
    ).cast("long")
    status = (
        F.when(n_classes < 2, F.lit(SINGLE_CLASS))
        .when(n < min_rows, F.lit(TOO_FEW_ROWS))
        .otherwise(F.lit(OK))
    )
    return counts.select(
        n.alias("n_rows"), n_classes.alias("n_classes"), min_class.alias("min_class_count"),
        (min_class >= 2).alias("can_stratify"), status.alias("status"),
        n1.alias("n_late"),
    )


def training_readiness(features: DataFrame, min_rows: int = 10) -> DataFrame:
    """One row: n_rows, n_classes, min_class_count, can_stratify, status."""
    return readiness_of(class_counts(features), min_rows).drop("n_late")


def split_quotas(ready: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``n_test`` and ``test_late``, the test rows overall and of class 1.

    ``ready`` has n_rows, n_late and can_stratify. Products are decimals of 38
    digits divided as whole numbers, so the counts are exact for any table.
    """
    share = Fraction(str(test_size))
    n, late = (F.col(c).cast("decimal(18,0)") for c in ("n_rows", "n_late"))
    counted = ready.withColumns({
        "_up": n * F.lit(share.numerator) + F.lit(share.denominator - 1),
        "_by": F.lit(share.denominator).cast("decimal(18,0)"),
    }).withColumn("n_test", F.expr("_up div _by"))
    halves = F.col("n_test").cast("decimal(18,0)") * F.lit(2) * late + n
    return counted.withColumns({"_up": halves, "_by": n * F.lit(2)}).withColumn(
        "test_late", F.expr("CASE WHEN can_stratify THEN _up div _by ELSE 0L END")
    ).drop("_up", "_by")


def stratified_split(features: DataFrame, test_size: float = 0.2, seed: int = 42,
                     min_rows: int = 10, chunk_rows: int = 100_000) -> DataFrame:
    """Seeded train/test split that keeps the late share in both parts.

    ``n_test = ceil(test_size * n)``. When the rarer class has two rows or
    more, class 1 gets ``floor(n_test * n1 / n + 0.5)`` test rows and class 0
    the rest. Otherwise (the rarer class has a single row) the split is not
    stratified and that row stays in train, so the model still sees both
    classes; the ``n_test`` test rows come from the other class. Within a
    class, rows take their order from a hash of the seed and the row's
    content, so the same input and seed always give the same split whatever
    the partitioning; identical rows are interchangeable. Lines of one order
    may fall on both sides, which can make test scores optimistic. Adds
    ``split`` (``train``/``test``); returns no rows unless the readiness
    status is ``ok``.

    Plan: rows are counted in fixed ranges of their hash, and the counts of earlier
    ranges tell how many rows of a range are test rows. In nearly every range that
    is all or none, so its rows are marked where they are. Only the range in which
    a class reaches its last test row is put in order: there, identical rows collapse
    into one row with a copy count (combined map-side), and big groups are cut into
    chunks of at most ``chunk_rows`` copies, which expand back into rows in whichever
    task holds them. No step samples or collects, and the plan stays lazy.
    """
    cols = features.columns
    hashed = features.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])).withColumn(
        "_range", F.col(LABEL).cast("long") * F.lit(2 ** SPLIT_BITS) + hash_range(F.col("_hash"), SPLIT_BITS)
    )
    sizes = hashed.groupBy("_range", LABEL).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(LABEL).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = sizes.agg(
        F.sum("_size").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == 1, F.col("_size"))), F.lit(0)).alias("n_late"),
    )
    ready = readiness_of(counts.select(F.col("n_rows").cast("long"), F.col("n_late").cast("long")),
                         min_rows).where(F.col("status") == OK)
    plan = split_quotas(ready, test_size).select("n_test", "test_late")

    # The first ``quota`` places of a class are test.
    quota = F.when(F.col(LABEL) == 1, F.col("test_late")).otherwise(F.col("n_test") - F.col("test_late"))
    left = quota - F.coalesce(F.sum("_size").over(before), F.lit(0))
    ranges = sizes.crossJoin(F.broadcast(plan)).select(
        "_range", "_size", F.least(F.greatest(left, F.lit(0)), F.col("_size")).alias("_test")
    )
    placed = hashed.join(F.broadcast(ranges), "_range")
    cut = (F.col("_test") > 0) & (F.col("_test") < F.col("_size"))
    whole = placed.where(~cut).select(*cols, F.when(F.col("_test") > 0, F.lit("test")).otherwise(F.lit("train")).alias("split"))

    grouped = placed.where(cut).groupBy(*cols, "_hash", "_range", "_test").agg(F.count(F.lit(1)).alias("_m"))
    n_chunks = F.floor((F.col("_m") - F.lit(1)) / F.lit(chunk_rows)).cast("long")
    chunks = grouped.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks))).withColumn(
        "_w", F.least(F.lit(chunk_rows).cast("long"), F.col("_m") - F.col("_chunk") * F.lit(chunk_rows))
    )
    order = [F.col("_hash")] + [F.col(c).asc_nulls_first() for c in cols] + [F.col("_chunk")]
    earlier = F.sum("_w").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_w")
    ordered = chunks.select(*cols, "_w", (F.col("_test") - earlier).alias("_k"))
    return whole.unionByName(ordered.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_w")))).select(
        *cols, F.when(F.col("_i") <= F.col("_k"), F.lit("test")).otherwise(F.lit("train")).alias("split")
    ))


@dataclass
class ScalerStats:
    """Training means and population deviations (0 replaced by 1)."""

    means: dict[str, float]
    scales: dict[str, float]


def scaler_stats(split: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """One row per feature: mean and population deviation over train rows.

    A zero (or undefined) deviation becomes 1, so a constant feature scales
    to 0 instead of dividing by zero.
    """
    train = split.where(F.col("split") == "train")
    aggs = []
    for c in columns:
        aggs.append(F.avg(c).alias(f"{c}__mean"))
        aggs.append(F.stddev_pop(c).alias(f"{c}__std"))
    wide = train.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.coalesce(F.col(f"{c}__std"), F.lit(0.0)) == 0, F.lit(1.0))
            .otherwise(F.col(f"{c}__std")).alias("scale"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def collect_stats(stats: DataFrame) -> ScalerStats:
    """Bring the per-feature statistics (one row per feature) to the driver."""
    rows = stats.collect()
    return ScalerStats(
        means={r["feature"]: r["mean"] for r in rows},
        scales={r["feature"]: r["scale"] for r in rows},
    )


def apply_scaler(df: DataFrame, stats: ScalerStats, columns: list[str] = FEATURES) -> DataFrame:
    """Replace each feature by its z-score with the given statistics."""
    wanted = set(columns)
    return df.select(*[
        ((F.col(c) - F.lit(stats.means[c])) / F.lit(stats.scales[c])).alias(c)
        if c in wanted else F.col(c)
        for c in df.columns
    ])


def standardize_features(split: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Z-score every row of both splits with train-split statistics.

    Stays lazy: the one-row statistics are broadcast into the plan.
    """
    train = split.where(F.col("split") == "train")
    aggs = []
    for c in columns:
        aggs.append(F.avg(c).alias(f"_m_{c}"))
        aggs.append(F.stddev_pop(c).alias(f"_s_{c}"))
    stats = train.agg(*aggs)
    joined = split.crossJoin(F.broadcast(stats))
    wanted = set(columns)

    def z(c: str) -> Column:
        s = F.col(f"_s_{c}")
        scale = F.when(F.coalesce(s, F.lit(0.0)) == 0, F.lit(1.0)).otherwise(s)
        return ((F.col(c) - F.col(f"_m_{c}")) / scale).alias(c)

    return joined.select(*[z(c) if c in wanted else F.col(c) for c in split.columns])


def class_weights(train: DataFrame) -> DataFrame:
    """Add ``weight`` = n_train / (2 * rows of the row's class)."""
    counts = train.agg(
        F.count(F.lit(1)).alias("_nt"),
        F.sum(F.col(LABEL).cast("long")).alias("_n1t"),
    )
    w = F.when(
        F.col(LABEL) == 1, F.col("_nt") / (F.lit(2.0) * F.col("_n1t"))
    ).otherwise(F.col("_nt") / (F.lit(2.0) * (F.col("_nt") - F.col("_n1t"))))
    return train.crossJoin(F.broadcast(counts)).withColumn("weight", w).drop("_nt", "_n1t")


def fit_logistic(train: DataFrame, n_train: int, columns: list[str] = FEATURES,
                 max_iter: int = 5000, tol: float = 1e-9):
    """Class-balanced L2 logistic regression on z-scored training rows.

    Minimises 1/2 |w|^2 + sum_i c(y_i) logloss_i with c(y) = n / (2 n_y) and
    a free intercept. MLlib minimises the weighted mean loss plus
    regParam/2 |w|^2; the weights sum to n, so regParam = 1 / n gives the
    same minimiser. Returns the fitted ``LogisticRegressionModel``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=columns, outputCol="features").transform(
        class_weights(train)
    ).select("features", F.col(LABEL).cast("double").alias("label"), "weight")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        regParam=1.0 / n_train, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    return lr.fit(assembled)


def coefficient_rows(model, columns: list[str] = FEATURES) -> list[tuple[str, float]]:
    """(feature, coefficient) pairs in feature order, then the intercept."""
    coef = [float(x) for x in model.coefficients.toArray()]
    return list(zip(columns, coef)) + [("intercept", float(model.intercept))]


def probability_column(coefficients: dict[str, float], columns: list[str] = FEATURES) -> Column:
    """1 / (1 + exp(-(intercept + sum coefficient * z))) as a column."""
    margin = F.lit(coefficients["intercept"])
    for c in columns:
        margin = margin + F.lit(coefficients[c]) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict_late(scaled: DataFrame, coefficients: dict[str, float],
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 when probability > 0.5)."""
    prob = probability_column(coefficients)
    out = scaled.withColumn("probability", prob).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1)).otherwise(F.lit(0))
    )
    return out.select(*(keep or out.columns))


def majority_baseline(split: DataFrame) -> DataFrame:
    """Accuracy on the test split of always predicting the train majority.

    A tie in the train split predicts 0.
    """
    is_train = F.col("split") == "train"
    return _baseline_of(split.agg(
        F.count_if(is_train & (F.col(LABEL) == 1)).alias("_tr1"),
        F.count_if(is_train & (F.col(LABEL) == 0)).alias("_tr0"),
        F.count_if(~is_train & (F.col(LABEL) == 1)).alias("_te1"),
        F.count_if(~is_train & (F.col(LABEL) == 0)).alias("_te0"),
    ))


def planned_baseline(features: DataFrame, test_size: float = 0.2, min_rows: int = 10) -> DataFrame:
    """The majority baseline of the split these rows would get, from their class counts alone.

    No counts, and so NULL accuracy, when the rows may not be trained on.
    """
    ready = readiness_of(class_counts(features), min_rows).where(F.col("status") == OK)
    n, late, test, test_late = (F.col(c) for c in ("n_rows", "n_late", "n_test", "test_late"))
    return _baseline_of(split_quotas(ready, test_size).agg(
        F.coalesce(F.sum(late - test_late), F.lit(0)).alias("_tr1"),
        F.coalesce(F.sum((n - late) - (test - test_late)), F.lit(0)).alias("_tr0"),
        F.coalesce(F.sum(test_late), F.lit(0)).alias("_te1"),
        F.coalesce(F.sum(test - test_late), F.lit(0)).alias("_te0"),
    ))


def _baseline_of(counts: DataFrame) -> DataFrame:
    """Majority class and its test accuracy from the counts per split and class."""
    majority = F.when(F.col("_tr1") > F.col("_tr0"), F.lit(1)).otherwise(F.lit(0))
    hits = F.when(majority == 1, F.col("_te1")).otherwise(F.col("_te0"))
    return counts.select(
        majority.alias("majority_class"),
        F.try_divide(hits.cast("double"), (F.col("_te1") + F.col("_te0")).cast("double"))
        .alias("baseline_accuracy"),
    )


def model_metrics(scored: DataFrame, baseline: DataFrame, features: DataFrame) -> DataFrame:
    """Test accuracy and late recall against the baseline, plus the late rate.

    Recall is 0 when the test split holds no late row. The late rate is over
    all feature rows, both splits.
    """
    test = F.col("split") == "test"
    m = scored.agg(
        F.count_if(test).alias("_n"),
        F.count_if(test & (F.col("prediction") == F.col(LABEL))).alias("_hit"),
        F.count_if(test & (F.col(LABEL) == 1)).alias("_pos"),
        F.count_if(test & (F.col(LABEL) == 1) & (F.col("prediction") == 1)).alias("_tp"),
    )
    rate = features.agg(F.avg(F.col(LABEL).cast("double")).alias("late_rate"))
    return m.crossJoin(baseline).crossJoin(rate).select(
        F.try_divide(F.col("_hit").cast("double"), F.col("_n").cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pos").cast("double")),
                   F.lit(0.0)).alias("recall_late"),
        "baseline_accuracy",
        "late_rate",
    )
