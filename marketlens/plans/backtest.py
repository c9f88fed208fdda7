"""The late-delivery model tested as it would run live, quarter by quarter.

For every quarter the model learns from lines that were bought and delivered
before it, and scores the lines bought in it. The features are joined and
written once, in folders by the quarter in which a line's outcome was known: a
training set is then a range of folders. Counts and moments are taken once per
quarter and added up, so scaling never reads a row again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import risk
from marketlens.operators.delivery import DELIVERED
from marketlens.operators.revenue import PURCHASE
from marketlens.sources.tables import ParquetCatalog
from marketlens.workspace import job_dir, new_run_id

RESULT = ("quarter timestamp_ntz, status string, n_train long, n_test long, late_rate double, accuracy double, "
          "recall_late double, baseline_accuracy double")


def _quarter(time: Column) -> Column:
    """Quarters since year 0."""
    return F.year(time) * 4 + F.quarter(time) - 1


@dataclass
class Moments:
    """Rows, late rows, and per feature the mean, squared deviations, minimum and maximum."""

    rows: int = 0
    late: int = 0
    mean: np.ndarray | float = 0.0
    squares: np.ndarray | float = 0.0
    low: np.ndarray | float = np.inf
    high: np.ndarray | float = -np.inf

    def __add__(self, other: Moments) -> Moments:
        rows = self.rows + other.rows
        gap = other.mean - self.mean
        return Moments(
            rows, self.late + other.late, self.mean + gap * other.rows / rows,
            self.squares + other.squares + gap**2 * self.rows * other.rows / rows,
            np.minimum(self.low, other.low), np.maximum(self.high, other.high),
        )

    def scaler(self) -> risk.ScalerStats:
        """Means and population deviations; a feature that never varies is divided by 1."""
        spread = np.where(self.low == self.high, 1.0, np.sqrt(self.squares / self.rows))
        return risk.ScalerStats(dict(zip(risk.FEATURES, self.mean.tolist())), dict(zip(risk.FEATURES, spread.tolist())))


def _moments(rows: DataFrame) -> dict[int, Moments]:
    """Moments of the lines whose outcome became known in each quarter."""
    kinds = {"mean": F.avg, "squares": F.var_pop, "low": F.min, "high": F.max}
    figures = [F.array(*[f(c) for c in risk.FEATURES]).alias(name) for name, f in kinds.items()]
    found = {}
    for r in rows.groupBy("known").agg(F.count(F.lit(1)).alias("n"), F.sum(risk.LABEL).alias("late"), *figures).collect():
        mean, variance, low, high = (np.array(r[name]) for name in kinds)
        found[r["known"]] = Moments(r["n"], r["late"], mean, variance * r["n"], low, high)
    return found


def _score_quarters(rows: DataFrame, models: dict[int, tuple[risk.ScalerStats, dict[str, float]]]) -> dict[int, tuple[int, int]]:
    """(rows predicted rightly, late rows predicted late) per quarter, all in one pass."""
    lines = []
    for quarter, (stats, model) in models.items():
        weights = [model[c] / stats.scales[c] for c in risk.FEATURES]
        lines.append((quarter, weights, model["intercept"] - sum(w * stats.means[c] for w, c in zip(weights, risk.FEATURES))))
    table = rows.sparkSession.createDataFrame(lines, "bought int, weights array<double>, start double")
    margin = sum((F.col("weights")[i] * F.col(c) for i, c in enumerate(risk.FEATURES)), F.col("start"))
    # Half a probability is a margin of zero. The table has one row per quarter.
    scored = rows.join(F.broadcast(table), "bought").select("bought", risk.LABEL, (margin > 0).cast("int").alias("guess"))
    counts = scored.groupBy("bought").agg(
        F.count_if(F.col("guess") == F.col(risk.LABEL)).alias("right"), F.count_if((F.col("guess") == 1) & (F.col(risk.LABEL) == 1)).alias("caught")
    )
    return {r["bought"]: (r["right"], r["caught"]) for r in counts.collect()}


def backtest(features: DataFrame, folder: str, min_rows: int = 10) -> DataFrame:
    """Train and test once per quarter in which lines were bought; one result row each.

    ``features`` are imputed feature rows with the purchase and delivery time; rows
    without a purchase time take no part. ``status`` is that of ``training_readiness`` for
    the quarter's training rows. Unless it is ``ok``, the model's figures are NULL.
    ``folder`` must be new; the features are kept there.
    """
    spark = features.sparkSession
    dated = features.where(F.col(PURCHASE).isNotNull()).select(
        *risk.FEATURES, risk.LABEL, _quarter(F.col(PURCHASE)).alias("bought"), _quarter(F.greatest(PURCHASE, DELIVERED)).alias("known")
    )
    dated.write.partitionBy("known").parquet(folder)
    rows = spark.read.schema(dated.schema).parquet(folder)
    by_quarter = _moments(rows)
    tests = {
        r["bought"]: (r["n"], r["late"])
        for r in rows.groupBy("bought").agg(F.count(F.lit(1)).alias("n"), F.sum(risk.LABEL).alias("late")).collect()
    }
    learned, status, models = {}, {}, {}
    for quarter in sorted(tests):
        total = learned[quarter] = sum((m for known, m in sorted(by_quarter.items()) if known < quarter), Moments())
        status[quarter] = risk.SINGLE_CLASS if total.late in (0, total.rows) else risk.TOO_FEW_ROWS if total.rows < min_rows else risk.OK
        if status[quarter] == risk.OK:
            stats = total.scaler()
            train = risk.apply_scaler(rows.where(F.col("known") < quarter), stats)
            models[quarter] = stats, dict(risk.coefficient_rows(risk.fit_logistic(train, total.rows)))
    scores = _score_quarters(rows, models) if models else {}
    results = []
    for quarter, (n, late) in sorted(tests.items()):
        total, figures = learned[quarter], (None, None, None)
        if quarter in models:
            right, caught = scores[quarter]
            usual = late if 2 * total.late > total.rows else n - late
            figures = right / n, caught / late if late else 0.0, usual / n
        start = dt.datetime(quarter // 4, quarter % 4 * 3 + 1, 1)
        results.append((start, status[quarter], total.rows, n, late / n, *figures))
    return spark.createDataFrame(results, RESULT).coalesce(1)


def late_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter, how the late-delivery model would have done on the orders placed in it."""
    t = ParquetCatalog(spark, folder)
    features = risk.impute_features(risk.delivery_features(
        t["orders"], t["order_items"], t["sellers"], t["products"], t["customers"], keep=[PURCHASE, DELIVERED]
    ))
    return backtest(features, f"{job_dir(spark, 'late_model_backtest', folder)}/run={new_run_id()}")
