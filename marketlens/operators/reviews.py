"""Review answering: how long customers wait for an answer to their review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import parse_timestamps

REVIEW_DATES = ["review_creation_date", "review_answer_timestamp"]


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review creation month and score: reviews, answered, hours to answer.

    Both raw review dates are parsed from their mixed export formats; reviews
    without a readable creation date are left out. ``answered`` counts
    reviews with a readable answer time; ``avg_answer_hours`` is the mean of
    answer time minus creation time over those, in hours (NULL if none).
    A NULL score is a group of its own.
    """
    parsed = parse_timestamps(reviews.select("review_score", *REVIEW_DATES), REVIEW_DATES)
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return (
        parsed.where(F.col("review_creation_date").isNotNull())
        .select(
            F.trunc("review_creation_date", "month").cast("timestamp_ntz").alias("month"),
            "review_score",
            seconds.alias("_s"),
        )
        .groupBy("month", "review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("_s").alias("answered"),
            F.try_divide(F.sum("_s").cast("double"), (F.count("_s") * F.lit(3600)).cast("double"))
            .alias("avg_answer_hours"),
        )
        .orderBy("month", F.col("review_score").asc_nulls_last())
    )
