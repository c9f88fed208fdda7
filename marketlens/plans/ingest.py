"""Loading jobs: date repair on stored tables and CSV export folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning, reviews
from marketlens.operators.profile import column_profile
from marketlens.sources import catalog as csv_catalog
from marketlens.sources.tables import ParquetCatalog

REVIEW_DATES = ["review_creation_date", "review_answer_timestamp"]


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids with both raw review dates parsed from mixed formats."""
    reviews = ParquetCatalog(spark, folder)["order_reviews"]
    parsed = cleaning.parse_timestamps(reviews, REVIEW_DATES)
    return parsed.select("review_id", "order_id", *REVIEW_DATES)


def coerce_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The review table with its date-named text columns cast leniently."""
    return cleaning.coerce_date_columns(ParquetCatalog(spark, folder)["order_reviews"])


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, answered reviews and mean hours to answer per month and score."""
    return reviews.review_response_time(ParquetCatalog(spark, folder)["order_reviews"])


def load_export(spark: SparkSession, export_folder: str, vendor_prefixes=()) -> DataFrame:
    """Load an export folder and report each table's rows and columns.

    Fails with one error naming every missing required table.
    """
    catalog = csv_catalog.load_catalog(spark, export_folder, vendor_prefixes=vendor_prefixes)
    return csv_catalog.catalog_summary(catalog)


def export_report(spark: SparkSession, export_folder: str, vendor_prefixes=()) -> DataFrame:
    """Which required tables an export folder holds, and from which file."""
    paths = csv_catalog.discover_tables(spark, export_folder, vendor_prefixes=vendor_prefixes)
    return csv_catalog.missing_tables_report(spark, paths)


def profile_export(spark: SparkSession, export_folder: str, sep: str = ",", vendor_prefixes=()) -> DataFrame:
    """Load an export folder of any separator and tell what each column of each table holds.

    Fails with one error naming every missing required table.
    """
    catalog = csv_catalog.load_catalog(spark, export_folder, vendor_prefixes=vendor_prefixes, register=False, sep=sep)
    return column_profile(catalog.tables)


def refresh_with_overrides(spark: SparkSession, base_folder: str, override_folder: str,
                           vendor_prefixes=()) -> DataFrame:
    """Reload with an override folder replacing whole tables by name.

    One row per loaded table: table_name, row_count, source (``override`` or
    ``base``).
    """
    catalog = csv_catalog.load_catalog(
        spark, base_folder, override_folder, vendor_prefixes=vendor_prefixes
    )
    return csv_catalog.catalog_summary(catalog, with_source=True)


# Reference SQL over the snapshot tables, used by the tests.

def _parse_sql(col: str) -> str:
    t = f"trim({col})"
    time = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
    iso = r"^\d{4}-\d{1,2}-\d{1,2}" + time + "$"
    ymd = r"^(\d{4})/(\d{1,2})/(\d{1,2})(" + time + ")$"
    mdy = r"^(\d{1,2})/(\d{1,2})/(\d{4})(" + time + ")$"
    return f"""COALESCE(
      CASE WHEN regexp_matches({t}, '{iso}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END,
      CASE WHEN regexp_matches({t}, '{ymd}') THEN TRY_CAST(regexp_replace({t}, '{ymd}', '\\1-\\2-\\3\\4') AS TIMESTAMP) END,
      CASE WHEN regexp_matches({t}, '{mdy}') THEN TRY_CAST(regexp_replace({t}, '{mdy}', '\\3-\\1-\\2\\4') AS TIMESTAMP) END,
      CASE WHEN regexp_matches({t}, '{mdy}') THEN TRY_CAST(regexp_replace({t}, '{mdy}', '\\3-\\2-\\1\\4') AS TIMESTAMP) END)"""


PARSE_TIMESTAMPS_SQL = f"""
SELECT review_id, order_id,
       {_parse_sql('review_creation_date')} AS review_creation_date,
       {_parse_sql('review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews
"""

_ISO_ONLY = r"^\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?)?)?$"

COERCE_DATE_COLUMNS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN regexp_matches(trim(review_creation_date), '{_ISO_ONLY}')
            THEN TRY_CAST(trim(review_creation_date) AS TIMESTAMP) END AS review_creation_date,
       CASE WHEN regexp_matches(trim(review_answer_timestamp), '{_ISO_ONLY}')
            THEN TRY_CAST(trim(review_answer_timestamp) AS TIMESTAMP) END AS review_answer_timestamp
FROM order_reviews
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH p AS (
  SELECT review_score,
         {_parse_sql('review_creation_date')} AS c,
         {_parse_sql('review_answer_timestamp')} AS a
  FROM order_reviews)
SELECT CAST(date_trunc('month', c) AS TIMESTAMP) AS month, review_score,
       CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(a) AS BIGINT) AS answered,
       CAST(SUM(date_diff('second', c, a)) AS DOUBLE) / NULLIF(CAST(COUNT(a) * 3600 AS DOUBLE), 0)
         AS avg_answer_hours
FROM p WHERE c IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""
