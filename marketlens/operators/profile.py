"""What the columns of loaded tables hold, to check an unfamiliar export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timestamps import parse_mixed_timestamp

WHOLE, FRACTION, TIMESTAMP, TEXT = "whole", "fraction", "timestamp", "text"


def _column_figures(name: str, kind: T.DataType):
    """Filled values of one column and the narrowest kind that all of them fit, as aggregates."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        filled = F.coalesce(value != "", F.lit(False))
        text = F.trim(value)
        # A NULL test counts as passed, so only filled values decide.
        fits = [(WHOLE, text.rlike(r"^[+-]?\d+$")), (FRACTION, text.try_cast("double").isNotNull()),
                (TIMESTAMP, parse_mixed_timestamp(value).isNotNull())]
        found = F.coalesce(*[F.when(F.bool_and(~filled | test), F.lit(word)) for word, test in fits], F.lit(TEXT))
    else:
        filled = value.isNotNull()
        found = F.lit(
            WHOLE if isinstance(kind, T.IntegralType) else FRACTION if isinstance(kind, T.NumericType)
            else TIMESTAMP if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)) else TEXT
        )
    count = F.count_if(filled)
    return F.struct(
        F.lit(name).alias("column_name"), F.when(count > 0, found).alias("kind"), F.count(F.lit(1)).alias("row_count"), count.alias("filled_count")
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``kind``, ``row_count`` and ``filled_count``.

    ``kind`` is the first of whole, fraction, timestamp and text that all filled values
    fit; typed columns keep the kind of their type, and a column without values has
    none. Empty text is not filled. Each table is read once, whatever its columns.
    """
    profile = None
    for name in sorted(tables.keys()):
        df = tables[name]
        figures = df.agg(F.array(*[_column_figures(f.name, f.dataType) for f in df.schema.fields]).alias("columns"))
        rows = figures.select(F.lit(name).alias("table_name"), F.inline("columns"))
        profile = rows if profile is None else profile.unionByName(rows)
    return profile.select("table_name", "column_name", "kind", "row_count", "filled_count")
