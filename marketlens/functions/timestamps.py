"""Lenient timestamp parsing for text exported in mixed formats.

Each value is trimmed and parsed on its own; text that fits no accepted
format becomes NULL instead of failing the job. Parsing is pure string
rewriting followed by a cast to ``timestamp_ntz``, so the session time zone
never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional time of day after a date: a blank or T, then HH:MM or HH:MM:SS.
_TIME = r"(?:[ T]\d{2}:\d{2}(?::\d{2})?)?"

# Accepted layouts, as full-string patterns over the trimmed text.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}" + _TIME + "$"
# Date text that a column already in ISO form may hold; no zone, no longer years.
ISO_FORM = r"^\d{4}(?:-\d{2}(?:-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?)?)?$"
YEAR_FIRST_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})(" + _TIME + ")$"
SLASH_YEAR_LAST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(" + _TIME + ")$"


def _ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse one text column written in mixed date formats.

    Accepted, after trimming: ``YYYY-MM-DD`` and ``YYYY/M/D``, each with an
    optional time; ``M/D/YYYY`` read month first, and when that is no valid
    date, day first (``D/M/YYYY``). Invalid calendar dates and any other text
    give NULL. A date without a time is midnight.
    """
    t = F.trim(text.cast("string"))
    iso = F.when(t.rlike(ISO_DATE), _ntz(t))
    year_first = F.when(
        t.rlike(YEAR_FIRST_SLASH),
        _ntz(F.regexp_replace(t, YEAR_FIRST_SLASH, "$1-$2-$3$4")),
    )
    month_first = F.when(
        t.rlike(SLASH_YEAR_LAST),
        _ntz(F.regexp_replace(t, SLASH_YEAR_LAST, "$3-$1-$2$4")),
    )
    day_first = F.when(
        t.rlike(SLASH_YEAR_LAST),
        _ntz(F.regexp_replace(t, SLASH_YEAR_LAST, "$3-$2-$1$4")),
    )
    return F.coalesce(iso, year_first, month_first, day_first)


def lenient_timestamp(value: Column) -> Column:
    """Cast any column's text to ``timestamp_ntz``; failures become NULL.

    Only ISO forms are understood (``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD`` with
    an optional time). Going through text first lets integer or boolean
    columns pass analysis and come out NULL.
    """
    text = F.trim(value.cast("string"))
    return F.when(text.rlike(ISO_FORM), _ntz(text))
