"""Type repair for loaded tables: mixed-format dates and a name-based safety net."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timestamps import lenient_timestamp, parse_mixed_timestamp

_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the named text columns, written in mixed formats, to timestamps.

    Each value is parsed on its own (see ``parse_mixed_timestamp``); absent
    columns are skipped, other columns are untouched.
    """
    wanted = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_mixed_timestamp(F.col(f"`{c}`")) for c in wanted})


def looks_like_date(name: str) -> bool:
    lower = name.lower()
    return "date" in lower or "timestamp" in lower


def coerce_date_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast every non-temporal column whose name mentions date or timestamp.

    The test is a substring test on the lower-cased name, so a column such as
    ``updated_by`` is cast too and its text becomes NULL; pass such names in
    ``exclude``. The cast understands ISO text only; failures become NULL.
    """
    skip = set(exclude)
    targets = [
        f.name for f in df.schema.fields
        if looks_like_date(f.name) and f.name not in skip and not isinstance(f.dataType, _TEMPORAL)
    ]
    return df.withColumns({c: lenient_timestamp(F.col(f"`{c}`")) for c in targets})
