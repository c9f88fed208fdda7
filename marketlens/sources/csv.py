"""Headed CSV exports read into typed tables.

Columns are bound by header name, never by position, so a file with its
columns in another order still lands in the right columns; columns the
schema does not declare pass through as text. Casts are lenient: a value
that does not fit its type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_mixed_timestamp

BOM = "\ufeff"

# A stand-in for "unquoted empty field" that real text never contains, so
# an unquoted empty field reads as NULL while a quoted empty one stays "".
_NULL_MARK = "\u0000"


def lenient_cast(col: Column, type_name: str) -> Column:
    """Cast text to a declared type; unparseable values become NULL.

    Integers may end in a zero fraction, so ``4.0`` reads as 4. Timestamps
    accept the mixed export formats of ``parse_mixed_timestamp``.
    """
    t = type_name.strip().lower()
    if t in ("string", "text"):
        return col
    if t.startswith("timestamp") or t == "date":
        parsed = parse_mixed_timestamp(col)
        return parsed.cast("date") if t == "date" else parsed
    if t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        as_double = F.trim(col).try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double)
        return F.coalesce(F.trim(col).try_cast(t), whole.try_cast(t))
    return F.trim(col).try_cast(t)


def _strip_bom(name: str) -> str:
    return name[1:] if name.startswith(BOM) else name


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False,
                  sep: str = ",", line_sep: str | None = None,
                  encoding: str = "UTF-8", infer_types: bool = False) -> DataFrame:
    """Scan a headed CSV file (or folder of them) with every column as text.

    With ``infer_types``, columns get the type that all their values fit.

    Fields may be double-quoted with inner quotes doubled. ``multiline``
    keeps quoted line breaks inside their field; such files cannot be split
    across tasks, so use it only where text holds line breaks. ``line_sep``
    fixes the record separator (for example ``"\\r\\n"``), which also keeps
    line breaks inside quotes byte for byte.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", infer_types)
    )
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.csv(path)
    # Unquoted empty fields arrive as NULL through the null mark; a header
    # that kept its byte-order mark loses it here.
    renamed = [F.col(f"`{c}`").alias(_strip_bom(c)) for c in raw.columns]
    return raw.select(*renamed)


def bind_schema(raw: DataFrame, schema: Mapping[str, str] | None,
                column_order: Sequence[str] | None = None) -> DataFrame:
    """Cast declared columns by header name; undeclared ones stay text.

    Only the file's own columns come out, so the table keeps the export's
    shape; ``column_order`` may put them in a fixed order.
    """
    schema = dict(schema or {})
    present = list(raw.columns)
    cols = {c: (lenient_cast(F.col(f"`{c}`"), schema[c]) if c in schema else F.col(f"`{c}`")).alias(c)
            for c in present}
    order = [c for c in (column_order or []) if c in cols]
    order += [c for c in present if c not in order]
    return raw.select(*[cols[c] for c in order])


def read_table(spark: SparkSession, path: str, schema: Mapping[str, str] | None = None,
               multiline: bool = False, column_order: Sequence[str] | None = None,
               sep: str = ",", line_sep: str | None = None, infer_types: bool = False) -> DataFrame:
    """Read one headed CSV export into a typed table, keeping every row.

    ``schema`` maps column names to Spark type names; it binds by name.
    Without a schema every column stays text, unless ``infer_types`` is set.
    """
    raw = read_csv_text(spark, path, multiline=multiline, sep=sep, line_sep=line_sep, infer_types=infer_types)
    return bind_schema(raw, schema, column_order)


REVIEW_TEXT_SCHEMA = {"review_score": "int"}


def read_review_export(spark: SparkSession, path: str, line_sep: str | None = "\r\n") -> DataFrame:
    """Read the review export, whose messages hold quotes, line breaks,
    accents and emoji, without losing or splitting a row.

    Records end with CR LF; line breaks inside a quoted message stay inside
    it byte for byte. Only ``review_score`` is typed (integer); the date
    columns stay text for ``parse_timestamps``.
    """
    return read_table(spark, path, REVIEW_TEXT_SCHEMA, multiline=True, line_sep=line_sep)
