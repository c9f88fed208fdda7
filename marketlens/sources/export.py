"""Tables written as CSV exports that any CSV reader restores exactly.

Spark's own CSV writer cannot tell an empty text from a missing one in every
reader, and writes large doubles with an exponent. Here each record is text built
from column functions, and Spark's text writer puts it out, so the work stays on
the executors. A table becomes a folder of part files, each with the header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.csv import BOM

# Files of the eight marketplace tables in an export folder, by catalog name.
EXPORT_FILES = {
    "customers": "customers_dataset.csv",
    "orders": "orders_dataset.csv",
    "order_items": "order_items_dataset.csv",
    "order_payments": "order_payments_dataset.csv",
    "order_reviews": "order_reviews_dataset.csv",
    "products": "products_dataset.csv",
    "sellers": "sellers_dataset.csv",
    "product_category_name_translation": "product_category_name_translation.csv",
}

FILE_ROWS = 500_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def plain_number(value: Column) -> Column:
    """A double as the shortest decimal number that reads back the same, without an exponent."""
    # Amounts and measures have few places, and 15 digits never stand for the same double as 15 others.
    short = value.try_cast("decimal(15,4)")
    return (
        F.when(value == 0, F.substring_index(value.cast("string"), ".", 1))  # keeps the sign
        .when(short.cast("double") == value, F.rtrim(F.rtrim(short.cast("string"), F.lit("0")), F.lit(".")))
        .otherwise(_long_number(value))
    )


def _long_number(value: Column) -> Column:
    text = value.cast("string")
    # Some Java versions give more digits than a number needs, but then nearly all that a double can have.
    shorter = [F.when(t.try_cast("double") == value, t) for t in (F.format_string(f"%.{n}e", value) for n in (14, 15, 16))]
    text = F.when(F.length(text) < 17, text).otherwise(F.coalesce(*shorter, text))

    def parts(text: Column) -> Column:
        return F.struct(text.alias("text"), *[
            F.regexp_extract(text, r"^(-?)(\d+)\.(\d*?)0*(?:[Ee]([-+]?\d+))?$", i).alias(name)
            for i, name in enumerate(["sign", "whole", "rest", "power"], 1)
        ])

    def number(p: Column) -> Column:
        digits = F.concat(p["whole"], p["rest"])
        # How many of the digits stand before the decimal point.
        point = F.length(p["whole"]) + F.coalesce(p["power"].try_cast("int"), F.lit(0))
        size = F.length(digits)
        plain = (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
            .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size)))
        )
        return F.when(p["whole"] == "", p["text"]).otherwise(F.concat(p["sign"], plain))  # infinities have no digits

    return _once(_once(text, parts), number)


def csv_field(column: Column, kind: T.DataType) -> Column:
    """A value as CSV text. Text is quoted; NULL and NaN are empty and unquoted."""
    if isinstance(kind, T.StringType):
        text = F.concat(F.lit('"'), F.replace(column, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        text = F.when(~F.isnan(column), plain_number(column))
    else:
        text = column.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_records(df: DataFrame, sep: str = ",") -> DataFrame:
    """Every row as one CSV record, in column ``record``."""
    fields = [csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("record"))


def write_csv(df: DataFrame, path: str, sep: str = ",", line_end: str = "\n", bom: bool = False, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a new folder of headed CSV files; an empty table gives a header alone.

    Each file has ``file_rows`` records or fewer: readers that keep line breaks inside
    quotes cannot split a file over tasks.
    """
    names = df.sparkSession.range(1).select(*[F.lit(c).alias(f"c{i}") for i, c in enumerate(df.columns)])
    header = (BOM if bom else "") + csv_records(names, sep).first()["record"]
    records = csv_records(df, sep)
    if records.isEmpty():
        records = df.sparkSession.createDataFrame([(header,)], "record string").coalesce(1)
    else:
        # The lower 33 bits count the rows of a task, which begins a new file after every ``file_rows``.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % file_rows == 0
        records = records.select(F.when(first, F.concat(F.lit(header + line_end), F.col("record"))).otherwise(F.col("record")))
    records.write.option("lineSep", line_end).option("maxRecordsPerFile", file_rows).text(path)


def write_export(tables: Mapping[str, DataFrame], folder: str, sep: str = ",") -> DataFrame:
    """Write the marketplace tables as an export folder that ``load_catalog`` reads.

    Returns the records: ``table_name`` and ``record``, without headers.
    """
    written = None
    for name, file in EXPORT_FILES.items():
        write_csv(tables[name], f"{folder}/{file}", sep)
        records = csv_records(tables[name], sep).select(F.lit(name).alias("table_name"), "record")
        written = records if written is None else written.unionByName(records)
    return written
