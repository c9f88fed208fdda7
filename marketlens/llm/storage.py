"""Intermediate tables of multi-step operators, written once and read back.

A table that several later steps read is written as Parquet under the shared
checkpoint folder: every step then sees the same rows, the lineage is short,
and a lost executor costs only its own unfinished tasks.
"""

from __future__ import annotations

import re

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.workspace import new_run_id, workspace_root


BATCH_BYTES = "4m"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session now hands rows to Python by size and not only by number.

    Ten thousand rows, Spark's usual batch, can be gigabytes of text.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder, not yet made, that no other run uses."""
    return full_address(spark, f"{workspace_root(spark)}/corpus/{name}-{new_run_id()}")


def full_address(spark: SparkSession, path: str) -> str:
    """The path with the file system that the cluster's settings give to paths without one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def open_folder(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder, for tasks that write or read files of their own."""
    if "://" in address or address.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", address))
    return pyarrow.fs.LocalFileSystem(), address


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the table read from it.

    Zstandard takes about two thirds of the space that Spark's usual compression needs for text.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def shuffle_parts(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions") or "200"))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, whatever signs their names hold."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`").alias(c) for c in df.columns])
