"""Idempotent micro-batch sinks for streaming marts.

Streaming aggregations run in update mode: each micro-batch emits the keys
whose totals changed, with their new totals. ``ChangeLog`` appends those rows
under ``batch=<id>``; a replayed batch (after a restart) overwrites its own
folder, so no row is lost or counted twice. The current mart is the latest
row per key, an ordinary distributed aggregation over the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.workspace import new_run_id

BATCH = "batch"
SNAPSHOT_SCHEMA = "snapshot long, folder string"


class ChangeLog:
    """Per-batch rows of changed keys under one folder.

    ``<path>/batch=<id>`` holds each micro-batch's changed keys. Every
    ``snapshot_every`` batches the current view is also written to a new
    folder under ``<path>/snapshots/data``, and then named in
    ``<path>/snapshots/done``; reads take the newest named snapshot plus only
    the newer batches, so a long-running stream does not re-read its whole
    history. A replayed batch (after a restart) builds its snapshot anew from
    an older one, so a stop at any moment leaves every named snapshot whole.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType | None = None,
                 snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.snapshot_every = snapshot_every

    def _with_batch(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        if self.keys and self.schema is not None and self.snapshot_every \
                and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(df.sparkSession, batch_id)

    def snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Write the view up to ``batch_id`` and point reads at it."""
        view = self._view(spark, self.schema, batch_id, self._newest_snapshot(spark, batch_id - 1))
        folder = f"{self.path}/snapshots/data/{new_run_id()}"
        view.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(folder)
        marker = spark.createDataFrame([(batch_id, folder)], SNAPSHOT_SCHEMA).coalesce(1)
        marker.write.mode("append").parquet(f"{self.path}/snapshots/done")

    def _newest_snapshot(self, spark: SparkSession, upto: int | None) -> tuple[int, str] | None:
        """Last batch and folder of the newest finished snapshot, none later than ``upto``."""
        try:
            done = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.path}/snapshots/done")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if upto is not None:
            done = done.where(F.col("snapshot") <= upto)
        newest = done.agg(F.max(F.struct("snapshot", "folder"))).first()[0]
        return None if newest is None else (newest["snapshot"], newest["folder"])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All logged rows with their ``batch``; empty before the first batch."""
        try:
            return spark.read.option("basePath", self.path).parquet(f"{self.path}/{BATCH}=*")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return spark.createDataFrame([], self._with_batch(schema))

    def current(self, spark: SparkSession, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Latest row per key (NULL keys form their own group)."""
        return self._view(spark, schema, upto, self._newest_snapshot(spark, upto) if self.keys else None)

    def _view(self, spark: SparkSession, schema: T.StructType, upto: int | None,
              snapshot: tuple[int, str] | None) -> DataFrame:
        """Latest row per key from a snapshot, if any, and the batches after it."""
        log = self.read(spark, schema)
        if upto is not None:
            log = log.where(F.col(BATCH) <= upto)
        if snapshot is not None:
            last, folder = snapshot
            log = spark.read.parquet(folder).select(*log.columns).unionByName(log.where(F.col(BATCH) > last))
        values = [c for c in schema.fieldNames() if c not in self.keys]
        if not values:
            return log.select(*self.keys).distinct()
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_batch(log: DataFrame) -> DataFrame:
    """Rows of the highest batch in a log (a whole republished result)."""
    top = log.agg(F.max(BATCH).alias("_top"))
    return log.join(F.broadcast(top), F.col(BATCH) == F.col("_top")).drop("_top", BATCH)
