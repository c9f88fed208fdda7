"""Exact positions, tiles and ranks without a single-task window.

A window without PARTITION BY (or with a hot partition key) sends every row
to one task. Here rows are range-partitioned on the sort key instead (Spark
samples the key to pick boundaries), sorted inside each range, and numbered
locally; a small table of range sizes, bounded by the number of ranges, gives
each range its offset.

The ranged rows are written once as a reliable checkpoint in the shared
checkpoint folder before the sizes are counted. Range boundaries come from a
sample, so two separate evaluations could draw different boundaries; reading
both the sizes and the local numbers from one written copy keeps them
consistent, and the short lineage survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.workspace import ensure_checkpoint_dir

POSITION = "_position"
TOTAL = "_total"


def default_ranges(df: DataFrame) -> int:
    """Number of key ranges: the session's shuffle partition count."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(1, int(conf))


def number_rows(
    df: DataFrame, order: Sequence[Column], ranges: int | None = None
) -> DataFrame:
    """Add ``_position`` (1..n in ``order``) and ``_total`` (n) to every row.

    ``order`` must be a total order (end it with unique columns) for the
    numbering to be repeatable; rows equal in every order column are
    interchangeable and may swap positions.
    """
    n_ranges = ranges or default_ranges(df)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n_ranges, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's place inside the partition in the lower 33.
    local = F.col("_row_id") - F.shiftleft(F.col("_range").cast("long"), 33)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(TOTAL),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(POSITION, F.col("_offset") + local + F.lit(1))
        .drop("_range", "_row_id", "_offset")
    )


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1-based) of a 1-based position among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more, as NTILE does.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    m = (total % F.lit(tiles)).cast("long")
    big = m * (q + F.lit(1))
    return F.when(
        position <= big, F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    ).otherwise(m + F.floor((position - F.lit(1) - big) / q) + F.lit(1)).cast("long")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_rank``: 1 + rows of the same group with a strictly higher value.

    Equal values share a rank and the next rank skips; NULL values rank after
    every non-NULL value and tie with each other. Groups may hold any share of
    the rows: no step sends a whole group to one task.
    """
    order = [F.col(g).asc_nulls_first() for g in group]
    order += [F.col(value).desc_nulls_last()] + [F.col(t).asc() for t in tiebreak]
    numbered = number_rows(df, order, ranges)
    gkeys = [f"_g{i}" for i in range(len(group))]
    with_keys = numbered.select(
        "*",
        *[F.col(g).alias(k) for g, k in zip(group, gkeys)],
        F.col(value).alias("_v"),
    )
    # First position of every tie (group, value) and of every group. Both are
    # aggregations, combined map-side, so a hot group costs no single task.
    ties = with_keys.groupBy(*gkeys, "_v").agg(F.min(POSITION).alias("_tie_first"))
    firsts = ties.groupBy(*gkeys).agg(F.min("_tie_first").alias("_group_first"))
    tie_keys = [with_keys[k].eqNullSafe(ties[k]) for k in gkeys + ["_v"]]
    joined = with_keys.join(ties, tie_keys).select(
        with_keys["*"], ties["_tie_first"]
    )
    grp_keys = [joined[k].eqNullSafe(firsts[k]) for k in gkeys]
    return (
        joined.join(firsts, grp_keys)
        .select(
            *[joined[c] for c in df.columns],
            (joined["_tie_first"] - firsts["_group_first"] + F.lit(1)).alias("_rank"),
        )
    )


def hash_range(hash_col: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 64-bit hash, in the hash's signed order.

    Flipping the sign bit maps signed order onto unsigned order; the top bits
    then cut the hash space into 2^bits equal ranges. A uniform hash spreads
    rows evenly over them, so the boundaries need no sample.
    """
    unsigned = hash_col.bitwiseXOR(F.lit(-(2 ** 63)).cast("long"))
    return F.shiftrightunsigned(unsigned, 64 - bits).cast("long")
