"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Vectors are kept in blocks. Inside a block every dimension has a list of its
vectors in order of value. A query walks down all lists at once, from the end
that its own sign favours, and scores each vector it meets. The values at the
present depth bound every vector not met yet; when the k-th best score beats
that bound, the block is done. The best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 256
FIRST_DEPTH = 8


def whole_steps(vector: Column, scale: int = 1024) -> Column:
    """Every component times ``scale``, rounded down; null for vectors with a null or non-finite component."""
    values = vector.cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(values.isNotNull() & ~F.coalesce(bad, F.lit(False)), F.transform(values, lambda x: F.floor(x * scale)))


def _matrix(rows: pa.Array) -> np.ndarray:
    """Rows of integers; shorter ones end in zeros."""
    sizes = np.diff(rows.offsets.to_numpy())
    matrix = np.zeros((len(rows), int(sizes.max()) if len(sizes) else 0), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy()
    return matrix


def threshold_search(
    vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, query_id: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the k best vectors for one query; ties go to the smaller id.

    ``lists`` holds, for every dimension, the row numbers in ascending order of value.
    """
    n = len(vectors)
    seen = ids == query_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    used = np.flatnonzero(query)
    top = used[query[used] > 0]
    low = used[query[used] < 0]
    depth, last = 0, min(FIRST_DEPTH, n)
    while depth < n and not seen.all():
        met = np.zeros(n, bool)
        met[lists[top, n - last:n - depth]] = True
        met[lists[low, depth:last]] = True
        if not len(used):
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen[new] = True
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, vectors[new] @ query])
        if len(rows) > k:
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        bound = vectors[lists[top, n - last], top] @ query[top] + vectors[lists[low, last - 1], low] @ query[low]
        if len(rows) == k and scores.min() > bound:
            break
        depth, last = last, min(4 * last, n)
    best = np.lexsort((ids[rows], -scores))
    return rows[best], scores[best]


def _search_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, vectors, query_ids, queries = (batch.column(c)[i].values for c in range(4))
                ids, query_ids = ids.to_numpy(), query_ids.to_numpy()
                matrix, asked = _matrix(vectors), _matrix(queries)
                width = max(matrix.shape[1], asked.shape[1])
                matrix = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
                asked = np.pad(asked, ((0, 0), (0, width - asked.shape[1])))
                # Sums below 2^53 are exact in floating point, which multiplies faster.
                if float(np.abs(matrix).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(width, 1) < 2**53:
                    matrix, asked = matrix.astype(float), asked.astype(float)
                lists = np.argsort(matrix.T, axis=1, kind="stable")
                found = [threshold_search(matrix, ids, lists, q, own, k) for q, own in zip(asked, query_ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(r) for r, _ in found])),
                     pa.array(np.concatenate([ids[r] for r, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    return run


def _blocks(rows: DataFrame, count: int, size: int, name: str) -> DataFrame:
    """Pack rows into about ``count / size`` blocks of ids and vectors."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // size))))
    packed = rows.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("vec_id", "steps")).alias("rows"))
    return packed.select(f"{name}_block", F.col("rows.vec_id").alias(f"{name}_ids"), F.col("rows.steps").alias(name))


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for every query.

    Both tables have ``vec_id`` and ``steps`` (an array of whole numbers, see
    ``whole_steps``). Rows where either is null take no part, and no query finds
    its own id. Shorter vectors count as ending in zeros. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. Every
    block of queries meets every block of vectors.
    """
    vectors = vectors.where("vec_id is not null and steps is not null")
    queries = queries.where("vec_id is not null and steps is not null")
    asked = queries.count()
    query_blocks = max(1, -(-asked // QUERY_ROWS))
    blocks = _blocks(vectors, vectors.count(), BLOCK_ROWS, "vectors")
    pairs = blocks.withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))).join(
        _blocks(queries, asked, QUERY_ROWS, "queries"), "queries_block"
    )
    found = (
        pairs.select("vectors_ids", "vectors", "queries_ids", "queries")
        .repartition(F.col("vectors_ids")[0], F.col("queries_ids")[0])
        .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
