"""Searching vectors block by block: what the exact and the approximate index share.

A block holds up to ``BLOCK_ROWS`` vectors of one cell of an index, packed as bytes.  Queries are
packed likewise, by the cell they visit, and every pair of query batch and block that meet in a
join is compared in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrow import map_batches
from tessera.session import materialize

BLOCK_ROWS = 1024
QUERY_ROWS = 256
PLACED = "cell long, position double, vec_id long, vector binary"


def usable(df: DataFrame, id_col: str, vector_col: str, zeros: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be searched.

    Rows with a null id, a null or empty vector, or a null or non-finite component take no part,
    nor do all-zero vectors unless ``zeros``.  Repeated ids are rows of their own.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not zeros:
        good = good & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.coalesce(good, F.lit(False)))


def distinct_queries(queries: DataFrame) -> DataFrame:
    """One row per id.  An id that occurs with several vectors is searched with the smallest of them."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_of(rows: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors, those with the smallest hashes of their ids, of the commonest length among them.

    Counts of the hashes' upper bits tell how far to look.  So the vectors that are sorted hardly
    outnumber those returned, and no task sends the driver vectors of its own to choose from.
    """
    upper = F.shiftright(F.xxhash64("vec_id"), 48)
    counts = np.array(rows.groupBy(upper.alias("upper")).count().collect(), "int64").reshape(-1, 2)
    if not len(counts):
        return np.zeros((0, 1))
    counts = counts[counts[:, 0].argsort()]
    last = counts[min(len(counts) - 1, int(np.searchsorted(counts[:, 1].cumsum(), size))), 0]
    near = rows.where(upper <= int(last)).select(F.xxhash64("vec_id").alias("hash"), "vec_id", "vector")
    found = materialize(near.orderBy("hash", "vec_id").limit(size), "vector-sample").toArrow()
    found = found.sort_by([("hash", "ascending"), ("vec_id", "ascending")])["vector"].combine_chunks()
    lengths = found.value_lengths().to_numpy(zero_copy_only=False)
    length = np.bincount(lengths).argmax()
    return found.filter(pa.array(lengths == length)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def place(rows: DataFrame, dimensions: int, cells_of) -> DataFrame:
    """Turn vectors into rows ``cell, position, vec_id, vector`` with ``cells_of(matrix)``.

    It returns the matrix rows' numbers, cells and positions; a vector may be placed in several cells.
    Vectors of another length than ``dimensions`` take no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            right = np.flatnonzero(lists.value_lengths().to_numpy(zero_copy_only=False) == dimensions)
            if not len(right):
                continue
            matrix = lists.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            ids = batch.column(0).to_numpy(zero_copy_only=False)[right]
            which, cells, positions = cells_of(matrix)
            packed = [v.astype("<f8").tobytes() for v in matrix]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.asarray(cells, "int64")),
                    pa.array(np.asarray(positions, "float64")),
                    pa.array(ids[which].astype("int64")),
                    pa.array([packed[i] for i in which], pa.binary()),
                ],
                ["cell", "position", "vec_id", "vector"],
            )

    return map_batches(rows, run, PLACED)


def packed(placed: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` rows of one cell, in order of position.

    Rows are dealt out by ranges of cell, position and id, so a cell with very many rows, or very
    many equal ones, is spread over tasks.
    """
    ordered = placed.repartitionByRange("cell", "position", "vec_id").sortWithinPartitions("cell", "position", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "cell", "low", "high", "positions", "ids", "vectors"]
        block = TaskContext.get().partitionId() << 33
        held: list[tuple] = []

        def done() -> pa.RecordBatch:
            nonlocal block
            positions = np.array([r[1] for r in held], "<f8")
            row = [block, held[0][0], positions[0], positions[-1], positions.tobytes()]
            row += [np.array([r[2] for r in held], "<i8").tobytes(), b"".join(r[3] for r in held)]
            block += 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (row[0] != held[0][0] or len(held) == size):
                    yield done()
                held.append(row)
        if held:
            yield done()

    schema = "block long, cell long, low double, high double, positions binary, ids binary, vectors binary"
    return map_batches(ordered, run, schema)


def compare(blocks: DataFrame, queries: DataFrame, on: str, k: int, product: bool) -> DataFrame:
    """The ``k`` best rows for each query among the blocks that share its cell: ``query_id, rank, vec_id, score``.

    ``queries`` holds placed rows whose cell is the value of the blocks' column ``on``.  Best is the
    largest inner product, or else the smallest Euclidean distance; ties go to the smaller id.  For
    products, a query's position is the smallest score that can still count.  Rows with a query's own id are left out.
    """
    batches = packed(queries, QUERY_ROWS).select(
        F.col("cell").alias(on), F.col("positions").alias("q_limits"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")
    )

    def run(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in pairs:
            out: list[tuple] = []
            for ids, vectors, limits, q_ids, q_vectors in zip(*(c for c in pair.columns), strict=True):
                ids, q_ids = np.frombuffer(ids.as_buffer(), "<i8"), np.frombuffer(q_ids.as_buffer(), "<i8")
                x = np.frombuffer(vectors.as_buffer(), "<f8").reshape(len(ids), -1)
                q = np.frombuffer(q_vectors.as_buffer(), "<f8").reshape(len(q_ids), -1)
                worth = q @ x.T
                if not product:
                    worth = 2 * worth - (x * x).sum(axis=1)
                worth[q_ids[:, None] == ids] = -np.inf
                kth = np.partition(worth, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q_ids), -np.inf)
                slack = 0 if product else 1e-9 * (1 + np.abs(kth))
                for i, limit in enumerate(np.frombuffer(limits.as_buffer(), "<f8")):
                    near = np.flatnonzero((worth[i] >= kth[i] - (slack if product else slack[i])) & (worth[i] > -np.inf))
                    score = worth[i, near] if product else np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[near], -score if product else score))[:k]
                    # the limit came from another matrix product, which may round differently
                    order = order[score[order] >= limit - 1e-9 * abs(limit)] if product and limit > -np.inf else order
                    out += zip([q_ids[i]] * len(order), ids[near[order]], score[order], strict=True)
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(c, t)) for c, t in zip(columns, ("int64", "int64", "float64"), strict=True)],
                ["query_id", "vec_id", "score"],
            )

    pairs = blocks.join(batches, on).select("ids", "vectors", "q_limits", "q_ids", "q_vectors")
    found = map_batches(pairs, run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score") if product else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
