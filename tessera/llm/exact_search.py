"""Exact search for the largest inner products through distances to pivots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import BLOCK_ROWS, compare, distinct_queries, packed, place, sample_of, usable
from tessera.session import materialize


def top_products(
    rows: DataFrame, queries: DataFrame, k: int, pivots: int = 64, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """For each query the ``k`` rows with the largest inner product: ``query_id, rank, vec_id, score``.

    One more component makes all rows equally long, so that the largest product is the smallest
    distance and the triangle inequality holds.  Each row is keyed by its nearest pivot and its
    distance from it, and sorted annuli around the pivots are stored as blocks.  A query first
    searches the annulus that it falls in.  Its k-th product there bounds the distance that can
    still count, and the search widens to the annuli which that bound does not rule out.

    The pivots are the ``pivots`` vectors with the smallest hashes of their ids.  Ties go to the
    smaller id, and a query's own id is left out.  A repeated query is answered once.  See ``usable`` for the rows that take no part.
    """
    rows, queries = usable(rows, id_col, vector_col), distinct_queries(usable(queries, id_col, vector_col))
    centres = sample_of(rows, pivots)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.agg(F.max(square)).first()[0] or 0.0
    own = np.append(centres, np.sqrt(np.maximum(longest - (centres**2).sum(axis=1), 0))[:, None], axis=1)

    def distances(matrix: np.ndarray, extra: np.ndarray) -> np.ndarray:
        full = np.append(matrix, extra[:, None], axis=1)
        squares = (full**2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * full @ own.T
        return np.sqrt(np.maximum(squares, 0))

    def nearest(matrix: np.ndarray):
        d = distances(matrix, np.sqrt(np.maximum(longest - (matrix**2).sum(axis=1), 0)))
        cells = d.argmin(axis=1)
        return np.arange(len(matrix)), cells, d[np.arange(len(matrix)), cells]

    def every(matrix: np.ndarray):
        d = distances(matrix, np.zeros(len(matrix)))
        return np.repeat(np.arange(len(d)), len(own)), np.tile(np.arange(len(own)), len(d)), d.ravel()

    dimensions = centres.shape[1]
    blocks = materialize(packed(place(rows, dimensions, nearest), BLOCK_ROWS), "annuli")
    annuli = blocks.select("cell", "low", "high", "block")
    away = materialize(place(queries, dimensions, every), "query-distances")
    vectors = away.where(F.col("cell") == 0).select("vec_id", "vector")

    gap = F.greatest(F.col("low") - F.col("position"), F.col("position") - F.col("high"), F.lit(0.0))
    home = (
        away.select("vec_id", "cell", "position")
        .join(annuli, "cell")
        .groupBy("vec_id")
        .agg(F.min(F.struct(gap.alias("gap"), "position", "block")).alias("home"))
    )
    visits = home.select("vec_id", F.col("home.block").alias("cell")).join(vectors, "vec_id")
    first = compare(blocks, _placed(visits, F.lit(float("-inf"))), "block", k, product=True)
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))

    reached = F.sqrt(F.greatest(F.lit(0.0), F.col("square") + longest - 2 * F.col("bound"))) * (1 + 1e-6) + 1e-6
    radius = F.when(F.col("bound").isNull(), float("inf")).otherwise(reached)  # fewer than k rows in the first annulus
    squares = queries.select("vec_id", square.alias("square"))
    reach = materialize(
        squares.join(bounds, "vec_id", "left").select(
            "vec_id", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"), radius.alias("radius")
        ),
        "query-bounds",
    )
    near = (F.col("low") <= F.col("position") + F.col("radius")) & (F.col("high") >= F.col("position") - F.col("radius"))
    open_annuli = (
        away.select("vec_id", "cell", "position").join(reach, "vec_id").join(annuli, "cell").where(near).select("vec_id", "bound", "block")
    )
    visits = open_annuli.withColumnRenamed("block", "cell").join(vectors, "vec_id")
    return compare(blocks, _placed(visits, F.col("bound")), "block", k, product=True)


def _placed(visits: DataFrame, limit) -> DataFrame:
    return visits.select("cell", limit.alias("position"), "vec_id", "vector")
