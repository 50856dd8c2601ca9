"""Nearest vectors by cosine, found along shifted Hilbert curves.

Vectors are projected to a few dimensions in several ways, each with its own
shift, and sorted along a Hilbert curve per projection. Near vectors often lie
near each other on at least one of the curves. Spark range-partitions every
curve into blocks; a query visits its own block and those around it, and the
vectors found there on all curves are merged and ranked by exact cosine.

The window around a query is a share of all vectors, because vectors without
low-dimensional structure need it: work then grows with queries times vectors.
Equal vectors are held once with their smallest ids, which is all a result can use.
Cosine compares vectors of one length only, so each length is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.files import write_table

BLOCK_ROWS = 2048
#: Queries that visit a block at a time; a block visited by more is held by several tasks.
BLOCK_QUERIES = 16_384
PROJECTED, KEY_BITS = 4, 12


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell coordinates (``bits`` bits each).

    From the coarsest bit down, the cube that a point lies in decides how the
    finer bits are mirrored and swapped; the Gray code of the cubes is undone last.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in x:
            mirrored = (axis >> level & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(mirrored, finer, swap)
            axis ^= swap
    code = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            code = code << 1 | (axis >> level & 1)
    shift = 1
    while shift < bits * len(x):
        code ^= code >> shift
        shift <<= 1
    return code


def _curves(dimensions: int, curves: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Projections (orthonormal within each set that fills the space) and shifts of all curves."""
    rng = np.random.default_rng(seed)
    wanted, bases = curves * PROJECTED, []
    while sum(b.shape[1] for b in bases) < wanted:
        bases.append(np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0])
    return np.hstack(bases)[:, :wanted], rng.uniform(-0.1, 0.1, wanted)


def _keys(vector: Column, dimensions: int, curves: int, seed: int) -> Column:
    axes, shifts = _curves(dimensions, curves, seed)

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        v = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        cells = (v @ axes * dimensions**0.5 / 8 + 0.5 + shifts) * (1 << KEY_BITS)
        cells = np.clip(cells, 0, (1 << KEY_BITS) - 1).reshape(len(v), curves, PROJECTED)
        found = np.stack([hilbert_keys(cells[:, c], KEY_BITS) for c in range(curves)], 1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(v) + 1) * curves, pa.int32()), pa.array(found.ravel()))

    return keys(vector)


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows whose vector can take part: finite and not zero."""
    good = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(F.col(vec_id).isNotNull())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return good.where(finite & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector",
    curves: int = 8, window: float = 0.1, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest other rows found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id. Vectors
    that are null, empty, zero or hold null or non-finite components take no part.
    """
    spark = vectors.sparkSession
    rows = write_table(spark, usable_vectors(vectors, vec_id, vector).distinct(), "vectors")
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for dimensions, in rows.select(F.size("vector")).distinct().collect():
        found = found.unionByName(_nearest_alike(rows.where(F.size("vector") == dimensions), dimensions, is_query, k, curves, window, seed))
    return found


def _nearest_alike(rows: DataFrame, dimensions: int, is_query: Column, k: int, curves: int, window: float, seed: int) -> DataFrame:
    """:func:`nearest` for vectors of one length."""
    spark = rows.sparkSession

    # Equal vectors become one row, named by its smallest id, with the k + 1 smallest ids.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = rows.withColumn("_place", place).where(F.col("_place") <= k + 1)
    distinct = copies.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = write_table(spark, distinct.withColumn("head", F.col("ids")[0]), "distinct-vectors")
    queries = rows.where(is_query).join(distinct.select("vector", "head"), "vector").select(F.col("vec_id").alias("query_id"), F.col("head").alias("query"))
    queries = write_table(spark, queries, "vector-queries")

    # Range partitions of all curves, in order of curve and key, are the blocks.
    blocks = curves * max(1, -(-distinct.count() // BLOCK_ROWS))
    keyed = distinct.select("head", "vector", F.posexplode(_keys(F.col("vector"), dimensions, curves, seed)).alias("curve", "key"))
    sorted_ = write_table(spark, keyed.repartitionByRange(blocks, "curve", "key", "head").withColumn("block", F.spark_partition_id()), "vector-curves")
    ends = sorted_.groupBy("curve").agg(F.min("block").alias("_first"), F.max("block").alias("_last"))
    asked = sorted_.join(queries.select(F.col("query").alias("head")).distinct(), "head", "left_semi").join(F.broadcast(ends), "curve")
    around = F.ceil((F.col("_last") - F.col("_first") + 1) * F.lit(window / 2)).cast("int")
    visits = F.sequence(F.greatest("_first", F.col("block") - around), F.least("_last", F.col("block") + around))
    asked = write_table(spark, asked.select("curve", F.explode(visits).alias("block"), "head", "vector"), "vector-visits")

    def rank_block(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            return pd.DataFrame({"query": [], "found": [], "score": []})
        held = held.sort_values("head")
        unit = np.stack(held["vector"]).astype(np.float64)
        length, heads, out = np.linalg.norm(unit, axis=1), held["head"].to_numpy(), []
        for i in range(0, len(asking), 256):
            q = np.stack(asking["vector"].iloc[i : i + 256]).astype(np.float64)
            score = q @ unit.T / np.linalg.norm(q, axis=1)[:, None] / length
            best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1]
            out.append(pd.DataFrame({
                "query": np.repeat(asking["head"].iloc[i : i + 256].to_numpy(), best.shape[1]),
                "found": heads[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}))
        return pd.concat(out)

    shares = max(1, -int(-queries.count() * window // BLOCK_QUERIES))
    held = sorted_.select("curve", "block", "head", "vector", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    asked = asked.withColumn("share", F.pmod(F.xxhash64("head"), F.lit(shares)).cast("int"))
    found = held.groupBy("curve", "block", "share").cogroup(asked.groupBy("curve", "block", "share"))
    found = found.applyInPandas(rank_block, "query long, found long, score double")
    found = found.groupBy("query", "found").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    found = found.withColumn("_best", best).where(F.col("_best") <= k + 1)
    ids = distinct.select(F.col("head").alias("found"), F.explode("ids").alias("vec_id"))
    named = queries.join(found, "query").join(ids, "found").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
