"""Ordered-series building blocks that never put a whole series in one task.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so one busy key can stall a job. The helpers here split each key's rows
into contiguous buckets along the order, work inside the buckets, then stitch
the buckets together from small per-bucket summaries:

* :func:`with_previous` gives each row the values of the row just before it.
* :func:`with_running_sums` gives each row running totals up to itself.
* :func:`numbered` numbers the rows of a whole table.
* :func:`explode_range` expands a gap into one row per step in bounded arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import shared_root
from kiln.sources.files import write_table


#: Rows of one group that a single window sorts; they may spill to disk but stay in one task.
WINDOW_ROWS = 1_000_000


def _materialise(summary: DataFrame) -> DataFrame:
    """Checkpoints a small per-bucket summary to the shared checkpoint folder.

    The summary feeds several joins; without this each of them would read
    and shuffle the full input again.
    """
    shared_root(summary.sparkSession)
    return summary.checkpoint(eager=True)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the smallest row among those sharing it.

    For tables whose rows sharing a key are copies this is deduplication; it
    is deterministic (unlike ``dropDuplicates``), so Spark can reuse the
    shuffle when the result feeds several branches of a plan.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    unique: Sequence[str] = (),
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within ``keys``; the order should be unique,
    or the carried values equal among tied rows. ``bucket`` must not decrease
    along that order (for example a day number of an epoch column). Each
    bucket is windowed on its own; the first row of a bucket takes the last
    row of the key's previous non-empty bucket, found from one summary row
    per bucket. The first row of a key gets nulls.

    Rows alike in the ``unique`` columns are copies of one row and count once.
    They are dropped where their bucket is sorted, so one shuffle serves both.
    """
    b = "_bucket"
    part = [*keys, b]
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    rows = one_per_key(staged.repartition(*part), [*part, *unique]) if unique else staged
    inner = rows.withColumns(
        {"_first": F.lag(F.lit(1)).over(w).isNull()} | {f"_lag_{c}": F.lag(c).over(w) for c in carry}
    )
    last = staged.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    edges = _materialise(last).select(*part, F.lag("_last").over(wb).alias("_edge"))
    joined = inner.join(edges, on=part, how="left")
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_edge.{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in carry
        }
    )
    return out.drop(b, "_first", "_edge", *[f"_lag_{c}" for c in carry])


def with_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    levels: Sequence[Column] = (),
    sized: DataFrame | None = None,
) -> DataFrame:
    """Adds, per name in ``sums``, the sum of its expression over the group's
    rows up to and including the current one in ``order``.

    Groups of up to ``WINDOW_ROWS`` rows are summed in one plain window. If the
    largest group is bigger and ``levels`` are given, groups are cut into
    buckets. Sizes are counted first, in ``sized`` if given: a table that is cheaper to read
    and has at least as many rows in every group.

    ``levels`` are bucket expressions from coarse to fine; each must be
    non-decreasing along ``order`` within the one before it. Rows are summed
    inside the finest buckets, and each bucket adds the totals of the buckets
    that precede it at every level. Every window then holds at most one
    bucket's rows, and the join back to the rows is on the same keys the
    rows are already partitioned by.
    """
    if levels and (sized or df).groupBy(*group).count().where(F.col("count") > WINDOW_ROWS).isEmpty():
        levels = ()
    names = [f"_lvl{i}" for i in range(len(levels))]
    vals = {f"_v_{n}": e for n, e in sums.items()}
    staged = df.withColumns(dict(zip(names, levels)) | vals)
    part = [*group, *names]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumns({n: F.sum(f"_v_{n}").over(w) for n in sums})
    if not levels:
        return local.drop(*vals)
    totals = _materialise(staged.groupBy(*part).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]))
    offsets = totals.select(*part)
    for i, name in enumerate(names):
        parent = [*group, *names[:i]]
        level_totals = totals.groupBy(*parent, name).agg(*[F.sum(f"_t_{n}").alias(f"_t_{n}") for n in sums])
        wl = Window.partitionBy(*parent).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        level_offsets = level_totals.select(
            *parent, name, *[F.sum(f"_t_{n}").over(wl).alias(f"_o{i}_{n}") for n in sums]
        )
        offsets = offsets.join(level_offsets, on=[*parent, name], how="left")
    offsets = offsets.select(
        *part,
        *[
            sum((F.coalesce(F.col(f"_o{i}_{n}"), F.lit(0)) for i in range(len(names))), F.lit(0)).alias(f"_off_{n}")
            for n in sums
        ],
    )
    out = local.join(offsets, on=part, how="left").withColumns({n: F.col(n) + F.col(f"_off_{n}") for n in sums})
    return out.drop(*names, *vals, *[f"_off_{n}" for n in sums])


def numbered(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """``df`` with its rows numbered 1, 2, 3... along ``order`` as ``out``; the order should be unique.

    Ranges of rows are sorted and written in parallel, then each adds the
    number of rows in the ranges before it: one small row per range.
    """
    placed = write_table(df.sparkSession, df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", 33))  # the id holds the range's number above 33 bits of row number
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), on="_range").withColumn(out, F.col("_before") + row + 1).drop("_at", "_range", "_before")


def explode_range(start: Column, stop: Column, step: int, chunk: int = 1024) -> tuple[Column, Column]:
    """Column pair that expands ``[start, stop]`` (inclusive) by ``step``.

    Select the first as ``_chunk`` with ``explode`` and then the second with
    ``explode``; no array holds more than ``chunk`` elements, however long the
    range. An empty range (``stop < start``) yields no rows.
    """
    span = step * chunk
    outer = F.when(stop >= start, F.sequence(start, stop, F.lit(span))).otherwise(F.array().cast("array<long>"))
    c = F.col("_chunk")
    inner = F.sequence(c, F.least(c + F.lit(span - step), stop), F.lit(step))
    return outer, inner


def expand_range(df: DataFrame, start: Column, stop: Column, step: int, out: str, chunk: int = 1024) -> DataFrame:
    """One row per value ``start, start+step, ... <= stop`` for each input row, as column ``out``."""
    outer, inner = explode_range(start, stop, step, chunk)
    return df.withColumn("_chunk", F.explode(outer)).withColumn(out, F.explode(inner)).drop("_chunk")
