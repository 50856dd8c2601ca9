"""Per-key stateful stream operators.

Every handler sorts a key's rows of one micro-batch into arrival order
before it touches state, so results do not depend on how rows were split
into Arrow chunks. State is small and fixed per key (counts, sums, the last
slot or id), except the members already scored, which a group needs to skip
re-delivered copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kiln.session import ROCKSDB, STATE_STORE_KEY

#: Memory for all state stores of an executor.
STATE_MB = 1000

FILL_STATE = T.StructType([T.StructField("last_slot", T.LongType())])

FILLED = T.StructType([
    T.StructField("house_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("filled", T.BooleanType()),
])

SCORED = "n long, total decimal(38,0), squares decimal(38,0), members array<long>"


def _concat(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [c for c in chunks if len(c)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Sets the session's state store to RocksDB, whose memory is bounded however many keys are held.

    Each micro-batch saves what it changed rather than all that is held. The
    stores of an executor share ``STATE_MB``: with much less, a micro-batch of
    millions of new keys mostly waits for small buffers to be written out.
    """
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    for option, value in {"changelogCheckpointing.enabled": True, "boundedMemoryUsage": True, "maxMemoryUsageMB": STATE_MB,
                          "trackTotalNumberOfRows": False}.items():
        spark.conf.set(f"spark.sql.streaming.stateStore.rocksdb.{option}", value)


def drop_replays(readings: DataFrame) -> DataFrame:
    """Streaming readings without replays, also across micro-batches.

    Every reading id seen is remembered, on disk, so readings may arrive in any order.
    """
    keep_state_on_disk(readings.sparkSession)
    return readings.select("reading_id", "house_id", "household_id", "epoch", "value").dropDuplicates(["reading_id"])


def fill_stream(readings: DataFrame, step: int = 60, fill: float = 0.0) -> DataFrame:
    """Zero-fills a live reading stream per household.

    Replays are dropped first. In reading id order within a micro-batch, a
    reading whose slot lies more than one step past the latest slot seen first
    emits ``fill`` rows for the slots in between; late readings (slot not
    after the latest) pass through and add nothing.
    """
    def handler(key, chunks, state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _concat(chunks)
        if pdf.empty:
            return
        last = state.get[0] if state.exists else None
        pdf = pdf.sort_values("reading_id", kind="stable")
        epoch = pdf["epoch"].to_numpy(dtype=np.int64)
        value = pdf["value"].fillna(fill).to_numpy(dtype=float)
        slot = epoch - epoch % step
        seed = np.int64(slot[0] if last is None else last)
        running = np.maximum.accumulate(np.concatenate([[seed], slot]))
        before = running[:-1]
        if last is None:
            before = before.copy()
            before[0] = slot[0]
        gap = np.where(slot > before + step, (slot - before) // step - 1, 0)
        starts = np.repeat(before + step, gap) + step * (np.arange(int(gap.sum())) - np.repeat(np.cumsum(gap) - gap, gap))
        # Each reading comes after the zeros that precede it.
        order_key = np.concatenate([np.repeat(np.arange(len(slot)), gap) * 2, np.arange(len(slot)) * 2 + 1])
        e = np.concatenate([starts, epoch])[np.argsort(order_key, kind="stable")]
        v = np.concatenate([np.full(len(starts), fill), value])[np.argsort(order_key, kind="stable")]
        f = np.concatenate([np.ones(len(starts), dtype=bool), np.zeros(len(slot), dtype=bool)])[np.argsort(order_key, kind="stable")]
        state.update((int(running[-1]),))
        house, household = key
        yield pd.DataFrame({
            "house_id": np.full(len(e), house, dtype=np.int64),
            "household_id": np.full(len(e), household, dtype=np.int64),
            "epoch": e, "value": v, "filled": f,
        })

    return drop_replays(readings).groupBy("house_id", "household_id").applyInPandasWithState(handler, FILLED, FILL_STATE, "append", GroupStateTimeout.NoTimeout)


class RunningScores(StatefulProcessor):
    """Scores a key's values one by one; a map holds the running totals and the scored members of each of its groups.

    A value reads and writes only the entry of its own group.
    """

    def __init__(self, rows: T.StructType, arrival: Sequence[str], within: Sequence[str], member: str, value: str, output: T.StructType, scale: int):
        self.entry = T.StructType([rows[c] for c in within])
        self.arrival, self.member, self.value, self.scale = list(arrival), member, value, scale
        self.columns = [f.name for f in output.fields if f.name != "alert"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.groups = handle.getMapState("groups", self.entry, SCORED)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        given = sorted((r for r in rows if r[self.value] is not None), key=lambda r: [r[c] for c in self.arrival])
        groups = {}
        for r in given:
            entry = tuple(r[c] for c in self.entry.names)
            if entry not in groups:
                n, total, squares, members = self.groups.getValue(entry) or (0, 0, 0, [])
                groups[entry] = n, int(total), int(squares), set(members)
            n, total, squares, members = groups[entry]
            if r[self.member] in members:
                continue
            members.add(r[self.member])
            x = int(round(r[self.value] * self.scale))
            n, total, squares = n + 1, total + x, squares + x * x
            groups[entry] = n, total, squares, members
            yield Row(**{c: r[c] for c in self.columns}, alert=int((n * x - total) ** 2 > n * squares - total * total))
        for entry, (n, total, squares, members) in groups.items():
            self.groups.updateValue(entry, (n, Decimal(total), Decimal(squares), sorted(members)))


def score_stream(
    rows: DataFrame,
    group: Sequence[str],
    arrival: Sequence[str],
    within: Sequence[str],
    member: str,
    value: str,
    output: T.StructType,
    scale: int = 1000,
) -> DataFrame:
    """Scores each arriving value against its group's earlier arrivals plus itself.

    ``alert`` is 1 when ``|x - m| > s`` over those values, decided in exact
    integers (values scaled by ``scale``); the ``member`` number identifies a
    row within its group, and a member already scored is skipped. Rows are
    taken in ``arrival`` order within each micro-batch; later alerts never
    change earlier ones. Output columns are those of ``output``, whose last
    column is ``alert``.

    A group of the test is ``group + within``. State is keyed by ``group``, with
    an entry per value of the ``within`` columns: a coarser key means fewer
    handler calls per micro-batch. A key must stay small, like one household:
    its rows are handled together.

    Keeping state in maps needs the RocksDB state store, which is set for the session.
    """
    keep_state_on_disk(rows.sparkSession)
    scores = RunningScores(rows.schema, arrival, within, member, value, output, scale)
    return rows.groupBy(*group).transformWithState(scores, output, "append", "none")
