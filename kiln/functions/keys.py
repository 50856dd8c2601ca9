"""Composite keys, hour buckets and export ids, as native column expressions.

All time arithmetic works on epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_start(epoch: str | Column, step: int) -> Column:
    """Start of the ``step``-second slot holding ``epoch``: floor(epoch/step)*step."""
    e = _col(epoch)
    return e - F.pmod(e, F.lit(step))


def hour_start(epoch: str | Column) -> Column:
    """UTC hour of an epoch as a timestamp."""
    return F.timestamp_seconds(slot_start(epoch, 3600))


def epoch_date(epoch: str | Column) -> Column:
    """UTC calendar date of an epoch."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def hour_key(epoch: str | Column, house: str | Column, household: str | Column) -> Column:
    """``yyyy-MM-dd_HH_house_household`` in UTC, ids unpadded."""
    e = _col(epoch)
    hour = F.lpad((F.pmod(e, F.lit(SECONDS_PER_DAY)) / 3600).cast("int").cast("string"), 2, "0")
    return F.concat_ws("_", epoch_date(e).cast("string"), hour, _col(house).cast("string"), _col(household).cast("string"))


def join_key(*cols: str | Column, sep: str = "_") -> Column:
    """Joins parts with ``sep``; null if any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def split_key(key: str | Column, index: int, sep: str = "_") -> Column:
    """The ``index``-th (0-based) field of a composite key, or null."""
    return F.get(F.split(_col(key), sep), index)


def pad_id(c: str | Column, width: int = 2) -> Column:
    """Left-pads an id with zeros to ``width``; longer ids are kept whole."""
    s = _col(c).cast("string")
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def alert_id(house: str | Column, household: str | Column, usage_date: str | Column, usage_hour: str | Column) -> Column:
    """``house_household_dd-MM-yyyy_H``: ids and hour unpadded."""
    d = _col(usage_date)
    day = F.lpad(F.dayofmonth(d).cast("string"), 2, "0")
    month = F.lpad(F.month(d).cast("string"), 2, "0")
    year = F.lpad(F.year(d).cast("string"), 4, "0")
    return F.concat_ws(
        "_",
        _col(house).cast("string"),
        _col(household).cast("string"),
        F.concat_ws("-", day, month, year),
        _col(usage_hour).cast("string"),
    )


def hour_of(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC whatever the session zone."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def date_of(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return epoch_date(F.unix_seconds(_col(ts)))


def date_hour_start(usage_date: str | Column, usage_hour: str | Column) -> Column:
    """Timestamp of ``usage_hour`` on ``usage_date`` in UTC."""
    return F.timestamp_seconds(
        F.unix_date(_col(usage_date)).cast("long") * SECONDS_PER_DAY + _col(usage_hour).cast("long") * 3600
    )
