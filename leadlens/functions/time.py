"""Time helpers: UTC to business-zone wall time, date keys and literal bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.constants import ZONE


def ts_ntz(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal (compares with timestamp_ntz columns and pushes down)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def local_time(utc: Column | str, zone: str = ZONE) -> Column:
    """Wall time in ``zone`` of a zone-less UTC timestamp, daylight saving applied."""
    col = F.col(utc) if isinstance(utc, str) else utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def date_key(ts: Column | str) -> Column:
    """yyyymmdd integer key of a timestamp or date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyyMMdd").cast("int")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds elapsed between two zone-less timestamps (not boundary counts)."""
    return F.unix_timestamp(end.cast("timestamp")) - F.unix_timestamp(start.cast("timestamp"))


def trailing_cutoff(now: str | dt.datetime, days: int) -> dt.datetime:
    """The instant ``days`` x 24 hours before ``now``."""
    return as_datetime(now) - dt.timedelta(days=days)
