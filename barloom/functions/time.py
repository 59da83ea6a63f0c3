"""Timestamp, duration and bar timeframe helpers. All time buckets are epoch-aligned in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.values import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to an aware UTC datetime, treating naive values as UTC."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime.

    Collecting timestamps directly would return them in the system time zone.
    """
    return None if micros is None else EPOCH + micros * MICROSECOND


def timestamp_literal(value: datetime | str | None) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return F.lit(None).cast("timestamp") if value is None else F.lit(utc(value))


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Add ``offset`` to ``time``."""
    return F.timestamp_micros(F.unix_micros(column(time)) + offset // MICROSECOND)


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``. Also handles pre-epoch timestamps."""
    micros = F.unix_micros(column(time))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step // MICROSECOND)))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of ``unit``."""
    return (F.unix_micros(column(end)) - F.unix_micros(column(start))) / (
        unit // MICROSECOND
    )


def elapsed_millis(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated toward zero."""
    return elapsed(start, end, timedelta(milliseconds=1)).cast("long")


class Timeframe(Enum):
    """The length of a bar. A bar covers ``[start, start + length)`` and is labelled by its start.

    ``Timeframe("5m")`` looks up a member by value and raises ``ValueError`` if it is unsupported.
    """

    M1 = "1m"
    M3 = "3m"
    M5 = "5m"
    M15 = "15m"
    M30 = "30m"
    H1 = "1h"
    H4 = "4h"
    D1 = "1d"

    @classmethod
    def _missing_(cls, value: object) -> Timeframe:
        supported = ", ".join(timeframe.value for timeframe in cls)
        raise ValueError(f"unsupported timeframe {value!r}; use one of {supported}")

    @property
    def length(self) -> timedelta:
        """The duration of one bar."""
        return int(self.value[:-1]) * {"m": MINUTE, "h": HOUR, "d": DAY}[self.value[-1]]

    def floor(self, dt: datetime) -> datetime:
        """Round ``dt`` down to the start of its bar."""
        return EPOCH + (utc(dt) - EPOCH) // self.length * self.length

    def start(self, time: ColumnOrName) -> Column:
        """Return the start of the bar that contains ``time``."""
        return floor_time(time, self.length)

    def end(self, start: ColumnOrName) -> Column:
        """Return the exclusive end of the bar."""
        return shift_time(start, self.length)

    def last_minute(self, start: ColumnOrName) -> Column:
        """Return the start of the bar's last minute."""
        return shift_time(start, self.length - MINUTE)

    def last_ended(self, time: ColumnOrName) -> Column:
        """Return the start of the latest completed bar as of ``time``."""
        return shift_time(self.start(time), -self.length)
