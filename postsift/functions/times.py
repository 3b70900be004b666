"""UTC date and hour helpers. Values are computed from epoch time, so the session time zone has no effect."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SCHEDULED_HOUR = 6


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))


def utc_timestamp(day: Column, hour: int = 0) -> Column:
    return F.timestamp_micros(
        F.unix_date(day).cast("bigint") * MICROS_PER_DAY + hour * MICROS_PER_HOUR
    )


def scheduled_time(day: Column) -> Column:
    """Return the day's scheduled run time. Messages use it instead of wall-clock time so reruns are deterministic."""
    return utc_timestamp(day, SCHEDULED_HOUR)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates."""

    first: date
    last: date

    @classmethod
    def of(cls, days: date | DateRange) -> DateRange:
        return days if isinstance(days, DateRange) else cls(days, days)

    def without_last(self) -> DateRange:
        return DateRange(self.first, self.last - timedelta(1))

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def hold_date(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def hold_instant(self, timestamp: Column) -> Column:
        """True if the timestamp is in range. Compares the column directly to allow predicate pushdown."""
        return (timestamp >= utc_timestamp(F.lit(self.first))) & (
            timestamp < utc_timestamp(F.lit(self.last), 24)
        )
