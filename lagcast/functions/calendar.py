"""Date and time expressions. All are computed in UTC, regardless of the session time zone."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagcast.config import Period, Periods

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
SUNDAY, SATURDAY = 1, 7

# Periods for the cyclical encodings; every month is treated as 31 days long.
DAYS_PER_MONTH = 31
MONTHS_PER_YEAR = 12


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def minute_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, 60))


def cyclic_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclical value as sine and cosine, so the end of the cycle is adjacent to its start.

    Integers in ``[0, period]`` use a lookup table, because JVM results can differ in the last bit, which is
    enough to affect random forest splits.
    """
    angle = value * math.tau / period
    lookup_angles = [index * math.tau / period for index in range(period + 1)]
    index = F.when(value.between(0, period) & (value % 1 == 0), value.cast("int"))
    sines = F.lit([*map(math.sin, lookup_angles)])
    cosines = F.lit([*map(math.cos, lookup_angles)])
    return F.coalesce(F.get(sines, index), F.sin(angle)), F.coalesce(
        F.get(cosines, index), F.cos(angle)
    )


def weekend_flag(date_col: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return F.dayofweek(date_col).isin(SATURDAY, SUNDAY).cast("int")


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Build a date's weekend flag and the cyclical encodings of its month and day of month."""
    month_sin, month_cos = cyclic_encode(F.month(date_col), MONTHS_PER_YEAR)
    day_sin, day_cos = cyclic_encode(F.dayofmonth(date_col), DAYS_PER_MONTH)
    return {
        "is_weekend": weekend_flag(date_col),
        "month_sin": month_sin,
        "month_cos": month_cos,
        "day_of_month_sin": day_sin,
        "day_of_month_cos": day_cos,
    }


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Derive calendar columns from a payment timestamp. Day of week starts at 1 for Sunday."""
    date_col = utc_date(timestamp)
    features = calendar_features(date_col)
    return {
        "transaction_date": date_col,
        "transaction_month": F.month(date_col),
        "hour_of_day": utc_hour(timestamp),
        "day_of_week": F.dayofweek(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "dom_sin": features["day_of_month_sin"],
        "dom_cos": features["day_of_month_cos"],
        "month_sin": features["month_sin"],
        "month_cos": features["month_cos"],
        "is_weekend": features["is_weekend"],
    }


def month_starts(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the first day of each month overlapping the inclusive date range. Requires ``start_date <= end_date``."""
    return F.sequence(
        F.trunc(start_date, "month"), end_date, F.expr("INTERVAL 1 MONTH")
    )


def in_period(date_col: str, period: Period) -> Column:
    """Check whether ``date_col`` falls within ``period``."""
    return F.col(date_col).between(period.first, period.last)


def data_split(date_col: str, periods: Periods) -> Column:
    """Assign ``'train'`` or ``'test'`` based only on the date. Returns null outside both periods."""
    return F.when(in_period(date_col, periods.train), "train").when(
        in_period(date_col, periods.test), "test"
    )


def label_delay(event_time: Column | str, label_time: Column | str) -> Column:
    """Return the delay from an event to its label in fractional days. Both timestamps are truncated to seconds."""
    return (F.unix_seconds(label_time) - F.unix_seconds(event_time)) / SECONDS_PER_DAY


def clipped_age(age: Column, cap: Column) -> Column:
    """Clip an age in days to at most ``cap``. A null cap is ignored, and a null age stays null."""
    return F.when(age > cap, cap).otherwise(age)


def first_known_offset(date_col: str, label_date_col: str) -> Column:
    """Return the days from ``date_col`` until a row is available to historical features; null without a label date.

    Historical features exclude the current day, so a row labelled on or before its event date gets an offset of 1.
    """
    delay_days = F.datediff(label_date_col, date_col)
    return F.when(delay_days < 1, 1).otherwise(delay_days)


def within_lookback(offset: Column, lookback_days: int) -> Column:
    """Check whether an offset in calendar days is within the lookback window, which excludes the current day."""
    return offset.between(1, lookback_days)
