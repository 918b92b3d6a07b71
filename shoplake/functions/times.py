"""Time columns: parsing event text, calendar parts and processing stamps.

All parsing is strict and null-safe: text that is not exactly an ISO-8601
``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction (read as UTC)
becomes null instead of failing the job.  Everything stays a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted shapes of event time text: date, 'T', time, optional fraction.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_DATETIME_NO_FRACTION_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

_DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """ISO event time text to a UTC timestamp; anything else gives null.

    Impossible dates such as February 30 also give null.
    """
    text = _col(c)
    return F.when(
        text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text, F.lit(_DATETIME_FORMAT))
    ).cast("timestamp")


def parse_date_or_time(c: str | Column) -> Column:
    """A date (midnight) or a date-time without fraction, else null."""
    text = _col(c)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
        .when(text.rlike(ISO_DATETIME_NO_FRACTION_PATTERN),
              F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
        .cast("timestamp")
    )


def event_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))


def month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def calendar_parts(df: DataFrame, c: str) -> DataFrame:
    """Add year, month, day, day_of_week (Sunday = 1), ISO week and quarter."""
    d = F.col(c)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
        "week_of_year": F.weekofyear(d),
        "quarter": F.quarter(d),
    })


def calendar_names(df: DataFrame, c: str) -> DataFrame:
    """Add full English month and weekday names (January, Friday)."""
    d = F.col(c)
    return df.withColumns({
        "month_name": F.date_format(d, "MMMM"),
        "day_name": F.date_format(d, "EEEE"),
    })


def stamp_processed_time(df: DataFrame, name: str, now: datetime) -> DataFrame:
    """Stamp every row with one processing time for the whole run."""
    return df.withColumn(name, F.lit(now).cast("timestamp"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in whole seconds, truncated toward zero."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).cast("long")
