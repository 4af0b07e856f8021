"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp(text: Column) -> Column:
    """Parse an ISO time written in UTC without a zone (``yyyy-MM-ddTHH:mm:ss[.SSS]``).

    Malformed text gives null instead of failing the job.
    """
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
                  F.try_to_timestamp(F.concat(text, F.lit("Z"))))


def iso_day(text: Column) -> Column:
    """The date written in the first ten characters (``yyyy-MM-dd``) of an ISO time, no shift."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(day, "yyyy-MM-dd"))
