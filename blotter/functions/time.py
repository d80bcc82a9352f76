"""Column functions for occurrence times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.config import SOURCE_TIME_FORMAT, SOURCE_TIME_REGEX


def parse_incident_time(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` text into a timestamp, null when invalid.

    The whole text must match the layout (two-digit fields, four-digit year,
    AM/PM in any case); unpadded, ISO, space-padded or trailing text, hour 00
    or 13 and impossible dates give null. The pattern guard keeps the result
    the same whatever parser policy the session uses.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(SOURCE_TIME_REGEX),
        F.try_to_timestamp(text, F.lit(SOURCE_TIME_FORMAT)),
    )


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour 0-23, day of week 1 (Sunday) to 7, month 1-12 and year of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def delay_days(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` (seconds / 86400); may be negative."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86400e6)
