"""Zoneless time expressions.

Shop times are UTC wall-clock values without a zone.  They are kept as
``TIMESTAMP_NTZ`` throughout, and every expression here is independent of
the session time zone: ``timestamp_millis`` and ``date_format`` would go
through a zoned timestamp and are avoided.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unix epoch as a zoneless timestamp literal.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a zoneless timestamp; NULL stays NULL."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))


def day_of_month_label(ts: Column | str) -> Column:
    """Day of month as two-digit text, '01' to '31'; NULL for a NULL time.

    This is day of month, not day of year (Spark's 'DD' pattern).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.lpad(F.dayofmonth(ts).cast("string"), 2, "0")


# Parts of the day by hour: 0-5, 6-11, 12-17 and 18-23, with the label used
# for a missing time.
DAYPARTS = (
    (0, 6, "Dini Hari"),
    (6, 12, "Pagi"),
    (12, 18, "Siang-Sore"),
    (18, 24, "Malam"),
)
UNKNOWN_DAYPART = "Unknown"


def daypart(ts: Column | str) -> Column:
    """Part of the day of a time; 'Unknown' when the time is NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(ts)
    expr = None
    for low, high, label in DAYPARTS:
        cond = (hour >= low) & (hour < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_DAYPART)


def month_label(ts: Column | str) -> Column:
    """Calendar month as 'YYYY-MM'; NULL for a NULL time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def weekday_number(ts: Column | str) -> Column:
    """ISO weekday: 1 = Monday to 7 = Sunday."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(ts) + 1
