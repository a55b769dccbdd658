"""Ordered per-key sequence operators that survive a hot key.

A window partitioned by customer alone would put every attempt of the
busiest customer into one task.  These operators split each key's sequence
into calendar-day buckets: the row-level windows run per (key, day), and a
per-key summary of one row per day carries state (last time, last session
start, last success) across bucket boundaries.  The summary has at most one
row per key and day, so even the hottest key stays small there.

Operators
---------
sessionize        gap-based sessions: one row per session.
longest_runs      longest run of consecutive failures per key.
latest_before     as-of lookup: latest event of a key at or before a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, key: str, time: str) -> DataFrame:
    return df.withColumn("_bucket", F.to_date(F.col(time)))


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    gap_seconds: int,
    order_tiebreak: str,
    aggregations: list,
) -> DataFrame:
    """Group each key's events into sessions separated by more than
    ``gap_seconds`` of inactivity (a gap of exactly ``gap_seconds``
    continues the session).

    Returns one row per session: ``key``, ``session_start``, ``session_end``
    and the given aggregate columns computed over the session's events.
    """
    e = _bucketed(events, key, time)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, order_tiebreak)
    e = e.withColumn("_prev", F.lag(time).over(in_bucket))

    # Last time of the nearest earlier bucket of the same key.
    days = e.groupBy(key, "_bucket").agg(F.max(time).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    days = days.withColumn("_prev_last", F.lag("_last").over(per_key)).drop("_last")
    e = e.join(days, [key, "_bucket"])

    previous = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    gap_us = F.timestamp_diff("MICROSECOND", previous, F.col(time))
    starts = previous.isNull() | (gap_us > F.lit(gap_seconds * 1_000_000))
    e = e.withColumn("_start", F.when(starts, F.col(time)))

    # Latest session start inside the bucket, up to the row and its peers:
    # rows tied on the ordering belong to one session (their gap is 0), and
    # a RANGE frame sees the start among them whatever order ties take.
    upto_row = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_start_in_bucket", F.max("_start").over(upto_row))

    # Latest session start of earlier buckets, for rows that continue a
    # session begun on an earlier day.
    starts_per_day = e.groupBy(key, "_bucket").agg(F.max("_start").alias("_day_start"))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    starts_per_day = starts_per_day.withColumn("_carried", F.max("_day_start").over(before)).drop("_day_start")
    e = e.join(starts_per_day, [key, "_bucket"])
    e = e.withColumn("session_start", F.coalesce("_start_in_bucket", "_carried"))

    return e.groupBy(key, "session_start").agg(F.max(time).alias("session_end"), *aggregations)


def longest_runs(
    events: DataFrame, key: str, time: str, order_tiebreak: str, flag: str
) -> DataFrame:
    """Longest run of consecutive events with ``flag`` true, per key.

    Events of a key are ordered by (time, tiebreak).  Returns one row per key
    with at least one flagged event: ``key``, ``longest_streak`` and
    ``streak_start`` = time of the first event of the earliest longest run.
    """
    e = _bucketed(events, key, time)
    order_key = F.struct(F.col(time).alias("t"), F.col(order_tiebreak).alias("k"))
    e = e.withColumn("_pos", order_key)
    # A run is identified by the position of the last unflagged event before
    # it (NULL when the run starts the key's sequence).
    e = e.withColumn("_breaker", F.when(~F.col(flag), F.col("_pos")))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, order_tiebreak)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_breaker_in_bucket", F.max("_breaker").over(upto_row))

    per_key = Window.partitionBy(key).orderBy("_bucket")
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    days = e.groupBy(key, "_bucket").agg(F.max("_breaker").alias("_day_breaker"))
    days = days.withColumn("_carried", F.max("_day_breaker").over(before)).drop("_day_breaker")
    e = e.join(days, [key, "_bucket"])
    e = e.withColumn("_run", F.coalesce("_breaker_in_bucket", "_carried"))

    runs = (
        e.where(F.col(flag))
        .groupBy(key, F.col("_run").alias("run"))
        .agg(F.count(F.lit(1)).alias("length"), F.min(time).alias("start"))
    )
    # Greatest length first, then earliest start.
    best = F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("start").alias("start")))
    return runs.groupBy(key).agg(best.alias("_best")).select(
        key,
        (-F.col("_best.neg_length")).alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
    )


def latest_before(
    probes: DataFrame,
    events: DataFrame,
    probe_id: str,
    key: str,
    probe_time: str,
    event_time: str,
    out: str,
) -> DataFrame:
    """For each probe row, the greatest ``event_time`` of the same key that is
    at or before ``probe_time`` (NULL if none), added as column ``out``.

    ``probe_id`` must be unique among probes.  Probes and events are merged
    per (key, day); events sort before probes at equal times.  Earlier days
    contribute through a per-key daily maximum.
    """
    p = probes
    p_rows = p.select(
        F.col(key).alias("_key"), F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
        F.col(probe_id).alias("_pid"),
    )
    e_rows = events.select(
        F.col(key).alias("_key"), F.col(event_time).alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast(p.schema[probe_id].dataType).alias("_pid"),
    )
    merged = p_rows.unionByName(e_rows).withColumn("_bucket", F.to_date("_t"))
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = merged.withColumn("_event_t", F.when(F.col("_kind") == 0, F.col("_t")))
    merged = merged.withColumn("_same_day", F.max("_event_t").over(in_bucket))

    days = merged.groupBy("_key", "_bucket").agg(F.max("_event_t").alias("_day_max"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_earlier", F.max("_day_max").over(before)).drop("_day_max")

    found = (
        merged.where(F.col("_kind") == 1)
        .join(days, ["_key", "_bucket"])
        .select(F.col("_pid").alias(probe_id), F.greatest("_same_day", "_earlier").alias(out))
    )
    return p.join(found, probe_id, "left")
