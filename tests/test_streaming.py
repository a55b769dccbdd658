"""Streaming jobs on small built arrivals: late rows, repeats, a file
delivered twice, and a stop and restart from the checkpoint."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from emporia.plans.base import current_orders
from emporia.sinks.tables import run_database
from emporia.plans.history import current_orders_table
from emporia.streaming import jobs

DAY = 86_400_000
T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def login_rows():
    """Made-up attempts: customer 7 bursts, a row three days late, repeats
    and NULLs."""
    rows = []
    for i in range(12):
        rows.append((i, 7, i % 5 == 0, T0 + i * 30_000, 0))
    rows.append((100, 8, False, T0 + 3 * DAY, 1))
    rows += [(200 + i, 9, False, T0 + DAY + i * 1000, 1) for i in range(5)]
    rows.append((300, 9, False, T0 + DAY + 500, 1))   # arrives late in the second file
    rows.append((300, 9, False, T0 + DAY + 500, 1))   # exact repeat
    rows.append((400, None, False, T0, 1))
    rows.append((401, 5, None, None, 1))
    return rows


def deliver(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def run_twice(spark, source, first, second, schema, start):
    deliver(spark, source, "a", first, schema)
    q = start()
    q.processAllAvailable()
    q.stop()
    deliver(spark, source, "b", second, schema)
    q = start()
    q.processAllAvailable()
    q.stop()


LOGIN_SCHEMA = "id bigint, customer_id bigint, login_successful boolean, attempted_at bigint, shard int"


def test_failed_login_alerts_count_late_rows_once(spark, tmp_dir):
    rows = login_rows()
    table = f"{run_database(spark, scope=tmp_dir)}.alerts"
    source, ck = f"{tmp_dir}/src", f"{tmp_dir}/ck"
    schema = spark.createDataFrame([], LOGIN_SCHEMA).schema
    run_twice(spark, source, rows[:17], rows[17:], LOGIN_SCHEMA,
              lambda: jobs.failed_login_alerts_stream(spark, f"{source}/*/*.parquet", schema, table, ck))
    got = sorted(tuple(r) for r in jobs.alerts_table(spark, table).collect())
    counts = {}
    for _id, customer, ok, ms, _shard in set(rows):
        if customer is not None and ms is not None and ok is False:
            key = (customer, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms - ms % 600_000))
            counts[key] = counts.get(key, 0) + 1
    expected = sorted((c, w, n) for (c, w), n in counts.items() if n >= 5)
    assert got == expected and (9, dt.datetime(2024, 1, 2), 6) in got


def test_orders_upsert_stream_keeps_newest(spark, tmp_dir):
    schema = "id bigint, customer_id bigint, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
    t = dt.datetime(2024, 5, 1, 10)
    first = [(1, 5, "created", t, t + dt.timedelta(hours=2)), (2, 6, "created", t, t)]
    # An older snapshot of order 1 arrives after the newer one; order 2 gets a
    # newer one; two snapshots of order 3 tie on updated_at.
    second = [(1, 5, "approved", t, t + dt.timedelta(hours=1)), (2, 6, "shipped", t, t + dt.timedelta(days=1)),
              (3, 7, None, t, t), (3, 7, "invoiced", t, t)]
    table = f"{run_database(spark, scope=tmp_dir)}.orders_current"
    source, ck = f"{tmp_dir}/src", f"{tmp_dir}/ck"
    s = spark.createDataFrame([], schema).schema
    run_twice(spark, source, first, second, schema,
              lambda: jobs.orders_upsert_stream(spark, f"{source}/*/*.parquet", s, table, ck))
    got = sorted(tuple(r) for r in current_orders_table(spark, table).collect())
    expected = sorted(tuple(r) for r in current_orders(spark.createDataFrame(first + second, schema)).collect())
    assert got == expected and [r[2] for r in got] == ["created", "shipped", "invoiced"]
