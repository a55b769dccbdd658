"""Login activity reports.

Login attempts arrive as epoch milliseconds; every report converts them to
zoneless timestamps.  Most reports first drop rows that are equal in every
column (exports repeat about one row in a hundred).

Customer 7 alone makes about a tenth of all attempts, so nothing here
windows over a whole customer: per-customer sequences run through the
day-bucketed operators of ``emporia.operators.sequences``, and the other
reports are aggregations that combine partial counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import epoch_millis_to_timestamp, weekday_number
from emporia.operators.sequences import latest_before, longest_runs, sessionize
from emporia.plans.base import order_facts
from emporia.tables import Tables

WINDOW_MS = 10 * 60 * 1000  # ten-minute burst windows, aligned to midnight
BURST_FAILURES = 5
SESSION_GAP_SECONDS = 30 * 60


def distinct_attempts(login_attempts: DataFrame) -> DataFrame:
    """Attempts with exact repeats removed and a zoneless time ``t``;
    attempts without a time are left out."""
    return (
        login_attempts.dropDuplicates()
        .withColumn("t", epoch_millis_to_timestamp("attempted_at"))
        .where(F.col("t").isNotNull())
    )


def dedupe_login_attempts(login_attempts: DataFrame) -> DataFrame:
    """One row per distinct (id, customer_id, login_successful, attempted_at),
    the shard ignored, with attempted_at as a zoneless timestamp."""
    cols = ["id", "customer_id", "login_successful", "attempted_at"]
    return login_attempts.select(*cols).dropDuplicates().select(
        "id", "customer_id", "login_successful", epoch_millis_to_timestamp("attempted_at").alias("attempted_at")
    )


def daily_login_success_rate(login_attempts: DataFrame) -> DataFrame:
    e = distinct_attempts(login_attempts)
    out = e.groupBy(F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("login_successful")).alias("successes"),
        F.count_if(~F.col("login_successful")).alias("failures"),
        F.count_distinct("customer_id").alias("customers"),
    )
    decided = F.col("successes") + F.col("failures")
    return out.withColumn(
        "success_rate", F.when(decided > 0, F.col("successes") / decided).cast("double")
    )


def customer_last_login(login_attempts: DataFrame) -> DataFrame:
    e = distinct_attempts(login_attempts).where(F.col("customer_id").isNotNull())
    return e.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("login_successful")).alias("failures"),
        F.max("t").alias("last_attempt_at"),
        F.max(F.when(F.col("login_successful"), F.col("t"))).alias("last_success_at"),
    )


def dormant_customers(
    shoppers: DataFrame, login_attempts: DataFrame, as_of: str = "2025-01-01", days: int = 90
) -> DataFrame:
    """Registered customers without a successful login in the ``days`` days
    before ``as_of``, with their last success before ``as_of``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-days), end)
    t = epoch_millis_to_timestamp("attempted_at")
    ok = login_attempts.where(F.col("login_successful") & F.col("customer_id").isNotNull()).select(
        "customer_id", t.alias("t")
    ).where(F.col("t") < end)
    summary = ok.groupBy("customer_id").agg(
        F.max("t").alias("last_success_at"),
        F.max(F.col("t") >= start).alias("recent"),
    )
    ids = shoppers.select("id").distinct()
    joined = ids.join(summary, ids.id == summary.customer_id, "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(False)) == F.lit(False)).select(
        "id", "last_success_at"
    )


def failed_login_bursts(login_attempts: DataFrame) -> DataFrame:
    """(customer, ten-minute window) pairs with at least five failures."""
    e = distinct_attempts(login_attempts).where(
        F.col("customer_id").isNotNull() & (F.col("login_successful") == F.lit(False))
    )
    start_ms = F.col("attempted_at") - F.pmod(F.col("attempted_at"), F.lit(WINDOW_MS))
    return (
        e.groupBy("customer_id", epoch_millis_to_timestamp(start_ms).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") >= BURST_FAILURES)
    )


def consecutive_failure_streaks(login_attempts: DataFrame) -> DataFrame:
    e = distinct_attempts(login_attempts).where(
        F.col("customer_id").isNotNull() & F.col("login_successful").isNotNull()
    ).withColumn("failed", ~F.col("login_successful"))
    return longest_runs(e, "customer_id", "t", "id", "failed")


def login_sessions(login_attempts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    e = distinct_attempts(login_attempts).where(F.col("customer_id").isNotNull())
    return sessionize(
        e, "customer_id", "t", gap_seconds, "id",
        [F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("login_successful")).alias("successes")],
    ).select("customer_id", "session_start", "session_end", "attempts", "successes")


def login_to_order_conversion(shop_orders: DataFrame, login_attempts: DataFrame) -> DataFrame:
    orders = order_facts(shop_orders).where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
    )
    logins = login_attempts.where(F.col("login_successful") & F.col("customer_id").isNotNull()).select(
        "customer_id", epoch_millis_to_timestamp("attempted_at").alias("t")
    ).where(F.col("t").isNotNull())
    found = latest_before(orders, logins, "id", "customer_id", "created_at", "t", "last_login_at")
    within = F.col("last_login_at") >= F.timestamp_add("HOUR", F.lit(-24), F.col("created_at"))
    return found.select(
        F.col("id").alias("order_id"), "customer_id", "created_at", "last_login_at",
        F.coalesce(within, F.lit(False)).alias("within_day"),
    )


def login_hour_heatmap(login_attempts: DataFrame) -> DataFrame:
    e = distinct_attempts(login_attempts)
    out = e.groupBy(weekday_number("t").alias("weekday"), F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("login_successful")).alias("failures"),
    )
    return out.withColumn("failure_share", (F.col("failures") / F.col("attempts")).cast("double"))


def approx_daily_distinct_customers(login_attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate within a few percent of the exact count.
    """
    e = login_attempts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", epoch_millis_to_timestamp("attempted_at").alias("t")
    ).where(F.col("t").isNotNull())
    return e.groupBy(F.to_date("t").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def heavy_hitter_customers(login_attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers making at least ``share`` of all attempts.

    Counts are exact: a per-customer count combines partial counts on the
    map side, and the total is a scalar subquery, not a join.
    """
    total = login_attempts.select(F.count(F.lit(1))).scalar()
    counts = login_attempts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attempts_estimate")
    )
    return counts.where(F.col("attempts_estimate") >= F.lit(share) * total)


def account_takeover_suspects(login_attempts: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Successful logins after BURST_FAILURES or more failures of the customer in
    the ten minutes before, with the orders of the following day.

    Failures are counted in windows of ten minutes: each failure joins its own
    window and the next one, so even the busiest customer is spread over many tasks.
    """
    attempts = login_attempts.select("id", "customer_id", "login_successful", "attempted_at").where(
        "customer_id is not null and attempted_at is not null and login_successful is not null"
    )
    slot = F.floor(F.col("attempted_at") / WINDOW_MS)
    slots = F.when(F.col("login_successful"), F.array(slot)).otherwise(F.array(slot, slot + 1))
    before = Window.partitionBy("customer_id", "slot").orderBy("attempted_at").rangeBetween(-WINDOW_MS, -1)
    suspects = (
        attempts.distinct()
        .withColumn("slot", F.explode(slots))
        .withColumn("failures", F.count_if(~F.col("login_successful")).over(before))
        .where(F.col("login_successful") & (F.col("failures") >= BURST_FAILURES))
        .select("customer_id", F.col("id").alias("login_id"), epoch_millis_to_timestamp("attempted_at").alias("login_at"), "failures")
    )
    day = F.to_date("login_at")
    orders = order_facts(shop_orders).select(
        F.col("customer_id").alias("buyer"), "created_at", F.to_date("created_at").alias("day")
    )
    days = suspects.withColumn("day", F.explode(F.array(day, F.date_add(day, 1))))
    followed = (
        (F.col("customer_id") == F.col("buyer"))
        & (days["day"] == orders["day"])
        & (F.col("created_at") >= F.col("login_at"))
        & (F.col("created_at") <= F.timestamp_add("HOUR", F.lit(24), F.col("login_at")))
    )
    return days.join(orders, followed, "left").groupBy("customer_id", "login_id", "login_at", "failures").agg(
        F.count("buyer").alias("orders_within_day")
    ).select("customer_id", "login_id", "login_at", "failures", "orders_within_day")


def _run(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder).login_attempts)

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read login_attempts from the folder and compute ``{fn.__name__}``."
    return run


run_dedupe_login_attempts = _run(dedupe_login_attempts)
run_daily_login_success_rate = _run(daily_login_success_rate)
run_customer_last_login = _run(customer_last_login)
run_failed_login_bursts = _run(failed_login_bursts)
run_consecutive_failure_streaks = _run(consecutive_failure_streaks)
run_login_sessions = _run(login_sessions)
run_login_hour_heatmap = _run(login_hour_heatmap)
run_approx_daily_distinct_customers = _run(approx_daily_distinct_customers)
run_heavy_hitter_customers = _run(heavy_hitter_customers)


def run_dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dormant_customers(t.shoppers, t.login_attempts)


def run_account_takeover_suspects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return account_takeover_suspects(t.login_attempts, t.shop_orders)


def run_login_to_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return login_to_order_conversion(t.shop_orders, t.login_attempts)


# SQL (DuckDB) stating what each report returns.
_DISTINCT = "(SELECT DISTINCT * FROM login_attempts) d"

DEDUPE_LOGIN_ATTEMPTS_SQL = """
SELECT id, customer_id, login_successful, epoch_ms(attempted_at) AS attempted_at
FROM (SELECT DISTINCT id, customer_id, login_successful, attempted_at FROM login_attempts)
"""

DAILY_LOGIN_SUCCESS_RATE_SQL = f"""
SELECT CAST(epoch_ms(attempted_at) AS DATE) AS day, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE login_successful) AS successes,
       COUNT(*) FILTER (WHERE NOT login_successful) AS failures,
       COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN COUNT(login_successful) > 0
            THEN (COUNT(*) FILTER (WHERE login_successful)) / COUNT(login_successful) END AS success_rate
FROM {_DISTINCT} WHERE attempted_at IS NOT NULL GROUP BY 1
"""

CUSTOMER_LAST_LOGIN_SQL = f"""
SELECT customer_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT login_successful) AS failures,
       max(epoch_ms(attempted_at)) AS last_attempt_at,
       max(epoch_ms(attempted_at)) FILTER (WHERE login_successful) AS last_success_at
FROM {_DISTINCT} WHERE attempted_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

DORMANT_CUSTOMERS_SQL = """
WITH s AS (SELECT customer_id, epoch_ms(attempted_at) AS t FROM login_attempts
           WHERE login_successful AND epoch_ms(attempted_at) < TIMESTAMP '2025-01-01')
SELECT DISTINCT sh.id, (SELECT max(t) FROM s WHERE s.customer_id = sh.id) AS last_success_at
FROM shoppers sh
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = sh.id AND s.t >= TIMESTAMP '2024-10-03')
"""

FAILED_LOGIN_BURSTS_SQL = f"""
SELECT customer_id, epoch_ms(attempted_at - attempted_at % 600000) AS window_start, COUNT(*) AS failures
FROM {_DISTINCT}
WHERE attempted_at IS NOT NULL AND customer_id IS NOT NULL AND login_successful = false
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

CONSECUTIVE_FAILURE_STREAKS_SQL = f"""
WITH e AS (SELECT customer_id, id, epoch_ms(attempted_at) AS t, login_successful AS ok
           FROM {_DISTINCT}
           WHERE attempted_at IS NOT NULL AND customer_id IS NOT NULL AND login_successful IS NOT NULL),
g AS (SELECT *, SUM(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY t, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM e),
r AS (SELECT customer_id, grp, COUNT(*) AS len, min(t) AS start FROM g WHERE NOT ok GROUP BY 1, 2)
SELECT customer_id, max(len) AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM r GROUP BY 1
"""

LOGIN_SESSIONS_SQL = f"""
WITH e AS (SELECT customer_id, id, login_successful, epoch_ms(attempted_at) AS t
           FROM {_DISTINCT} WHERE attempted_at IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY customer_id ORDER BY t, id) IS NULL
                       OR t - lag(t) OVER (PARTITION BY customer_id ORDER BY t, id) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM e),
g AS (SELECT *, SUM(s) OVER (PARTITION BY customer_id ORDER BY t, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE login_successful) AS successes
FROM g GROUP BY customer_id, sid
"""

LOGIN_TO_ORDER_CONVERSION_SQL = """
WITH o AS (SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at
           FROM shop_orders GROUP BY id),
o2 AS (SELECT * FROM o WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT customer_id, epoch_ms(attempted_at) AS t FROM login_attempts
      WHERE login_successful AND attempted_at IS NOT NULL AND customer_id IS NOT NULL),
j AS (SELECT o2.id, o2.customer_id, o2.created_at, max(l.t) AS last_login_at
      FROM o2 LEFT JOIN l ON l.customer_id = o2.customer_id AND l.t <= o2.created_at
      GROUP BY 1, 2, 3)
SELECT id AS order_id, customer_id, created_at, last_login_at,
       COALESCE(last_login_at >= created_at - INTERVAL 24 HOUR, false) AS within_day
FROM j
"""

LOGIN_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow(epoch_ms(attempted_at)) AS INTEGER) AS weekday,
       CAST(hour(epoch_ms(attempted_at)) AS INTEGER) AS hour,
       COUNT(*) AS attempts, COUNT(*) FILTER (WHERE NOT login_successful) AS failures,
       (COUNT(*) FILTER (WHERE NOT login_successful)) / COUNT(*) AS failure_share
FROM {_DISTINCT} WHERE attempted_at IS NOT NULL GROUP BY 1, 2
"""

HEAVY_HITTER_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS attempts_estimate FROM login_attempts
WHERE customer_id IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM login_attempts)
"""

ACCOUNT_TAKEOVER_SUSPECTS_SQL = """
WITH a AS (SELECT DISTINCT id, customer_id, login_successful AS ok, attempted_at AS ms FROM login_attempts
           WHERE customer_id IS NOT NULL AND attempted_at IS NOT NULL),
s AS (SELECT g.customer_id, g.id, g.ms, COUNT(*) AS failures FROM a g
      JOIN a f ON f.customer_id = g.customer_id AND f.ms >= g.ms - 600000 AND f.ms < g.ms
      WHERE g.ok AND NOT f.ok GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5),
o AS (SELECT id, MAX(customer_id) AS customer_id, MAX(created_at) AS created_at FROM shop_orders GROUP BY 1)
SELECT s.customer_id, s.id AS login_id, make_timestamp(s.ms * 1000) AS login_at, s.failures, COUNT(o.id) AS orders_within_day
FROM s LEFT JOIN o ON o.customer_id = s.customer_id AND o.created_at >= make_timestamp(s.ms * 1000)
 AND o.created_at <= make_timestamp(s.ms * 1000) + INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4
"""
