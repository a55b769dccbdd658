"""How long orders take: waits between statuses and time to delivery.

The order system logs one row per status change.  An order has about a dozen
changes at most, so a window per order is small; medians over all orders go
through ``emporia.operators.quantiles``, which ranks no group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.time import EPOCH_NTZ
from emporia.operators.quantiles import medians
from emporia.plans.base import normalised_status, order_facts, product_facts
from emporia.tables import Tables

MICROS_PER_HOUR = 3_600_000_000


def _hours(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_HOUR))


def _with_median(df: DataFrame, groups: list[str], *aggregates: Column) -> DataFrame:
    """``aggregates`` per group and ``median_hours`` of the column ``wait``."""
    middle = medians(df, groups, "wait", MICROS_PER_HOUR)
    middle = middle.select(*groups, _hours((F.col("lower") + F.col("upper")) / 2).alias("median_hours"))
    return df.groupBy(*groups).agg(*aggregates).join(middle, groups)


def order_stage_durations(status_changes: DataFrame) -> DataFrame:
    """Steps from one status of an order to its next, with mean and median hours."""
    changes = (
        status_changes.select("order_id", normalised_status(F.col("status")).alias("from_status"), "changed_at")
        .where("from_status is not null and changed_at is not null")
        .distinct()
    )
    order = Window.partitionBy("order_id").orderBy("changed_at", "from_status")
    steps = changes.select(
        "from_status",
        F.lead("from_status").over(order).alias("to_status"),
        F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.lead("changed_at").over(order)).alias("wait"),
    ).where("to_status is not null")
    out = _with_median(
        steps, ["from_status", "to_status"],
        F.count(F.lit(1)).alias("steps"), F.avg(_hours(F.col("wait"))).alias("mean_hours"),
    )
    return out.select("from_status", "to_status", "steps", "mean_hours", "median_hours")


def supplier_fulfilment_time(
    shop_orders: DataFrame, status_changes: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Hours from creation to first delivery of the orders of each supplier.

    An order counts once for every supplier on its lines.
    """
    delivered = (
        status_changes.where(normalised_status(F.col("status")) == "delivered")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("delivered_at"))
    )
    waits = order_facts(shop_orders).join(delivered, F.col("id") == F.col("order_id")).select(
        "order_id", F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("delivered_at")).alias("wait")
    ).where("wait is not null")
    supplied = product_facts(products).where("supplier_id is not null").select(F.col("id").alias("product_id"), "supplier_id")
    pairs = order_lines.select("order_id", "product_id").join(supplied, "product_id").select("order_id", "supplier_id")
    out = _with_median(
        pairs.distinct().join(waits, "order_id"), ["supplier_id"],
        F.count(F.lit(1)).alias("orders"),
        F.avg(_hours(F.col("wait"))).alias("mean_hours"),
        _hours(F.max("wait")).alias("max_hours"),
    )
    return out.select("supplier_id", "orders", "mean_hours", "median_hours", "max_hours")


def daily_order_backlog(status_changes: DataFrame) -> DataFrame:
    """Orders that stand in each status at the end of every day, and their mean
    hours since they entered it: day, status, orders, mean_hours.

    An order counts from the day of a change to the day before its next one.  Only
    these two days are summed per status; running totals over the days give the
    rest, so no order is repeated for the days that it waits.
    """
    last_of_day = (
        status_changes.select("order_id", "changed_at", normalised_status(F.col("status")).alias("status"))
        .where("status is not null and changed_at is not null")
        .groupBy("order_id", F.to_date("changed_at").alias("day"))
        .agg(F.max(F.struct("changed_at", "status")).alias("last"))
    )
    since = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("last.changed_at")).cast("decimal(28,0)")
    following = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    stays = last_of_day.select("day", F.col("last.status").alias("status"), since.alias("since"), following.alias("until"))
    moves = F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).alias("n"), F.col("since").alias("since")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("since")).alias("since")),
    ))
    changes = stays.select("status", moves).where("day is not null").groupBy("status", "day").agg(
        F.sum("n").alias("n"), F.sum("since").alias("since")
    )
    # From here on one row per status and day.
    days = Window.partitionBy("status").orderBy("day")
    totals = changes.select(
        "status", "day", F.lead("day").over(days).alias("next"), F.sum("n").over(days).alias("orders"), F.sum("since").over(days).alias("since")
    ).where("orders > 0")
    end = changes.agg(F.max("day").alias("end"))
    until = F.coalesce(F.date_sub("next", 1), F.col("end"))
    daily = totals.join(F.broadcast(end)).select("status", "orders", "since", F.explode(F.sequence("day", until)).alias("day"))
    midnight = F.datediff(F.date_add("day", 1), F.lit("1970-01-01").cast("date")).cast("decimal(10,0)") * (24 * MICROS_PER_HOUR)
    waited = (midnight * F.col("orders") - F.col("since")).cast("double")
    return daily.select("day", "status", "orders", _hours(waited / F.col("orders")).alias("mean_hours"))


def run_daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_backlog(Tables(spark, folder).status_changes)


def run_order_stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return order_stage_durations(Tables(spark, folder).status_changes)


def run_supplier_fulfilment_time(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return supplier_fulfilment_time(t.shop_orders, t.status_changes, t.order_lines, t.products)


ORDER_STAGE_DURATIONS_SQL = r"""
WITH c AS (SELECT DISTINCT order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at
           FROM status_changes WHERE status IS NOT NULL AND changed_at IS NOT NULL),
s AS (SELECT status AS from_status, lead(status) OVER w AS to_status,
             (epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) / 3600000000.0 AS h
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, status))
SELECT from_status, to_status, COUNT(*) AS steps, AVG(h) AS mean_hours, MEDIAN(h) AS median_hours
FROM s WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

SUPPLIER_FULFILMENT_TIME_SQL = r"""
WITH o AS (SELECT id, MAX(created_at) AS created_at FROM shop_orders GROUP BY 1),
d AS (SELECT order_id, MIN(changed_at) AS delivered_at FROM status_changes
      WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'delivered' GROUP BY 1),
p AS (SELECT id, MAX(supplier_id) AS supplier_id FROM products GROUP BY 1),
s AS (SELECT DISTINCT l.order_id, p.supplier_id FROM order_lines l JOIN p ON p.id = l.product_id
      WHERE p.supplier_id IS NOT NULL),
h AS (SELECT s.supplier_id, (epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0 AS h
      FROM s JOIN o ON o.id = s.order_id JOIN d ON d.order_id = s.order_id)
SELECT supplier_id, COUNT(*) AS orders, AVG(h) AS mean_hours, MEDIAN(h) AS median_hours, MAX(h) AS max_hours
FROM h WHERE h IS NOT NULL GROUP BY 1
"""

DAILY_ORDER_BACKLOG_SQL = r"""
WITH c AS (SELECT order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, changed_at
           FROM status_changes WHERE status IS NOT NULL AND changed_at IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(date_trunc('day', MIN(changed_at)), date_trunc('day', MAX(changed_at)), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
s AS (SELECT d.day, c.order_id, arg_max(c.status, (c.changed_at, c.status)) AS status, MAX(c.changed_at) AS since
      FROM d JOIN c ON c.changed_at < d.day + INTERVAL 1 DAY GROUP BY 1, 2)
SELECT day, status, COUNT(*) AS orders, AVG((epoch_us(day + INTERVAL 1 DAY) - epoch_us(since)) / 3600000000.0) AS mean_hours
FROM s GROUP BY 1, 2
"""
