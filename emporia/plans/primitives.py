"""Small queries, one per building block the marts are made of.

Each shows one projection, predicate, join, aggregate, sort, union or
scalar function on the raw tables, with the warehouse semantics the marts
rely on: NULL tests after NaN clean-up, booleans where NULL satisfies
neither test, single-column equi-joins, NULL as a group, ascending text
sorts with NULL last, unions aligned by column name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import (
    day_of_month_label,
    daypart,
    epoch_millis_to_timestamp,
    line_revenue,
    percent_of,
)
from emporia.plans.base import login_history, order_items
from emporia.tables import Tables


def project_rename(t: Tables) -> DataFrame:
    """Orders projected and renamed as the order dimension names them."""
    return t.shop_orders.select(F.col("id").alias("order_id"), "customer_id", "status", "created_at")


def project_case_when(t: Tables) -> DataFrame:
    """Part of the day of every login attempt (first matching branch wins,
    a NULL time falls to 'Unknown')."""
    h = login_history(t.login_attempts)
    return h.select("id", daypart("attempted_at").alias("waktu"))


def predicate_not_null(t: Tables) -> DataFrame:
    """Order lines that carry a coupon (NaN counts as no coupon)."""
    return order_items(t.order_lines).where(F.col("coupon_id").isNotNull())


def predicate_range(t: Tables) -> DataFrame:
    """Login attempts made in the morning: hour >= 6 and hour < 12."""
    h = login_history(t.login_attempts)
    hour = F.hour("attempted_at")
    return h.where((hour >= 6) & (hour < 12)).select("id", "customer_id", "attempted_at")


def predicate_boolean(t: Tables) -> DataFrame:
    """Attempts passing login_successful and NOT login_successful; NULL
    outcomes pass neither."""
    a = t.login_attempts
    ok = a.where(F.col("login_successful")).select(F.lit("successful").alias("test"), "id")
    failed = a.where(~F.col("login_successful")).select(F.lit("failed").alias("test"), "id")
    return ok.unionByName(failed).groupBy("test").agg(F.count(F.lit(1)).alias("rows"))


def join_inner(t: Tables) -> DataFrame:
    """Every (order row, line) pair with equal order id."""
    o = t.shop_orders.select(F.col("id").alias("order_id"), "status")
    lines = t.order_lines.select(F.col("id").alias("line_id"), F.col("order_id").alias("l_order"), "product_id")
    return o.join(lines, o.order_id == lines.l_order).drop("l_order")


def join_left(t: Tables) -> DataFrame:
    """Every order line with its coupon's percent; lines without a known
    coupon keep NULL."""
    lines = order_items(t.order_lines)
    c = t.coupons.select(F.col("id").alias("c_id"), "discount_percent")
    return lines.join(c, lines.coupon_id == c.c_id, "left").select("id", "order_id", "coupon_id", "discount_percent")


def join_snowflake(t: Tables) -> DataFrame:
    """Line -> product -> category name, and line -> product -> supplier name."""
    p = t.products.select(F.col("id").alias("product_id"), "category_id", "supplier_id")
    c = t.product_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    s = t.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier"))
    dims = p.join(c, "category_id").join(s, "supplier_id")
    lines = t.order_lines.select(F.col("id").alias("line_id"), "product_id", "amount")
    return lines.join(dims, "product_id").select("line_id", "product_id", "category", "supplier", "amount")


def join_existence(t: Tables) -> DataFrame:
    """Lines whose order exists; the join adds no column, and an order with
    several rows repeats its lines."""
    o = t.shop_orders.select(F.col("id").alias("o_id"))
    lines = t.order_lines.select("id", "order_id", "product_id")
    return lines.join(o, lines.order_id == o.o_id).drop("o_id")


def agg_group_by(t: Tables) -> DataFrame:
    """Products per (supplier id, name); NULL is a group."""
    p = t.products.select("id", "supplier_id")
    s = t.suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return p.join(s, "supplier_id", "left").groupBy("supplier_id", "supplier_name").agg(F.count(F.lit(1)).alias("products"))


def agg_sum(t: Tables) -> DataFrame:
    """Units and revenue per product, NULLs skipped."""
    p = t.products.select(F.col("id").alias("product_id"), "price")
    j = t.order_lines.join(p, "product_id")
    return j.groupBy("product_id").agg(
        F.sum("amount").alias("units"),
        F.sum(line_revenue(F.col("amount"), F.col("price"))).cast("decimal(38,2)").alias("revenue"),
    )


def _coupon_lines(t: Tables) -> DataFrame:
    lines = order_items(t.order_lines)
    c = t.coupons.select(F.col("id").alias("c_id"), "discount_percent")
    return lines.join(c, lines.coupon_id == c.c_id, "left")


def _line_discount() -> F.Column:
    return F.when(F.col("coupon_id").isNotNull(), percent_of(F.col("amount"), F.col("discount_percent"))).otherwise(
        F.lit(0).cast("bigint")
    )


def agg_conditional_sum(t: Tables) -> DataFrame:
    """Coupon discount per product: 0 without coupon, NULL for an unknown one."""
    return _coupon_lines(t).groupBy("product_id").agg(F.sum(_line_discount()).alias("discount"))


def agg_combine(t: Tables) -> DataFrame:
    """Units plus coupon discount per product, as the summary mart adds them."""
    return _coupon_lines(t).groupBy("product_id").agg(
        (F.sum("amount") + F.sum(_line_discount())).alias("total_amount")
    )


def agg_count(t: Tables) -> DataFrame:
    """Non-NULL line ids per order id."""
    return t.order_lines.groupBy("order_id").agg(F.count("id").alias("lines"))


def agg_count_distinct(t: Tables) -> DataFrame:
    """Distinct products and total units per supplier."""
    p = t.products.select(F.col("id").alias("product_id"), "supplier_id")
    j = t.order_lines.join(p, "product_id")
    return j.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("products"), F.sum("amount").alias("units")
    )


def agg_count_filter(t: Tables) -> DataFrame:
    """Successful and failed attempts per customer; 0 when none."""
    return t.login_attempts.groupBy("customer_id").agg(
        F.count_if(F.col("login_successful")).alias("successful"),
        F.count_if(~F.col("login_successful")).alias("failed"),
    )


def sort_ascending(t: Tables) -> DataFrame:
    """Distinct (day of month, part of day) of attempts in ascending text
    order, NULL last."""
    h = login_history(t.login_attempts)
    keys = h.select(day_of_month_label("attempted_at").alias("day"), daypart("attempted_at").alias("waktu")).distinct()
    return keys.orderBy(F.col("day").asc_nulls_last(), F.col("waktu").asc_nulls_last())


def union_by_name(t: Tables) -> DataFrame:
    """Customer shards combined by column name: even shards list their
    columns in another order and odd shards lack the zip code; duplicates
    stay and missing columns are NULL."""
    s = t.shoppers
    cols = ["id", "first_name", "last_name", "address", "gender", "zip_code"]
    parts = []
    for shard in range(10):
        part = s.where(F.col("shard") == shard)
        chosen = list(reversed(cols)) if shard % 2 == 0 else cols[:-1]
        parts.append(part.select(*chosen))
    # Rows of shards outside 0-9 keep their place too.
    parts.append(s.where(~F.col("shard").between(0, 9)).select(*cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*cols)


def fn_epoch_millis(t: Tables) -> DataFrame:
    return t.login_attempts.select("id", "attempted_at", epoch_millis_to_timestamp("attempted_at").alias("at"))


def fn_trunc_day(t: Tables) -> DataFrame:
    """Order creation times truncated to midnight, zoneless."""
    return t.shop_orders.select("id", F.to_date("created_at").cast("timestamp_ntz").alias("created_day"))


def fn_day_label(t: Tables) -> DataFrame:
    return t.shop_orders.select("id", day_of_month_label("created_at").alias("day"))


def fn_hour(t: Tables) -> DataFrame:
    h = login_history(t.login_attempts)
    return h.select("id", F.hour("attempted_at").alias("hour"))


def fn_daypart(t: Tables) -> DataFrame:
    h = login_history(t.login_attempts)
    return h.select("id", daypart("attempted_at").alias("waktu"))


def fn_percent_of(t: Tables) -> DataFrame:
    """Per line: amount x coupon percent / 100, truncated per line."""
    return _coupon_lines(t).select("id", percent_of(F.col("amount"), F.col("discount_percent")).alias("discount"))


def fn_line_revenue(t: Tables) -> DataFrame:
    p = t.products.select(F.col("id").alias("p_id"), "price")
    lines = t.order_lines
    joined = lines.join(p, lines.product_id == p.p_id)
    return joined.select("id", line_revenue(F.col("amount"), F.col("price")).alias("revenue"))


def runner(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_project_rename = runner(project_rename)
run_project_case_when = runner(project_case_when)
run_predicate_not_null = runner(predicate_not_null)
run_predicate_range = runner(predicate_range)
run_predicate_boolean = runner(predicate_boolean)
run_join_inner = runner(join_inner)
run_join_left = runner(join_left)
run_join_snowflake = runner(join_snowflake)
run_join_existence = runner(join_existence)
run_agg_group_by = runner(agg_group_by)
run_agg_sum = runner(agg_sum)
run_agg_conditional_sum = runner(agg_conditional_sum)
run_agg_combine = runner(agg_combine)
run_agg_count = runner(agg_count)
run_agg_count_distinct = runner(agg_count_distinct)
run_agg_count_filter = runner(agg_count_filter)
run_sort_ascending = runner(sort_ascending)
run_union_by_name = runner(union_by_name)
run_fn_epoch_millis = runner(fn_epoch_millis)
run_fn_trunc_day = runner(fn_trunc_day)
run_fn_day_label = runner(fn_day_label)
run_fn_hour = runner(fn_hour)
run_fn_daypart = runner(fn_daypart)
run_fn_percent_of = runner(fn_percent_of)
run_fn_line_revenue = runner(fn_line_revenue)


# SQL (DuckDB) stating what each query returns.
_COUPON = "CASE WHEN isnan(coupon_id) THEN NULL ELSE CAST(coupon_id AS BIGINT) END"
_DAYPART = """CASE WHEN hour(epoch_ms(attempted_at)) < 6 THEN 'Dini Hari' WHEN hour(epoch_ms(attempted_at)) < 12 THEN 'Pagi'
                   WHEN hour(epoch_ms(attempted_at)) < 18 THEN 'Siang-Sore' WHEN hour(epoch_ms(attempted_at)) <= 23 THEN 'Malam'
                   ELSE 'Unknown' END"""
_LINES_COUPONS = f"""(SELECT l.*, c.discount_percent FROM (SELECT id, order_id, product_id, amount, {_COUPON} AS coupon_id
                      FROM order_lines) l LEFT JOIN coupons c ON l.coupon_id = c.id)"""
_DISCOUNT = "CASE WHEN coupon_id IS NOT NULL THEN CAST(trunc(amount * discount_percent / 100) AS BIGINT) ELSE 0 END"

PROJECT_RENAME_SQL = "SELECT id AS order_id, customer_id, status, created_at FROM shop_orders"
PROJECT_CASE_WHEN_SQL = f"SELECT id, {_DAYPART} AS waktu FROM login_attempts"
PREDICATE_NOT_NULL_SQL = f"SELECT * FROM (SELECT id, order_id, product_id, amount, {_COUPON} AS coupon_id FROM order_lines) WHERE coupon_id IS NOT NULL"
PREDICATE_RANGE_SQL = """SELECT id, customer_id, epoch_ms(attempted_at) AS attempted_at FROM login_attempts
WHERE hour(epoch_ms(attempted_at)) >= 6 AND hour(epoch_ms(attempted_at)) < 12"""
PREDICATE_BOOLEAN_SQL = """SELECT 'successful' AS test, COUNT(*) AS rows FROM login_attempts WHERE login_successful
UNION ALL SELECT 'failed', COUNT(*) FROM login_attempts WHERE NOT login_successful"""
JOIN_INNER_SQL = "SELECT o.id AS order_id, o.status, l.id AS line_id, l.product_id FROM shop_orders o JOIN order_lines l ON o.id = l.order_id"
JOIN_LEFT_SQL = f"SELECT id, order_id, coupon_id, discount_percent FROM {_LINES_COUPONS}"
JOIN_SNOWFLAKE_SQL = """SELECT l.id AS line_id, l.product_id, c.name AS category, s.name AS supplier, l.amount
FROM order_lines l JOIN products p ON l.product_id = p.id JOIN product_categories c ON p.category_id = c.id
JOIN suppliers s ON p.supplier_id = s.id"""
JOIN_EXISTENCE_SQL = "SELECT l.id, l.order_id, l.product_id FROM order_lines l JOIN shop_orders o ON l.order_id = o.id"
AGG_GROUP_BY_SQL = """SELECT p.supplier_id, s.name AS supplier_name, COUNT(*) AS products
FROM products p LEFT JOIN suppliers s ON p.supplier_id = s.id GROUP BY 1, 2"""
AGG_SUM_SQL = """SELECT l.product_id, SUM(l.amount) AS units, CAST(SUM(l.amount * p.price) AS DECIMAL(38,2)) AS revenue
FROM order_lines l JOIN products p ON l.product_id = p.id GROUP BY 1"""
AGG_CONDITIONAL_SUM_SQL = f"SELECT product_id, CAST(SUM({_DISCOUNT}) AS BIGINT) AS discount FROM {_LINES_COUPONS} GROUP BY 1"
AGG_COMBINE_SQL = f"SELECT product_id, CAST(SUM(amount) + SUM({_DISCOUNT}) AS BIGINT) AS total_amount FROM {_LINES_COUPONS} GROUP BY 1"
AGG_COUNT_SQL = "SELECT order_id, COUNT(id) AS lines FROM order_lines GROUP BY 1"
AGG_COUNT_DISTINCT_SQL = """SELECT p.supplier_id, COUNT(DISTINCT l.product_id) AS products, SUM(l.amount) AS units
FROM order_lines l JOIN products p ON l.product_id = p.id GROUP BY 1"""
AGG_COUNT_FILTER_SQL = """SELECT customer_id, COUNT(*) FILTER (WHERE login_successful) AS successful,
COUNT(*) FILTER (WHERE NOT login_successful) AS failed FROM login_attempts GROUP BY 1"""
SORT_ASCENDING_SQL = f"""SELECT DISTINCT lpad(CAST(day(epoch_ms(attempted_at)) AS VARCHAR), 2, '0') AS day, {_DAYPART} AS waktu
FROM login_attempts ORDER BY 1 NULLS LAST, 2 NULLS LAST"""
UNION_BY_NAME_SQL = """SELECT id, first_name, last_name, address, gender, CASE WHEN shard % 2 = 1 AND shard BETWEEN 0 AND 9 THEN NULL ELSE zip_code END AS zip_code
FROM shoppers"""
FN_EPOCH_MILLIS_SQL = "SELECT id, attempted_at, epoch_ms(attempted_at) AS at FROM login_attempts"
FN_TRUNC_DAY_SQL = "SELECT id, CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS created_day FROM shop_orders"
FN_DAY_LABEL_SQL = "SELECT id, lpad(CAST(day(created_at) AS VARCHAR), 2, '0') AS day FROM shop_orders"
FN_HOUR_SQL = "SELECT id, CAST(hour(epoch_ms(attempted_at)) AS INTEGER) AS hour FROM login_attempts"
FN_DAYPART_SQL = PROJECT_CASE_WHEN_SQL
FN_PERCENT_OF_SQL = f"SELECT id, CAST(trunc(amount * discount_percent / 100) AS BIGINT) AS discount FROM {_LINES_COUPONS}"
FN_LINE_REVENUE_SQL = "SELECT l.id, l.amount * p.price AS revenue FROM order_lines l JOIN products p ON l.product_id = p.id"
