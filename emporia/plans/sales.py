"""Sales, revenue and customer-value reports.

Shared rules (see ``emporia.plans.base``): an order's customer and creation
time are the greatest non-NULL values over its rows; a line's price,
category and supplier are the greatest non-NULL values over its product's
listings; a NULL amount counts as 0 and a line of an unknown or unpriced
product is worth 0.

Lines are priced against the per-product facts (a catalog-sized table that
Spark broadcasts after measuring it) and, where a report works per order,
collapsed to one row per order before they meet the orders table.  Rankings
use ``emporia.operators.ranking``, which never sorts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import month_label, percent_of_exact, weekday_number
from emporia.operators.ranking import rank_desc, top_rank_desc, worse_share
from emporia.plans.base import current_status, order_facts, priced_lines
from emporia.sinks.tables import replace_table, run_database
from emporia.tables import Tables

MONEY = "decimal(38,2)"
AS_OF = "2025-01-01"
UNKNOWN_KEY = -1  # Stands in the fact table for a key without a dimension row.


def _money_sum(c: str = "revenue") -> F.Column:
    return F.sum(c).cast(MONEY)


def order_line_totals(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order id that has lines: lines, units, revenue."""
    return priced_lines(order_lines, products).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        _money_sum().alias("revenue"),
    )


def orders_with_lines(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders (one row per id) that have lines, with their line totals."""
    totals = order_line_totals(order_lines, products)
    return order_facts(shop_orders).join(totals, F.col("id") == F.col("order_id")).drop("order_id")


def lines_of_orders(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines whose order exists, with the order's customer and time."""
    orders = order_facts(shop_orders).select(
        F.col("id").alias("o_id"), "customer_id", "created_at"
    )
    lines = priced_lines(order_lines, products)
    return lines.join(orders, lines.order_id == orders.o_id).drop("o_id")


def daily_revenue(shop_orders, order_lines, products) -> DataFrame:
    o = orders_with_lines(shop_orders, order_lines, products).where(F.col("created_at").isNotNull())
    return o.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        _money_sum().alias("revenue"),
    )


def monthly_category_revenue(shop_orders, order_lines, products, product_categories) -> DataFrame:
    lines = lines_of_orders(shop_orders, order_lines, products).where(F.col("created_at").isNotNull())
    out = lines.groupBy(month_label("created_at").alias("month"), "category_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), _money_sum().alias("revenue")
    )
    names = product_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return out.join(names, "category_id", "left").select(
        "month", "category_id", "category_name", "lines", "units", "revenue"
    )


def category_supplier_rollup(order_lines, products) -> DataFrame:
    """Revenue per (category, supplier), per category and in total.

    ``grouping_id`` tells rollup subtotals from groups whose key is NULL.
    """
    lines = priced_lines(order_lines, products)
    out = lines.rollup("category_id", "supplier_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        _money_sum().alias("revenue"),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    return out.select(level.alias("level"), "category_id", "supplier_id", "lines", "units", "revenue")


def top_products_per_category(order_lines, products, k: int = 10) -> DataFrame:
    lines = priced_lines(order_lines, products).where(F.col("known_product"))
    per_product = lines.groupBy("category_id", "product_id").agg(F.sum("units").alias("units"))
    return top_rank_desc(per_product, "units", k, by=["category_id"]).select(
        "category_id", "product_id", "units", "rank"
    )


def supplier_revenue_rank(order_lines, products, suppliers) -> DataFrame:
    lines = priced_lines(order_lines, products).where(F.col("supplier_id").isNotNull())
    per_supplier = lines.groupBy("supplier_id").agg(_money_sum().alias("revenue"))
    s = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    joined = s.join(per_supplier, "supplier_id", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))
    )
    total = joined.select(F.sum("revenue")).scalar()
    share = F.when(total != 0, (F.col("revenue") / total).cast("double")).otherwise(F.lit(0.0))
    ranked = rank_desc(joined.withColumn("share", share), "revenue")
    return ranked.select("supplier_id", "supplier_name", "revenue", "share", "rank")


def customer_lifetime_value(shop_orders, order_lines, products) -> DataFrame:
    orders = order_facts(shop_orders).where(F.col("customer_id").isNotNull())
    totals = order_line_totals(order_lines, products)
    joined = orders.join(totals, orders.id == totals.order_id, "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(_money_sum(), F.lit(0).cast(MONEY)).alias("revenue"),
    )


def rfm_scores(shop_orders, order_lines, products, as_of: str = AS_OF) -> DataFrame:
    orders = order_facts(shop_orders).where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    totals = order_line_totals(order_lines, products)
    per_customer = orders.join(totals, orders.id == totals.order_id, "left").groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("created_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(_money_sum(), F.lit(0).cast(MONEY)).alias("monetary"),
    )
    scored = worse_share(per_customer, "recency_days", True, "_pr")
    scored = worse_share(scored, "frequency", False, "_pf")
    scored = worse_share(scored, "monetary", False, "_pm")

    def score(p: str) -> F.Column:
        return (F.lit(1) + F.floor(F.col(p) * 5)).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_pr").alias("r_score"), score("_pf").alias("f_score"), score("_pm").alias("m_score"),
    )


def cohort_retention(shop_orders) -> DataFrame:
    orders = order_facts(shop_orders).where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    month_index = F.year("created_at") * 12 + F.month("created_at") - 1
    active = orders.select("customer_id", month_index.alias("m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    joined = active.join(first, "customer_id")
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = joined.groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active")
    )
    cohort = F.format_string("%04d-%02d", F.floor(F.col("cohort_m") / 12), F.col("cohort_m") % 12 + 1)
    return counts.join(sizes, "cohort_m").select(
        cohort.alias("cohort"), "months_after", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def basket_size_distribution(shop_orders, order_lines, products) -> DataFrame:
    o = orders_with_lines(shop_orders, order_lines, products)
    n = o.select(F.count(F.lit(1))).scalar()
    by_lines = o.groupBy(F.lit("lines").alias("measure"), F.col("lines").cast("bigint").alias("size")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    by_units = o.groupBy(F.lit("units").alias("measure"), F.col("units").cast("bigint").alias("size")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return by_lines.unionByName(by_units).withColumn("share", (F.col("orders") / n).cast("double"))


def coupon_effectiveness(order_lines, products, coupons) -> DataFrame:
    lines = priced_lines(order_lines, products).where(F.col("coupon_id").isNotNull())
    used = lines.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), _money_sum().alias("revenue")
    )
    c = coupons.select(F.col("id").alias("coupon_id"), "discount_percent", F.lit(True).alias("_known"))
    joined = used.join(c, "coupon_id", "left")
    return joined.select(
        "coupon_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "discount_percent", "lines", "units", "revenue",
        percent_of_exact(F.col("revenue"), F.col("discount_percent")).alias("discount_value"),
    )


def _all_days(daily: DataFrame, day: str = "day") -> DataFrame:
    """Every date from the first to the last ``day`` of ``daily``.

    The range is a calendar span (one row per day), generated from the two
    bounds with ``sequence``.
    """
    bounds = daily.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(day))


def revenue_running_total(shop_orders, order_lines, products) -> DataFrame:
    o = orders_with_lines(shop_orders, order_lines, products).where(F.col("created_at").isNotNull())
    daily = o.groupBy(F.to_date("created_at").alias("day")).agg(_money_sum().alias("revenue"))
    days = _all_days(daily).join(daily, "day", "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))
    )
    # One row per calendar day: the running total is a window over a
    # calendar-sized table.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("day", "revenue", F.sum("revenue").over(running).cast(MONEY).alias("cumulative_revenue"))


def orders_moving_average_7d(shop_orders) -> DataFrame:
    o = order_facts(shop_orders).where(F.col("created_at").isNotNull())
    daily = o.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    days = _all_days(daily).join(daily, "day", "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    )
    week = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return days.select("day", "orders", (F.sum("orders").over(week) / 7.0).alias("avg_7d"))


def yoy_category_growth(shop_orders, order_lines, products) -> DataFrame:
    lines = lines_of_orders(shop_orders, order_lines, products)
    year = F.year("created_at")
    lines = lines.where(year.isin(2023, 2024))
    out = lines.groupBy("category_id").agg(
        F.sum(F.when(year == 2023, F.col("revenue")).otherwise(0)).cast(MONEY).alias("revenue_2023"),
        F.sum(F.when(year == 2024, F.col("revenue")).otherwise(0)).cast(MONEY).alias("revenue_2024"),
    )
    growth = F.when(
        F.col("revenue_2023") != 0, (F.col("revenue_2024") / F.col("revenue_2023")).cast("double") - 1
    )
    return out.withColumn("growth", growth)


def top_customers_by_revenue(shop_orders, order_lines, products, k: int = 100) -> DataFrame:
    o = orders_with_lines(shop_orders, order_lines, products).where(F.col("customer_id").isNotNull())
    per_customer = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue"))
    return top_rank_desc(per_customer, "revenue", k).select("customer_id", "orders", "revenue", "rank")


def products_never_sold(products, order_lines) -> DataFrame:
    listed = products.groupBy("id").agg(
        F.max("category_id").alias("category_id"),
        F.max("price").alias("price"),
        F.count(F.lit(1)).alias("listings"),
    )
    # Distinct first: duplicates of a hot product collapse on the map side.
    sold = order_lines.select(F.col("product_id").alias("id")).distinct()
    return listed.join(sold, "id", "left_anti")


def fact_sales(
    order_lines, shop_orders, shoppers, products, product_categories, suppliers, coupons
) -> DataFrame:
    """Every order line once, with dimension keys that exist and exact amounts.

    A key that is missing or names no row of its dimension becomes UNKNOWN_KEY;
    a line without a coupon keeps NULL.
    """

    def checked(df: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
        known = dimension.select(F.col("id").alias("_known")).distinct()
        found = F.coalesce(F.col("_known"), F.lit(UNKNOWN_KEY)).alias(key)
        return df.join(known, F.col(key) == F.col("_known"), "left").select(*(c for c in df.columns if c != key), found)

    orders = checked(order_facts(shop_orders), "customer_id", shoppers)
    orders = orders.select(F.col("id").alias("_order"), "customer_id", F.to_date("created_at").alias("order_date"))
    percents = coupons.groupBy(F.col("id").alias("_coupon")).agg(F.max("discount_percent").alias("percent"))
    lines = priced_lines(order_lines, products).withColumnRenamed("id", "line_id")
    lines = checked(checked(lines, "category_id", product_categories), "supplier_id", suppliers)
    lines = lines.join(percents, F.col("coupon_id") == F.col("_coupon"), "left")
    lines = lines.join(orders, F.col("order_id") == F.col("_order"), "left")
    gross = F.col("revenue").cast(MONEY)
    discount = F.coalesce(percent_of_exact(F.col("revenue"), F.col("percent")), F.lit(0).cast("decimal(38,4)"))
    return lines.select(
        "line_id",
        "order_id",
        "order_date",
        F.coalesce("customer_id", F.lit(UNKNOWN_KEY)).cast("bigint").alias("customer_id"),
        F.when(F.col("known_product"), F.col("product_id")).otherwise(UNKNOWN_KEY).cast("bigint").alias("product_id"),
        "category_id",
        "supplier_id",
        F.when(F.col("coupon_id").isNotNull(), F.coalesce("_coupon", F.lit(UNKNOWN_KEY))).alias("coupon_id"),
        F.col("units").alias("quantity"),
        gross.alias("gross"),
        discount.alias("discount"),
        (gross - discount).cast("decimal(38,4)").alias("net"),
    )


def customers_without_orders(shoppers, shop_orders, login_attempts) -> DataFrame:
    ids = shoppers.select("id").distinct()
    buyers = shop_orders.select(F.col("customer_id").alias("id")).distinct()
    never = ids.join(buyers, "id", "left_anti")
    logins = login_attempts.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("login_attempts"),
        F.count_if(F.col("login_successful")).alias("successful_logins"),
    )
    return never.join(logins, "id", "left").select(
        "id",
        F.coalesce("login_attempts", F.lit(0)).cast("bigint").alias("login_attempts"),
        F.coalesce("successful_logins", F.lit(0)).cast("bigint").alias("successful_logins"),
    )


# Unit price bands: lower bound included, upper bound excluded.
PRICE_BANDS = ((0, 10, "0-10"), (10, 50, "10-50"), (50, 100, "50-100"), (100, 500, "100-500"))
TOP_BAND = (500, "500+")


def price_band_units(order_lines, products) -> DataFrame:
    lines = priced_lines(order_lines, products)
    price = F.col("price")
    band = F.when(price.isNull(), "unknown")
    for low, high, label in PRICE_BANDS:
        band = band.when((price >= low) & (price < high), label)
    band = band.when(price >= TOP_BAND[0], TOP_BAND[1])
    return lines.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), _money_sum().alias("revenue")
    )


def weekday_hour_orders(shop_orders) -> DataFrame:
    o = order_facts(shop_orders).where(F.col("created_at").isNotNull())
    return o.groupBy(
        weekday_number("created_at").cast("int").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


def order_value_summary(shop_orders, order_lines, products, coupons) -> DataFrame:
    lines = priced_lines(order_lines, products)
    c = coupons.select(F.col("id").alias("c_id"), "discount_percent")
    lines = lines.join(c, lines.coupon_id == c.c_id, "left")
    discount = F.coalesce(percent_of_exact(F.col("revenue"), F.col("discount_percent")), F.lit(0).cast("decimal(38,4)"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        _money_sum().alias("gross"),
        F.sum(discount).cast("decimal(38,4)").alias("discount"),
    )
    orders = order_facts(shop_orders)
    joined = orders.join(per_order, orders.id == per_order.order_id)
    return joined.select(
        "order_id", "customer_id", "created_at", "lines", "units", "gross", "discount",
        (F.col("gross") - F.col("discount")).cast("decimal(38,4)").alias("net"),
    )


# Statuses given their own revenue column; the rest are summed as 'other'.
PIVOT_STATUSES = ("delivered", "shipped", "canceled")


def supplier_status_pivot(shop_orders, order_lines, products) -> DataFrame:
    status = current_status(shop_orders)
    lines = priced_lines(order_lines, products).where(F.col("supplier_id").isNotNull())
    joined = lines.join(status, lines.order_id == status.id)
    cols = [
        F.sum(F.when(F.col("status") == s, F.col("revenue")).otherwise(0)).cast(MONEY).alias(s)
        for s in PIVOT_STATUSES
    ]
    known = F.col("status").isin(*PIVOT_STATUSES)
    other = F.sum(F.when(known, F.lit(0)).otherwise(F.col("revenue"))).cast(MONEY).alias("other")
    out = joined.groupBy("supplier_id").agg(*cols, other)
    total = sum((F.col(s) for s in (*PIVOT_STATUSES, "other")), F.lit(0).cast(MONEY))
    return out.withColumn("total", total.cast(MONEY))


def order_status_counts(shop_orders) -> DataFrame:
    o = order_facts(shop_orders).join(current_status(shop_orders), "id")
    return o.groupBy(month_label("created_at").alias("month"), "status").agg(F.count(F.lit(1)).alias("orders"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(shop_orders, order_lines, products, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order gross value.

    ``percentile_approx`` keeps a mergeable sketch per partition; with
    ``accuracy`` = 10000 the rank error is at most n/10000, and every value
    returned is one of the inputs.
    """
    totals = order_line_totals(order_lines, products)
    orders = shop_orders.select("id").distinct()
    gross = totals.join(orders, totals.order_id == orders.id).select(F.col("revenue").cast("double").alias("g"))
    q = gross.agg(F.percentile_approx("g", list(QUANTILES), accuracy).alias("v"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("double").alias("value"))


def stratified_order_sample(shop_orders, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each order kept independently with probability ``fraction`` inside its
    current-status stratum.

    The draw is a hash of (seed, order id) mapped to [0, 1), so the sample
    is the same for the same seed and input however the data is partitioned
    or recomputed.
    """
    status = current_status(shop_orders)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return status.where(u < fraction).select("id", "status")


def _reader(fn, *names):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return fn(*(t.read(n) for n in names))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read {', '.join(names)} from the folder and compute ``{fn.__name__}``."
    return run


_OLP = ("shop_orders", "order_lines", "products")
run_daily_revenue = _reader(daily_revenue, *_OLP)
run_monthly_category_revenue = _reader(monthly_category_revenue, *_OLP, "product_categories")
run_category_supplier_rollup = _reader(category_supplier_rollup, "order_lines", "products")
run_top_products_per_category = _reader(top_products_per_category, "order_lines", "products")
run_supplier_revenue_rank = _reader(supplier_revenue_rank, "order_lines", "products", "suppliers")
run_customer_lifetime_value = _reader(customer_lifetime_value, *_OLP)
run_rfm_scores = _reader(rfm_scores, *_OLP)
run_cohort_retention = _reader(cohort_retention, "shop_orders")
run_basket_size_distribution = _reader(basket_size_distribution, *_OLP)
run_coupon_effectiveness = _reader(coupon_effectiveness, "order_lines", "products", "coupons")
run_revenue_running_total = _reader(revenue_running_total, *_OLP)
run_orders_moving_average_7d = _reader(orders_moving_average_7d, "shop_orders")
run_yoy_category_growth = _reader(yoy_category_growth, *_OLP)
run_top_customers_by_revenue = _reader(top_customers_by_revenue, *_OLP)
run_products_never_sold = _reader(products_never_sold, "products", "order_lines")
run_customers_without_orders = _reader(customers_without_orders, "shoppers", "shop_orders", "login_attempts")
run_price_band_units = _reader(price_band_units, "order_lines", "products")
run_weekday_hour_orders = _reader(weekday_hour_orders, "shop_orders")
run_order_value_summary = _reader(order_value_summary, *_OLP, "coupons")
run_supplier_status_pivot = _reader(supplier_status_pivot, *_OLP)
run_order_status_counts = _reader(order_status_counts, "shop_orders")
run_approx_order_value_quantiles = _reader(approx_order_value_quantiles, *_OLP)
run_stratified_order_sample = _reader(stratified_order_sample, "shop_orders")


def run_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table ``fact_sales`` and return it."""
    t = Tables(spark, folder)
    facts = fact_sales(
        t.order_lines, t.shop_orders, t.shoppers, t.products, t.product_categories, t.suppliers, t.coupons
    )
    table = f"{run_database(spark, scope=folder)}.fact_sales"
    replace_table(facts, table, count=False)
    return spark.table(table)



# SQL (DuckDB) stating what each report returns.
_VIEWS = """
WITH o AS (SELECT id, max(customer_id) AS customer_id, max(created_at) AS created_at FROM shop_orders GROUP BY id),
pf AS (SELECT id, max(price) AS price, max(category_id) AS category_id, max(supplier_id) AS supplier_id
       FROM products GROUP BY id),
l AS (SELECT ol.order_id, ol.product_id,
             CASE WHEN isnan(ol.coupon_id) THEN NULL ELSE CAST(ol.coupon_id AS BIGINT) END AS coupon_id,
             COALESCE(ol.amount, 0) AS units, pf.price, pf.category_id, pf.supplier_id, pf.id IS NOT NULL AS known,
             COALESCE(COALESCE(ol.amount, 0) * pf.price, 0) AS revenue
      FROM order_lines ol LEFT JOIN pf ON ol.product_id = pf.id),
lo AS (SELECT l.*, o.customer_id, o.created_at FROM l JOIN o ON l.order_id = o.id),
st AS (SELECT id, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status FROM
       (SELECT id, status, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, status DESC NULLS LAST) AS rn
        FROM shop_orders) WHERE rn = 1)
"""

DAILY_REVENUE_SQL = _VIEWS + """
SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM lo WHERE created_at IS NOT NULL GROUP BY 1
"""

MONTHLY_CATEGORY_REVENUE_SQL = _VIEWS + """
SELECT strftime(created_at, '%Y-%m') AS month, lo.category_id, pc.name AS category_name, COUNT(*) AS lines,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM lo LEFT JOIN product_categories pc ON lo.category_id = pc.id
WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORY_SUPPLIER_ROLLUP_SQL = _VIEWS + """
SELECT 'detail' AS level, category_id, supplier_id, COUNT(*) AS lines, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY 2, 3
UNION ALL
SELECT 'category', category_id, NULL, COUNT(*), CAST(SUM(units) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(38,2))
FROM l GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, COUNT(*), CAST(SUM(units) AS BIGINT), CAST(SUM(revenue) AS DECIMAL(38,2)) FROM l
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _VIEWS + """
, u AS (SELECT category_id, product_id, CAST(SUM(units) AS BIGINT) AS units FROM l WHERE known GROUP BY 1, 2)
SELECT * FROM (SELECT category_id, product_id, units,
                      CAST(rank() OVER (PARTITION BY category_id ORDER BY units DESC) AS INTEGER) AS rank FROM u)
WHERE rank <= 10
"""

SUPPLIER_REVENUE_RANK_SQL = _VIEWS + """
, r AS (SELECT s.id AS supplier_id, s.name AS supplier_name,
               CAST(COALESCE((SELECT SUM(revenue) FROM l WHERE l.supplier_id = s.id), 0) AS DECIMAL(38,2)) AS revenue
        FROM suppliers s)
SELECT supplier_id, supplier_name, revenue,
       CASE WHEN (SELECT SUM(revenue) FROM r) = 0 THEN 0.0
            ELSE CAST(revenue AS DOUBLE) / (SELECT CAST(SUM(revenue) AS DOUBLE) FROM r) END AS share,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM r
"""

CUSTOMER_LIFETIME_VALUE_SQL = _VIEWS + """
, t AS (SELECT order_id, SUM(units) AS units, SUM(revenue) AS revenue FROM l GROUP BY 1)
SELECT o.customer_id, COUNT(*) AS orders, min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
       CAST(COALESCE(SUM(t.units), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(t.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM o LEFT JOIN t ON o.id = t.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1
"""

RFM_SCORES_SQL = _VIEWS + """
, t AS (SELECT order_id, SUM(revenue) AS revenue FROM l GROUP BY 1),
c AS (SELECT o.customer_id,
             CAST(date_diff('day', max(CAST(o.created_at AS DATE)), DATE '2025-01-01') AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(COALESCE(SUM(t.revenue), 0) AS DECIMAL(38,2)) AS monetary
      FROM o LEFT JOIN t ON o.id = t.order_id
      WHERE o.customer_id IS NOT NULL AND o.created_at IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM c c2 WHERE c2.recency_days > c.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM c c2 WHERE c2.frequency < c.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT COUNT(*) FROM c c2 WHERE c2.monetary < c.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c
"""

COHORT_RETENTION_SQL = _VIEWS + """
, a AS (SELECT DISTINCT customer_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM o
        WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY 1),
sz AS (SELECT cm, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', CAST(floor(f.cm / 12) AS INTEGER), CAST(f.cm % 12 + 1 AS INTEGER)) AS cohort,
       CAST(a.m - f.cm AS INTEGER) AS months_after, sz.cohort_size, COUNT(*) AS active,
       COUNT(*) / sz.cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN sz USING (cm) GROUP BY f.cm, a.m - f.cm, sz.cohort_size
"""

BASKET_SIZE_DISTRIBUTION_SQL = _VIEWS + """
, b AS (SELECT order_id, COUNT(*) AS lines, SUM(units) AS units FROM lo GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT 'lines' AS measure, CAST(lines AS BIGINT) AS size, COUNT(*) AS orders, COUNT(*) / (SELECT n FROM n) AS share
FROM b GROUP BY 2
UNION ALL
SELECT 'units', CAST(units AS BIGINT), COUNT(*), COUNT(*) / (SELECT n FROM n) FROM b GROUP BY 2
"""

COUPON_EFFECTIVENESS_SQL = _VIEWS + """
SELECT l.coupon_id, c.id IS NOT NULL AS known, c.discount_percent, COUNT(*) AS lines,
       CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) * c.discount_percent / 100 AS DECIMAL(38,4)) AS discount_value
FROM l LEFT JOIN coupons c ON l.coupon_id = c.id WHERE l.coupon_id IS NOT NULL
GROUP BY l.coupon_id, c.id, c.discount_percent
"""

REVENUE_RUNNING_TOTAL_SQL = _VIEWS + """
, d AS (SELECT CAST(created_at AS DATE) AS day, SUM(revenue) AS revenue FROM lo WHERE created_at IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT g.day, CAST(COALESCE(d.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(COALESCE(d.revenue, 0)) OVER (ORDER BY g.day) AS DECIMAL(38,2)) AS cumulative_revenue
FROM g LEFT JOIN d USING (day)
"""

ORDERS_MOVING_AVERAGE_7D_SQL = _VIEWS + """
, d AS (SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS orders FROM o WHERE created_at IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT g.day, COALESCE(d.orders, 0) AS orders,
       SUM(COALESCE(d.orders, 0)) OVER (ORDER BY g.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM g LEFT JOIN d USING (day)
"""

YOY_CATEGORY_GROWTH_SQL = _VIEWS + """
SELECT category_id,
       CAST(SUM(CASE WHEN year(created_at) = 2023 THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS revenue_2023,
       CAST(SUM(CASE WHEN year(created_at) = 2024 THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS revenue_2024,
       CASE WHEN SUM(CASE WHEN year(created_at) = 2023 THEN revenue ELSE 0 END) = 0 THEN NULL
            ELSE CAST(SUM(CASE WHEN year(created_at) = 2024 THEN revenue ELSE 0 END) AS DOUBLE)
                 / CAST(SUM(CASE WHEN year(created_at) = 2023 THEN revenue ELSE 0 END) AS DOUBLE) - 1 END AS growth
FROM lo WHERE year(created_at) IN (2023, 2024) GROUP BY 1
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _VIEWS + """
, c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
        FROM lo WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT customer_id, orders, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 100
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT id, max(category_id) AS category_id, max(price) AS price, COUNT(*) AS listings FROM products
WHERE id NOT IN (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL) GROUP BY id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT s.id, COUNT(la.customer_id) AS login_attempts, COUNT(*) FILTER (WHERE la.login_successful) AS successful_logins
FROM (SELECT DISTINCT id FROM shoppers WHERE id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)) s
LEFT JOIN login_attempts la ON la.customer_id = s.id GROUP BY s.id
"""

PRICE_BAND_UNITS_SQL = _VIEWS + """
SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price < 10 THEN '0-10' WHEN price < 50 THEN '10-50'
            WHEN price < 100 THEN '50-100' WHEN price < 500 THEN '100-500' ELSE '500+' END AS band,
       COUNT(*) AS lines, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY 1
"""

WEEKDAY_HOUR_ORDERS_SQL = _VIEWS + """
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS orders
FROM o WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

ORDER_VALUE_SUMMARY_SQL = _VIEWS + """
SELECT lo.order_id, lo.customer_id, lo.created_at, COUNT(*) AS lines, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS gross,
       CAST(SUM(COALESCE(revenue * c.discount_percent / 100, 0)) AS DECIMAL(38,4)) AS discount,
       CAST(SUM(revenue) - SUM(COALESCE(revenue * c.discount_percent / 100, 0)) AS DECIMAL(38,4)) AS net
FROM lo LEFT JOIN coupons c ON lo.coupon_id = c.id GROUP BY 1, 2, 3
"""

SUPPLIER_STATUS_PIVOT_SQL = _VIEWS + """
SELECT l.supplier_id,
  CAST(SUM(CASE WHEN st.status = 'delivered' THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS delivered,
  CAST(SUM(CASE WHEN st.status = 'shipped' THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS shipped,
  CAST(SUM(CASE WHEN st.status = 'canceled' THEN revenue ELSE 0 END) AS DECIMAL(38,2)) AS canceled,
  CAST(SUM(CASE WHEN st.status IN ('delivered', 'shipped', 'canceled') THEN 0 ELSE revenue END) AS DECIMAL(38,2)) AS other,
  CAST(SUM(revenue) AS DECIMAL(38,2)) AS total
FROM l JOIN st ON l.order_id = st.id WHERE l.supplier_id IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_COUNTS_SQL = _VIEWS + """
SELECT strftime(o.created_at, '%Y-%m') AS month, st.status, COUNT(*) AS orders
FROM o JOIN st ON o.id = st.id GROUP BY 1, 2
"""

FACT_SALES_SQL = """
WITH o AS (SELECT id, MAX(customer_id) AS customer_id, MAX(created_at) AS created_at FROM shop_orders GROUP BY 1),
p AS (SELECT id, MAX(price) AS price, MAX(category_id) AS category_id, MAX(supplier_id) AS supplier_id FROM products GROUP BY 1),
c AS (SELECT id, MAX(discount_percent) AS percent FROM coupons GROUP BY 1),
l AS (SELECT l.*, CASE WHEN NOT isnan(coupon_id) THEN CAST(coupon_id AS BIGINT) END AS coupon,
             COALESCE(amount, 0) AS quantity FROM order_lines l),
f AS (SELECT l.*, o.customer_id, o.created_at, p.id AS product, p.category_id, p.supplier_id, c.id AS known_coupon,
             CAST(quantity * COALESCE(price, 0) AS DECIMAL(20,2)) AS gross, COALESCE(percent, 0) AS percent
      FROM l LEFT JOIN o ON o.id = l.order_id LEFT JOIN p ON p.id = l.product_id LEFT JOIN c ON c.id = l.coupon)
SELECT id AS line_id, order_id, CAST(created_at AS DATE) AS order_date,
       CASE WHEN customer_id IN (SELECT id FROM shoppers) THEN customer_id ELSE -1 END AS customer_id,
       COALESCE(product, -1) AS product_id,
       CASE WHEN category_id IN (SELECT id FROM product_categories) THEN category_id ELSE -1 END AS category_id,
       CASE WHEN supplier_id IN (SELECT id FROM suppliers) THEN supplier_id ELSE -1 END AS supplier_id,
       CASE WHEN coupon IS NOT NULL THEN COALESCE(known_coupon, -1) END AS coupon_id, quantity,
       CAST(gross AS DECIMAL(38,2)) AS gross, CAST(CAST(gross * 100 AS BIGINT) * percent / 10000.0 AS DECIMAL(38,4)) AS discount,
       CAST(CAST(gross * 100 AS BIGINT) * (100 - percent) / 10000.0 AS DECIMAL(38,4)) AS net
FROM f
"""
