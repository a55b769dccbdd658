"""Conformed views of the raw shop tables, shared by many reports.

Raw exports repeat keys: an order has one row per status snapshot, a product
may be listed twice.  The reports resolve them the same way, so the rules
live here:

* an order's customer and creation time are the greatest non-NULL values
  over its rows;
* a product's price, category and supplier are the greatest non-NULL
  values over its listings;
* an order's current row is the one with the greatest ``updated_at``, ties
  broken by the greatest status (NULL lowest).

Each view is a single aggregation, so Spark combines partial results on the
map side before the shuffle and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import epoch_millis_to_timestamp, float_id_to_long, line_revenue


def order_items(order_lines: DataFrame) -> DataFrame:
    """Order lines with the float ``coupon_id`` as a whole number (NaN is NULL)."""
    return order_lines.select(
        "id", "order_id", "product_id", "amount", float_id_to_long("coupon_id").alias("coupon_id")
    )


def login_history(login_attempts: DataFrame) -> DataFrame:
    """Login attempts with epoch milliseconds turned into zoneless timestamps."""
    return login_attempts.select(
        "id",
        "customer_id",
        "login_successful",
        epoch_millis_to_timestamp("attempted_at").alias("attempted_at"),
    )


def order_facts(shop_orders: DataFrame) -> DataFrame:
    """One row per order id: id, customer_id, created_at."""
    return shop_orders.groupBy("id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("created_at").alias("created_at"),
    )


def product_facts(products: DataFrame) -> DataFrame:
    """One row per product id: id, price, category_id, supplier_id."""
    return products.groupBy("id").agg(
        F.max("price").alias("price"),
        F.max("category_id").alias("category_id"),
        F.max("supplier_id").alias("supplier_id"),
    )


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The newest snapshot of each order: id, customer_id, status,
    created_at, updated_at, status as stored."""
    latest = F.max(F.struct("updated_at", "status", "customer_id", "created_at")).alias("latest")
    return shop_orders.groupBy("id").agg(latest).select(
        "id",
        F.col("latest.customer_id").alias("customer_id"),
        F.col("latest.status").alias("status"),
        F.col("latest.created_at").alias("created_at"),
        F.col("latest.updated_at").alias("updated_at"),
    )


def normalised_status(c) -> F.Column:
    """Status trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def current_status(shop_orders: DataFrame) -> DataFrame:
    """id and the normalised status of the order's newest snapshot."""
    latest = F.max(F.struct("updated_at", "status")).alias("latest")
    return shop_orders.groupBy("id").agg(latest).select(
        "id", normalised_status(F.col("latest.status")).alias("status")
    )


def priced_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product facts and gross revenue.

    Columns: the line's id, order_id, product_id, coupon_id (whole number),
    units (amount, NULL as 0), price, category_id, supplier_id, known_product
    and revenue = units x price, 0 for unknown or unpriced products.
    """
    facts = product_facts(products).select(
        F.col("id").alias("p_id"), "price", "category_id", "supplier_id"
    )
    lines = order_items(order_lines)
    joined = lines.join(facts, lines.product_id == facts.p_id, "left")
    units = F.coalesce(F.col("amount"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        "order_id",
        "product_id",
        "coupon_id",
        units.alias("units"),
        "price",
        "category_id",
        "supplier_id",
        F.col("p_id").isNotNull().alias("known_product"),
        F.coalesce(line_revenue(units, F.col("price")), F.lit(0).cast("decimal(33,2)")).alias("revenue"),
    )
