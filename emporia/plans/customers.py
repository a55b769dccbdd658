"""Customer records: addresses over time and one wide row per customer.

Exports keep a copy of a customer in every shard the customer has lived in;
the record log tells when each copy was written.  Addresses are resolved per
customer from those few versions, and activity is summed per order and per
customer before anything is joined, so no source multiplies another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import epoch_millis_to_timestamp, null_missing_tokens, text_id_to_long
from emporia.plans.base import order_facts
from emporia.plans.sales import MONEY, order_line_totals
from emporia.tables import Tables


def customer_current_address(shoppers: DataFrame, shopper_records: DataFrame) -> DataFrame:
    """The latest recorded address of every customer; NULLs if none is known."""
    times = shopper_records.groupBy("id", "shard").agg(F.max("recorded_at").alias("recorded_at"))
    rows = shoppers.join(times, ["id", "shard"], "left").select(
        "id", "recorded_at",
        null_missing_tokens("address").alias("address"), null_missing_tokens("zip_code").alias("zip_code"),
    )
    version = F.when(F.col("address").isNotNull(), F.struct("recorded_at", "address", "zip_code"))
    return rows.groupBy("id").agg(F.max(version).alias("now")).select("id", "now.address", "now.zip_code", "now.recorded_at")


def address_periods(shoppers: DataFrame, shopper_records: DataFrame) -> DataFrame:
    """customer_id, address, zip_code, recorded_at and until: the addresses of
    each customer with the time at which the next one replaced them."""
    times = shopper_records.where("recorded_at is not null").distinct()
    versions = shoppers.join(times, ["id", "shard"]).groupBy(F.col("id").alias("customer_id"), "recorded_at").agg(
        F.max(F.struct("address", "zip_code")).alias("place")
    )
    following = Window.partitionBy("customer_id").orderBy("recorded_at")
    return versions.select(
        "customer_id", "place.address", "place.zip_code", "recorded_at", F.lead("recorded_at").over(following).alias("until")
    )


def order_delivery_address(shop_orders: DataFrame, shoppers: DataFrame, shopper_records: DataFrame) -> DataFrame:
    """Every order with its customer's address when the order was created."""
    orders = order_facts(shop_orders).withColumnRenamed("id", "order_id")
    places = address_periods(shoppers, shopper_records).withColumnRenamed("customer_id", "resident")
    in_force = (F.col("created_at") >= F.col("recorded_at")) & (
        F.col("until").isNull() | (F.col("created_at") < F.col("until"))
    )
    return orders.join(places, (F.col("customer_id") == F.col("resident")) & in_force, "left").select(
        "order_id", "customer_id", "created_at", "address", "zip_code", "recorded_at"
    )


def customer_360(
    shoppers: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
    payments: DataFrame, reviews: DataFrame, login_attempts: DataFrame,
) -> DataFrame:
    """Orders, revenue, payments, reviews and logins of every customer."""
    revenue = order_line_totals(order_lines, products).select(F.col("order_id").alias("id"), "revenue")
    paid = payments.distinct().groupBy(text_id_to_long("order_id").alias("id")).agg(
        F.sum(F.col("payment_value").cast("double")).alias("paid")
    )
    scores = reviews.groupBy(F.col("order_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored")
    )
    orders = order_facts(shop_orders).where("customer_id is not null")
    for part in (revenue, paid, scores):
        orders = orders.join(part, "id", "left")
    bought = orders.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("paid").alias("paid"),
        F.sum("reviews").alias("reviews"),
        (F.sum("score") / F.sum("scored")).alias("mean_score"),
        F.max("created_at").alias("last_order"),
    )
    logins = login_attempts.where("login_successful and customer_id is not null").distinct()
    logins = logins.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("logins"), epoch_millis_to_timestamp(F.max("attempted_at")).alias("last_login")
    )
    known = shoppers.select("id").distinct().join(bought, "id", "left").join(logins, "id", "left")

    def filled(name: str, kind: str = "bigint") -> F.Column:
        return F.coalesce(F.col(name), F.lit(0).cast(kind)).cast(kind).alias(name)

    return known.select(
        "id", filled("orders"), filled("revenue", MONEY), filled("paid", "double"), filled("reviews"), "mean_score",
        filled("logins"), F.greatest("last_order", "last_login").alias("last_active_at"),
    )


def run_customer_current_address(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_current_address(t.shoppers, t.shopper_records)


def run_order_delivery_address(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_delivery_address(t.shop_orders, t.shoppers, t.shopper_records)


def run_customer_360(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_360(
        t.shoppers, t.shop_orders, t.order_lines, t.products, t.payments, t.reviews, t.login_attempts
    )


_MISSING = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

CUSTOMER_CURRENT_ADDRESS_SQL = f"""
WITH t AS (SELECT id, shard, MAX(recorded_at) AS recorded_at FROM shopper_records GROUP BY 1, 2),
r AS (SELECT s.id, CASE WHEN address NOT IN {_MISSING} THEN address END AS address,
             CASE WHEN zip_code NOT IN {_MISSING} THEN zip_code END AS zip_code, t.recorded_at
      FROM shoppers s LEFT JOIN t ON t.id = s.id AND t.shard = s.shard),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC NULLS LAST, address DESC,
             zip_code DESC NULLS LAST) AS n FROM r WHERE address IS NOT NULL)
SELECT i.id, n.address, n.zip_code, n.recorded_at FROM (SELECT DISTINCT id FROM shoppers) i
LEFT JOIN n ON n.id = i.id AND n.n = 1
"""

ORDER_DELIVERY_ADDRESS_SQL = """
WITH o AS (SELECT id, MAX(customer_id) AS customer_id, MAX(created_at) AS created_at FROM shop_orders GROUP BY 1),
v AS (SELECT s.id, s.address, s.zip_code, r.recorded_at FROM shoppers s
      JOIN shopper_records r ON r.id = s.id AND r.shard = s.shard WHERE r.recorded_at IS NOT NULL),
n AS (SELECT o.id AS order_id, v.*, row_number() OVER (PARTITION BY o.id ORDER BY v.recorded_at DESC,
             v.address DESC NULLS LAST, v.zip_code DESC NULLS LAST) AS n
      FROM o JOIN v ON v.id = o.customer_id AND v.recorded_at <= o.created_at)
SELECT o.id AS order_id, o.customer_id, o.created_at, n.address, n.zip_code, n.recorded_at
FROM o LEFT JOIN n ON n.order_id = o.id AND n.n = 1
"""

CUSTOMER_360_SQL = """
WITH o AS (SELECT id, MAX(customer_id) AS customer_id, MAX(created_at) AS created_at FROM shop_orders GROUP BY 1),
p AS (SELECT id, MAX(price) AS price FROM products GROUP BY 1),
b AS (SELECT customer_id, COUNT(*) AS orders, MAX(created_at) AS last_order FROM o GROUP BY 1),
r AS (SELECT o.customer_id, SUM(COALESCE(l.amount * p.price, 0)) AS revenue FROM order_lines l
      JOIN o ON o.id = l.order_id LEFT JOIN p ON p.id = l.product_id GROUP BY 1),
m AS (SELECT o.customer_id, SUM(CAST(payment_value AS DOUBLE)) AS paid FROM (SELECT DISTINCT * FROM payments) y
      JOIN o ON o.id = TRY_CAST(trim(y.order_id) AS BIGINT) GROUP BY 1),
w AS (SELECT o.customer_id, COUNT(*) AS reviews, AVG(review_score) AS mean_score FROM reviews v
      JOIN o ON o.id = v.order_id GROUP BY 1),
g AS (SELECT customer_id, COUNT(*) AS logins, make_timestamp(MAX(attempted_at) * 1000) AS last_login
      FROM (SELECT DISTINCT * FROM login_attempts) WHERE login_successful GROUP BY 1)
SELECT s.id, COALESCE(orders, 0) AS orders, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       COALESCE(paid, 0) AS paid, COALESCE(reviews, 0) AS reviews, mean_score, COALESCE(logins, 0) AS logins,
       greatest(last_order, last_login) AS last_active_at
FROM (SELECT DISTINCT id FROM shoppers) s LEFT JOIN b ON b.customer_id = s.id LEFT JOIN r ON r.customer_id = s.id
LEFT JOIN m ON m.customer_id = s.id LEFT JOIN w ON w.customer_id = s.id LEFT JOIN g ON g.customer_id = s.id
"""
