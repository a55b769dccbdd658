"""Market-basket analysis: frequent product pairs, association rules and
co-purchase components.

A basket is the set of distinct products on the lines of one order id.
Pair counting follows A-Priori: a pair can reach ``min_orders`` baskets only
if both of its products do, so baskets are first reduced to their frequent
products (one aggregation) and only those are paired, by a self-join on the
order id.  Adaptive execution splits the partition of an unusually large
basket across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.graph import bipartite_components
from emporia.tables import Tables

MIN_ORDERS = 3


def baskets(order_lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs."""
    return order_lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()


def item_counts(b: DataFrame) -> DataFrame:
    return b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def pair_counts(b: DataFrame, min_orders: int) -> DataFrame:
    """(product_a < product_b, orders) for pairs in at least ``min_orders`` baskets."""
    frequent = item_counts(b).where(F.col("n") >= min_orders).select("product_id")
    kept = b.join(frequent, "product_id", "left_semi")
    x = kept.select("order_id", F.col("product_id").alias("product_a"))
    y = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = x.join(y, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )


def frequent_product_pairs(order_lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    return pair_counts(baskets(order_lines), min_orders)


def product_association_rules(order_lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    b = baskets(order_lines)
    n_baskets = b.select(F.count_distinct("order_id")).scalar()
    pairs = pair_counts(b, min_orders)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), F.col("orders")
    ).unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), F.col("orders"))
    )
    counts = item_counts(b)
    nx = counts.select(F.col("product_id").alias("antecedent"), F.col("n").alias("nx"))
    ny = counts.select(F.col("product_id").alias("consequent"), F.col("n").alias("ny"))
    j = both.join(nx, "antecedent").join(ny, "consequent")
    confidence = F.col("orders") / F.col("nx")
    return j.select(
        "antecedent", "consequent", F.col("orders").alias("both_orders"),
        (F.col("orders") / n_baskets).cast("double").alias("support"),
        confidence.cast("double").alias("confidence"),
        (confidence / (F.col("ny") / n_baskets)).cast("double").alias("lift"),
    )


def copurchase_components(order_lines: DataFrame) -> DataFrame:
    return bipartite_components(baskets(order_lines), "order_id", "product_id")


def run_frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_product_pairs(Tables(spark, folder).order_lines)


def run_product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return product_association_rules(Tables(spark, folder).order_lines)


def run_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_components(Tables(spark, folder).order_lines)


# SQL (DuckDB) stating what each report returns.
FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

PRODUCT_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS a, y.product_id AS c, COUNT(*) AS k
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT p.a AS antecedent, p.c AS consequent, p.k AS both_orders, p.k / t.total AS support,
       p.k / na.n AS confidence, (p.k / na.n) / (nc.n / t.total) AS lift
FROM p JOIN n na ON na.product_id = p.a JOIN n nc ON nc.product_id = p.c, t
"""
