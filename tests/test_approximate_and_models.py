"""Approximate reports within their stated error, and the models' outputs
and quality on held-out data."""

import os
from pyspark.sql import functions as F

from emporia.plans import baskets, logins, sales
from emporia.plans.base import priced_lines


def test_daily_distinct_estimate_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    est = {r.day: r.customers_estimate for r in logins.run_approx_daily_distinct_customers(spark, folder).collect()}
    la = spark.read.parquet(os.path.join(folder, "login_attempts.parquet")).where("customer_id IS NOT NULL AND attempted_at IS NOT NULL")
    exact = {r.day: r.n for r in la.groupBy(F.to_date(F.timestamp_millis("attempted_at")).alias("day")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.p: r.value for r in sales.run_approx_order_value_quantiles(spark, folder).collect()}
    lines = priced_lines(spark.read.parquet(f"{folder}/order_lines.parquet"), spark.read.parquet(f"{folder}/products.parquet"))
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").select(F.col("id").alias("order_id")).distinct()
    values = sorted(float(r.g) for r in lines.join(orders, "order_id").groupBy("order_id").agg(F.sum("revenue").alias("g")).collect())
    n = len(values)
    for p, v in got.items():
        assert v in values
        lo = 1 + sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n + 0.01 * n and hi >= p * n - 0.01 * n


def test_heavy_hitters_are_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.customer_id: r.attempts_estimate for r in logins.run_heavy_hitter_customers(spark, folder).collect()}
    la = spark.read.parquet(os.path.join(folder, "login_attempts.parquet"))
    n = la.count()
    exact = {r.customer_id: r["count"] for r in la.where("customer_id IS NOT NULL").groupBy("customer_id").count().collect()}
    assert set(got) == {c for c, k in exact.items() if k >= 0.01 * n}
    assert all(got[c] == exact[c] for c in got)


def test_components_cover_every_sold_product(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    comps = baskets.run_copurchase_components(spark, folder)
    sold = spark.read.parquet(os.path.join(folder, "order_lines.parquet")).select("product_id").distinct().count()
    assert comps.count() == sold
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"), F.max("component_size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0
