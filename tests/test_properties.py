"""Properties: round trips keep every row, and the way rows are spread over
files or partitions does not change results."""

import string

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F
from emporia.plans.sales import daily_revenue
from emporia.sinks.files import write_csv, write_json_arrays
from emporia.sources.readers import read_json_records
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_partitioning_does_not_change_a_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    lines = spark.read.parquet(f"{folder}/order_lines.parquet")
    products = spark.read.parquet(f"{folder}/products.parquet")
    base = sorted(map(tuple, daily_revenue(orders, lines, products).collect()))
    shuffled = daily_revenue(orders.repartition(7, "customer_id"), lines.repartition(5, F.rand(3)), products.repartition(2))
    assert sorted(map(tuple, shuffled.collect())) == base
