"""Access to the raw shop tables stored as Parquet files in one folder.

Each table lives at ``{folder}/{name}.parquet``.  Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw exports of the shop, as its load jobs receive them.
SHOP_TABLES = (
    "shoppers",
    "shopper_records",
    "login_attempts",
    "shop_orders",
    "status_changes",
    "order_lines",
    "payments",
    "reviews",
    "products",
    "product_categories",
    "suppliers",
    "coupons",
)


class Tables:
    """Lazy reader for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
