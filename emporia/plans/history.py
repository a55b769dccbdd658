"""Order history: current-state merges, type-2 status history and a
date-partitioned export.

Order snapshots are merged by id: the newest snapshot wins, newest meaning
the greatest ``updated_at`` and, among ties, the greatest status (NULL
lowest).  Merging is associative, commutative and idempotent, so batches may
arrive in any order and repeats change nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from emporia.plans.base import current_orders, normalised_status
from emporia.session import checkpoint_root
from emporia.tables import Tables

ORDER_COLUMNS = ("id", "customer_id", "status", "created_at", "updated_at")


def merge_snapshots(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-orders table after applying ``batch``: one row per id,
    the newest snapshot among the table's row and the batch's rows."""
    rows = batch.select(*ORDER_COLUMNS)
    if current is not None:
        rows = current.select(*ORDER_COLUMNS).unionByName(rows)
    return current_orders(rows)


# Orders per partition of a current-orders table.  Order ids grow over
# time, so a batch of recent snapshots touches few id ranges.
IDS_PER_PARTITION = 100_000
RANGE_COLUMN = "id_range"


def _with_range(df: DataFrame, ids_per_partition: int) -> DataFrame:
    return df.withColumn(RANGE_COLUMN, F.floor(F.col("id") / F.lit(ids_per_partition)).cast("bigint"))


def upsert_orders(
    spark: SparkSession, batch: DataFrame, table: str, ids_per_partition: int = IDS_PER_PARTITION
) -> None:
    """Merge ``batch`` into ``table`` by order id, creating it if absent.

    New ids are inserted and an id is updated only by a newer snapshot.
    The table is partitioned by id range; only the ranges the batch touches
    are read (partition pruning) and rewritten (dynamic partition
    overwrite), so a batch costs what it touches, not the whole table.  The
    merged ranges are first written to a staging table, so a failed merge
    leaves the table as it was; a repeated batch rewrites identical rows.
    """
    from emporia.sinks.tables import replace_partitions, table_exists

    newest = _with_range(current_orders(batch.select(*ORDER_COLUMNS)), ids_per_partition)
    if not table_exists(spark, table):
        replace_partitions(newest, table, RANGE_COLUMN)
        return
    newest = newest.persist()  # Read for the touched ranges and again for the merge.
    try:
        # One value per touched id range: a partition list, not data.
        touched = [r[0] for r in newest.select(RANGE_COLUMN).distinct().collect()]
        existing = spark.table(table).where(F.col(RANGE_COLUMN).isin(touched) | F.col(RANGE_COLUMN).isNull())
        replace_partitions(_with_range(merge_snapshots(existing, newest), ids_per_partition), table, RANGE_COLUMN)
    finally:
        newest.unpersist()


def current_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a current-orders table, without its partition column."""
    return spark.table(table).select(*ORDER_COLUMNS)


def order_status_history(shop_orders: DataFrame) -> DataFrame:
    """One validity interval per distinct (order, updated_at) snapshot."""
    snapshots = shop_orders.groupBy(F.col("id").alias("order_id"), F.col("updated_at").alias("valid_from")).agg(
        F.max(normalised_status(F.col("status"))).alias("status")
    )
    # Orders have a handful of snapshots; lead() streams through each order.
    nxt = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return snapshots.select(
        "order_id", "valid_from", "status", nxt.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def export_orders_by_day(shop_orders: DataFrame, path: str) -> DataFrame:
    """Write the newest snapshot of each order as Parquet partitioned by
    ``created_date`` (NULL dates in one partition), replacing ``path``, and
    return the rows read back.  Readers filtering on ``created_date`` only
    open the partitions in range."""
    current = current_orders(shop_orders).withColumn("created_date", F.to_date("created_at"))
    # Ranges of date and id give each task a run of days, so most days are one
    # file instead of one per task, while a busy day is split over tasks.
    current.repartitionByRange("created_date", "id").write.mode("overwrite").partitionBy("created_date").parquet(path)
    schema = StructType(list(current.schema.fields[:-1]) + [StructField("created_date", DateType(), True)])
    return shop_orders.sparkSession.read.schema(schema).parquet(path)


def run_path(spark: SparkSession, scope: str, name: str) -> str:
    """A stable output path for ``name`` below the shared checkpoint folder,
    one per application and scope, so a rerun replaces the previous output."""
    digest = hashlib.sha1(f"{spark.sparkContext.applicationId}|{scope}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/emporia-exports-{digest}/{name}"


def run_order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store table order_status_history, and return it."""
    from emporia.sinks.tables import replace_table, run_database

    table = f"{run_database(spark, scope=folder)}.order_status_history"
    replace_table(order_status_history(Tables(spark, folder).shop_orders), table, count=False)
    return spark.table(table)


def run_export_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Export current orders partitioned by creation date; return the rows."""
    return export_orders_by_day(Tables(spark, folder).shop_orders, run_path(spark, folder, "orders_by_day"))


# SQL (DuckDB) stating what each job returns.
_CURRENT = """
SELECT id, customer_id, status, created_at, updated_at FROM
  (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, status DESC NULLS LAST,
                                customer_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn FROM shop_orders)
WHERE rn = 1
"""

UPSERT_ORDERS_CURRENT_SQL = _CURRENT

EXPORT_ORDERS_BY_DAY_SQL = f"SELECT *, CAST(created_at AS DATE) AS created_date FROM ({_CURRENT})"

ORDER_STATUS_HISTORY_SQL = """
WITH s AS (SELECT id AS order_id, updated_at AS valid_from,
                  max(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g'))) AS status
           FROM shop_orders GROUP BY 1, 2)
SELECT order_id, valid_from, status, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) IS NULL AS is_current
FROM s
"""
