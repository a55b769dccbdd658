"""Catalog table sinks with the warehouse's refresh semantics.

* ``replace_table``: full refresh of rows and schema.  The new contents are
  written to a staging table first and put in place only after the write
  succeeded.  A failure at any step leaves the previous table, or leaves it
  where the next refresh or ``restore_table`` finds it.
* ``materialize_once``: create a table from a query result unless it
  already exists; an existing table keeps its contents.
* ``create_table``: create an empty typed table unless it exists.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporia.session import scratch_path

_DATABASES: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def run_database(spark: SparkSession, scope: str = "default") -> str:
    """A database for this application and scope, stored below the shared
    checkpoint folder.  The same scope in the same application gives the
    same database, so create-once tables behave as in a warehouse."""
    key = (spark.sparkContext.applicationId, scope)
    with _LOCK:
        name = _DATABASES.get(key)
        if name is None:
            digest = hashlib.sha1(scope.encode()).hexdigest()[:8]
            name = f"emporia_{digest}_{uuid.uuid4().hex[:8]}"
            location = scratch_path(spark, f"db-{name}")
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
            _DATABASES[key] = name
    return name


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type


def restore_table(spark: SparkSession, name: str) -> None:
    """Bring back the previous contents of ``name`` if a job ended between taking
    them away and putting the new ones in place."""
    if not table_exists(spark, name) and table_exists(spark, f"{name}__previous"):
        spark.sql(f"ALTER TABLE {name}__previous RENAME TO {name}")


def _put_in_place(spark: SparkSession, staging: str, name: str, partitioned: bool) -> None:
    """Make ``staging`` the table ``name``.

    If only the rows change, the table's location is switched in one step of the
    catalog, so that readers find either all old or all new rows.  A new schema or
    partitions take two renames; the old table stays until both are done.
    """
    if table_exists(spark, name):
        kept = spark.catalog.listColumns(name)
        if not partitioned and spark.table(staging).schema == spark.table(name).schema and not any(c.isPartition for c in kept):
            new, old = _location(spark, staging), _location(spark, name)
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
            # The staging table takes the old files with it.
            spark.sql(f"ALTER TABLE {staging} SET LOCATION '{old}'")
            spark.sql(f"DROP TABLE {staging}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {name}__previous")
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}__previous")
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        if partitioned:
            # Renaming moves the files; the catalog's partition entries are
            # rebuilt from the new location.
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception:
        restore_table(spark, name)
        raise
    spark.sql(f"DROP TABLE IF EXISTS {name}__previous")


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None, count: bool = True) -> int | None:
    """Replace table ``name`` with the rows and schema of ``df``.

    Returns the number of rows in the new table (None when ``count`` is
    false, which saves a scan).  The write goes to a staging table; only a
    completed write is swapped in.
    """
    spark = df.sparkSession
    restore_table(spark, name)
    db, _, table = name.rpartition(".")
    staging = f"{db + '.' if db else ''}{table}__staging_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(staging)
    except Exception:
        if table_exists(spark, staging):
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    _put_in_place(spark, staging, name, partitioned=bool(partition_by))
    return spark.table(name).count() if count else None


def replace_partitions(df: DataFrame, name: str, partition_by: str, values: list[str] | None = None) -> None:
    """Replace, in table ``name`` (partitioned by ``partition_by``), exactly
    the partitions that rows of ``df`` fall into; other partitions stay.

    ``values`` names partitions that ``df`` stands for as a whole: those of
    them without rows are dropped.

    ``df`` may read the table itself: it is written to a staging table
    first, so a failed write leaves the table as it was, and then inserted
    with dynamic partition overwrite.  The table is created if absent.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        # Few files per partition; a large one is still written by many tasks.
        replace_table(df.hint("rebalance", partition_by), name, partition_by=[partition_by], count=False)
        return
    columns = spark.table(name).columns
    staging = f"{name}__stage_{uuid.uuid4().hex[:8]}"
    replace_table(df, staging, count=False)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    # Dynamic mode replaces only the partitions present in the written rows.
    spark.conf.set(key, "dynamic")
    try:
        staged = spark.table(staging).select(*columns)
        staged.hint("rebalance", partition_by).write.insertInto(name, overwrite=True)
        if values:
            filled = {str(r[0]) for r in staged.select(partition_by).distinct().collect()}
            for value in sorted(set(values) - filled):
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_by} = '{value}')")
    finally:
        spark.conf.set(key, previous)
        spark.sql(f"DROP TABLE IF EXISTS {staging}")


def materialize_once(df: DataFrame, name: str, refresh: bool = False) -> bool:
    """Store ``df`` as table ``name`` unless the table exists.

    Returns True when this call wrote the table.  ``refresh=True`` replaces
    an existing table instead.
    """
    spark = df.sparkSession
    if refresh:
        replace_table(df, name)
        return True
    if table_exists(spark, name):
        return False
    df.write.mode("ignore").format("parquet").saveAsTable(name)
    return True


def create_table(spark: SparkSession, name: str, schema: StructType) -> bool:
    """Create an empty Parquet table with ``schema`` unless it exists.
    Returns True when it was created."""
    if table_exists(spark, name):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").format("parquet").saveAsTable(name)
    return True
