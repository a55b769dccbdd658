"""Streaming jobs.

``login_daypart_counts_stream``
    Maintains the login summary (day of month x part of day) from a stream
    of login attempts.  The state has one row per (day, part of day), at
    most 31 x 5, so no watermark is needed and late rows always count.
    Each micro-batch replaces the live table with the complete result.

``failed_login_alerts_stream``
    Counts failed attempts per customer and ten-minute window.  A watermark
    four days behind the newest event bounds the state while still
    counting rows that arrive up to three days late; exact repeats are
    dropped within the watermark.  Updated windows with five or more
    failures are merged into the alerts table by key.

``orders_upsert_stream``
    Merges each micro-batch of order snapshots into the current-orders
    table (newest snapshot per id wins), so replays change nothing.

``login_ingest_stream``
    Appends newly arrived login JSON files to the history table exactly
    once: a ledger of ingested files knows them by their content.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporia.functions import epoch_millis_to_timestamp
from emporia.functions.time import EPOCH_NTZ
from emporia.plans.history import upsert_orders
from emporia.plans.marts import login_attempts_summary
from emporia.sinks.tables import replace_partitions, replace_table, table_exists

LATE_TOLERANCE = "4 days"
ALERT_WINDOW = "10 minutes"
ALERT_FAILURES = 5
ALERT_DAY = "alert_day"


def alerts_table(spark: SparkSession, table: str) -> DataFrame:
    """The alerts, without the table's partition column."""
    return spark.table(table).select("customer_id", "window_start", "failures")


def _file_stream(spark: SparkSession, path: str, schema, fmt: str, max_files: int, **options) -> DataFrame:
    # Files count by their arrival, however old their time stamp is.
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", "36500d")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def login_daypart_counts_stream(
    spark: SparkSession, source: str, schema, table: str, checkpoint: str, fmt: str = "parquet", max_files: int = 1
) -> StreamingQuery:
    attempts = _file_stream(spark, source, schema, fmt, max_files).select(
        "login_successful", epoch_millis_to_timestamp("attempted_at").alias("attempted_at")
    )
    # Sorting after an aggregation is allowed in complete mode.
    summary = login_attempts_summary(attempts)

    def write(batch: DataFrame, _epoch: int) -> None:
        replace_table(batch, table, count=False)

    return (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint).foreachBatch(write).start()
    )


def failed_login_alerts_stream(
    spark: SparkSession, source: str, schema, table: str, checkpoint: str, fmt: str = "parquet", max_files: int = 1
) -> StreamingQuery:
    rows = _file_stream(spark, source, schema, fmt, max_files)
    rows = rows.where(F.col("attempted_at").isNotNull() & F.col("customer_id").isNotNull())
    # Event time as an absolute instant for the watermark; the reported
    # window start is converted back to a zoneless timestamp below.
    rows = rows.withColumn("event_time", F.timestamp_millis("attempted_at"))
    distinct = rows.withWatermark("event_time", LATE_TOLERANCE).dropDuplicates(
        [*schema.fieldNames(), "event_time"]
    )
    failures = distinct.where(F.col("login_successful") == F.lit(False))
    counts = failures.groupBy("customer_id", F.window("event_time", ALERT_WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    alerts = counts.where(F.col("failures") >= ALERT_FAILURES).select(
        "customer_id",
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), F.expr(EPOCH_NTZ)).alias("window_start"),
        "failures",
    )

    def write(batch: DataFrame, _epoch: int) -> None:
        # Updated windows lie within the watermark, so a batch touches the
        # alert days of the last few days only; just those are rewritten.
        spark_ = batch.sparkSession
        # Kept while in use: each further use would run the stateful plan again.
        updates = batch.withColumn(ALERT_DAY, F.to_date("window_start")).persist()
        try:
            merged = updates
            if table_exists(spark_, table):
                days = [r[0] for r in updates.select(ALERT_DAY).distinct().collect()]
                kept = spark_.table(table).where(F.col(ALERT_DAY).isin(days)).join(
                    updates.select("customer_id", "window_start"), ["customer_id", "window_start"], "left_anti"
                )
                merged = kept.unionByName(updates)
            replace_partitions(merged, table, ALERT_DAY)
        finally:
            updates.unpersist()

    return alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).start()


def orders_upsert_stream(
    spark: SparkSession, source: str, schema, table: str, checkpoint: str, fmt: str = "parquet", max_files: int = 1
) -> StreamingQuery:
    snapshots = _file_stream(spark, source, schema, fmt, max_files)

    def write(batch: DataFrame, _epoch: int) -> None:
        upsert_orders(batch.sparkSession, batch, table)

    return snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def _new_files(spark: SparkSession, paths: list[str], ledger: str) -> DataFrame:
    """Those of ``paths`` whose content no earlier file had: (source_file, file_digest)."""
    # Paths of rows are encoded as addresses; readers take them as they are.
    contents = spark.read.format("binaryFile").load([unquote(p) for p in paths])
    digests = contents.select(F.col("_metadata.file_path").alias("source_file"), F.sha2("content", 256).alias("file_digest"))
    files = digests.groupBy("file_digest").agg(F.min("source_file").alias("source_file"))
    if table_exists(spark, ledger):
        files = files.join(spark.table(ledger), "file_digest", "left_anti")
    return files.select("source_file", "file_digest")


def login_ingest_stream(
    spark: SparkSession, landing: str, schema, table: str, checkpoint: str, max_files: int = 4
) -> StreamingQuery:
    """Append JSON record files arriving in ``landing`` to ``table``.

    A file is known by its content: ``{table}_files`` lists the digest, path and time
    of every ingested file, so a copy under another name or a run with a new
    checkpoint adds nothing.  Each file is one partition of ``table``; when a batch
    is repeated after a failure, it writes the same partitions again.
    """
    files = _file_stream(spark, landing, schema, "json", max_files, multiLine=True)
    rows = files.select(
        "id", "customer_id", "login_successful",
        epoch_millis_to_timestamp("attempted_at").alias("attempted_at"),
        F.col("_metadata.file_path").alias("source_file"),
    )

    def write(batch: DataFrame, _epoch: int) -> None:
        spark_, ledger = batch.sparkSession, f"{table}_files"
        paths = [r.source_file for r in batch.select("source_file").distinct().collect()]
        if not paths:
            return
        new = spark_.createDataFrame(_new_files(spark_, paths, ledger).collect(), "source_file string, file_digest string")
        if new.isEmpty():
            return
        # At most ``max_files`` rows.
        replace_partitions(batch.join(F.broadcast(new), "source_file"), table, "file_digest")
        new.withColumn("ingested_at", F.current_timestamp()).write.mode("append").saveAsTable(ledger)

    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()
