"""emporia: batch analytics for e-commerce data on Apache Spark.

The package loads raw shop exports (CSV, JSON, Parquet, Avro and spreadsheet
workbooks) into typed tables, converts between those formats, and builds
reporting tables ("marts") and analytics over orders, order lines, payments,
reviews, products and login attempts.  Every job is a Spark DataFrame plan:
work is partitioned and shuffled by Spark, and Python runs on executors only
where Spark has no reader or writer (workbooks).

Modules
-------
functions   Column expressions shared by the plans (time, text, money, keys).
operators   Reusable multi-step DataFrame operators (latest row per key,
            bucketed sessionisation and as-of lookups, distributed ranking,
            connected components, basket pairs).
sources     Readers: CSV, JSON in two layouts, Parquet, Avro, workbooks,
            routing of a folder to tables, dispatch by suffix, JDBC.
sinks       Writers: catalog tables with replace / create-once semantics,
            files, workbooks, JSON arrays, JDBC.
plans       The queries themselves, one function per report.
jobs        Load, conversion, replication and mart-building jobs.
streaming   Structured Streaming versions of the login and order jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

from emporia.session import build_session, scratch_path

# Functions that run on executors (file probes, JSON array and workbook
# writers, workbook decoding) are shipped with their code, so executors
# need PySpark and pyarrow but not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["build_session", "scratch_path"]
