"""Tables written to the shared scratch folder between steps of an operator.

A written table cuts lineage: a lost executor re-reads it instead of
repeating the steps before it, and values that depend on how rows were
partitioned stay as they were written.  The files stay below
``spark.checkpoint.dir`` until that folder is cleaned, because the frames
returned by the operators still read them.
"""

from __future__ import annotations

import sys
import types

from pyspark.sql import DataFrame

from emporia.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and reread."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker.

    Functions reach executors with a copy of their module, so a module's own
    globals are new in every task; what is costly to load is kept here.
    """
    name = "_emporia_worker_state"
    if name not in sys.modules:
        sys.modules[name] = types.ModuleType(name)
        sys.modules[name].state = {}
    return sys.modules[name].state
