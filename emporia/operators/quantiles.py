"""Exact medians per group without collecting a group's values.

``percentile``-style aggregates keep every value of a group in one task's
memory, and a window per group sorts them all in one task.  Here the values
are first counted in ranges of equal width; the counts tell which range holds
the middle of a group, and only the distinct values of that range are ranked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(df: DataFrame, groups: list[str], value: str, width: float) -> DataFrame:
    """``groups`` with ``lower`` and ``upper``: the two middle non-NULL values,
    equal for an odd number of values.  NULL is a group; groups without values
    are absent.

    ``width`` changes only the work: one task ranks the distinct values of one
    range of that width, and one sorts the ranges of a group.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, F.floor(F.col(value) / width).alias("_range"), value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_n").alias("_rows"))
    whole = Window.partitionBy(*groups)
    upto = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_upto", F.sum("_rows").over(upto)).withColumn("_total", F.sum("_rows").over(whole))
    ranges = ranges.select(
        *(F.col(g).alias(f"_{g}") for g in groups),
        F.col("_range").alias("_middle"),
        (F.col("_upto") - F.col("_rows")).alias("_before"),
        "_upto",
        F.ceil(F.col("_total") / 2).alias("_low"),
        F.floor(F.col("_total") / 2 + 1).alias("_high"),
    ).where("_before < _high and _upto >= _low")
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups))
    running = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(ranges, same & (F.col("_range") == F.col("_middle")))
    ranked = ranked.withColumn("_rank", F.col("_before") + F.sum("_n").over(running))
    return ranked.groupBy(*groups).agg(
        F.min(F.when(F.col("_rank") >= F.col("_low"), F.col(value))).alias("lower"),
        F.min(F.when(F.col("_rank") >= F.col("_high"), F.col(value))).alias("upper"),
    )
