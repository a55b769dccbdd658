"""Format conversion jobs over folders of files.

Each input file becomes one output of the same stem.  Outputs that are
already complete (their ``_SUCCESS`` marker exists) are skipped where the
job says so; the conversions of different files are independent Spark jobs
and are submitted concurrently from a small thread pool, each reading and
writing in parallel on the cluster.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporia.functions.text import CONVERSION_TOKENS
from emporia.schemas import PAYMENTS_AVRO
from emporia.sinks.files import is_complete, write_avro, write_csv, write_json_arrays, write_parquet, write_workbooks
from emporia.sources.excel import read_workbooks
from emporia.sources.files import list_files
from emporia.sources.readers import avro_format, infer_text_types, read_csv, read_csv_inferred, read_csv_text, read_json_any

CONCURRENT_JOBS = 4


def _stem(path: str) -> str:
    name = os.path.basename(path.rstrip("/"))
    return name.rsplit(".", 1)[0] if "." in name else name


def _each(inputs: list[str], work) -> list:
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        return list(pool.map(work, inputs))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def convert_csv_to_parquet(spark: SparkSession, inputs: str | list[str], output_dir: str) -> DataFrame:
    """Each CSV to ``{output_dir}/{stem}.parquet`` with inferred types,
    skipping complete outputs; returns the rows of all outputs."""
    files = list_files(spark, inputs, glob="*.csv")

    def convert(path: str) -> str:
        out = f"{output_dir.rstrip('/')}/{_stem(path)}.parquet"
        if not is_complete(out):
            write_parquet(read_csv_inferred(spark, path, CONVERSION_TOKENS), out)
        return out

    outputs = _each(files, convert)
    return _union([spark.read.parquet(o) for o in outputs])


def convert_csv_to_avro(
    spark: SparkSession, inputs: str | list[str], output_dir: str, avro_schema: dict = PAYMENTS_AVRO
) -> DataFrame:
    """Each CSV to ``{output_dir}/{stem}.avro`` under ``avro_schema``,
    skipping complete outputs; returns the rows of all outputs."""
    files = list_files(spark, inputs, glob="*.csv")

    def convert(path: str) -> str:
        out = f"{output_dir.rstrip('/')}/{_stem(path)}.avro"
        if not is_complete(out):
            write_avro(read_csv(spark, path, tokens=CONVERSION_TOKENS), out, avro_schema)
        return out

    outputs = _each(files, convert)
    fmt = avro_format(spark)
    return _union([spark.read.format(fmt).load(o) for o in outputs])


def convert_csv_to_json(spark: SparkSession, inputs: str | list[str], output_dir: str) -> DataFrame:
    """Each CSV to ``{output_dir}/{stem}.json``: JSON arrays of objects in
    which every value is the field's text; outputs are overwritten.
    Returns the objects read back."""
    files = list_files(spark, inputs, glob="*.csv")

    def convert(path: str) -> tuple[str, list[str]]:
        out = f"{output_dir.rstrip('/')}/{_stem(path)}.json"
        df = read_csv_text(spark, path)
        write_json_arrays(df, out)
        return out, df.columns

    outputs = _each(files, convert)
    # Read back as text in the header's column order.
    return _union([
        spark.read.schema(StructType([StructField(c, StringType()) for c in cols])).option("multiLine", True).json(o)
        for o, cols in outputs
    ])


def convert_csv_to_excel(spark: SparkSession, inputs: str | list[str], output_dir: str) -> DataFrame:
    """Each CSV to workbooks under ``{output_dir}/{stem}.xlsx/`` with
    inferred types; outputs are overwritten.  Returns the rows read back."""
    files = list_files(spark, inputs, glob="*.csv")

    def convert(path: str) -> tuple[str, StructType]:
        out = f"{output_dir.rstrip('/')}/{_stem(path)}.xlsx"
        df = read_csv(spark, path)
        schema = infer_text_types(df)
        write_workbooks(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), out)
        return out, schema

    outputs = _each(files, convert)
    # Spreadsheets do not tell whole numbers from decimals; the types
    # inferred from the CSV are applied when reading back.
    return _union([read_workbooks(spark, o, schema) for o, schema in outputs])


def convert_json_folder_to_csv(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Each ``*.json`` of ``input_dir`` to ``{output_dir}/{stem}.csv``,
    skipping stems whose CSV is complete.  Files may differ in schema and
    layout.  Returns (stem, rows) for every CSV in the output folder."""
    files = list_files(spark, input_dir, glob="*.json")

    def convert(path: str) -> None:
        out = f"{output_dir.rstrip('/')}/{_stem(path)}.csv"
        if not is_complete(out):
            write_csv(read_json_any(spark, path), out)

    _each(files, convert)
    # A finished output is a folder with a marker, which listings skip, or a plain file.
    parts = list_files(spark, output_dir, glob="*.csv")
    folders = ((p, os.path.dirname(p)) for p in parts)
    outputs = sorted(p for p in {d if d.endswith(".csv") else p for p, d in folders} if is_complete(p))
    counts = [
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(p)
        .select(F.lit(_stem(p)).alias("stem")).groupBy("stem").agg(F.count(F.lit(1)).alias("rows"))
        for p in outputs
    ]
    stems = spark.createDataFrame([(_stem(p),) for p in outputs], "stem string")
    if not counts:
        return stems.withColumn("rows", F.lit(0).cast("bigint"))
    return stems.join(_union(counts), "stem", "left").select("stem", F.coalesce("rows", F.lit(0)).alias("rows"))
