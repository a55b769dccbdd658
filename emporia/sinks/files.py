"""File sinks.

* ``write_json_arrays``: each output file is one JSON array of objects, NULL
  fields written.  Objects are encoded by ``to_json`` in the JVM; a per-
  partition pass only adds the brackets and commas, so no group of rows is
  ever collected.
* ``write_csv``: header, no index, values quoted when they hold the
  separator, a quote or a line break, with quotes doubled.
* ``write_avro``: Avro under an explicit writer schema.
* ``write_workbooks``: ``.xlsx`` workbooks written by executors, one per
  partition and at most ``MAX_SHEET_ROWS - 1`` data rows each.
* ``is_complete`` / ``skip_existing``: an output counts as finished only
  when its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.sources.files import is_plain_file, open_output, path_exists
from emporia.sources.readers import avro_format
from emporia.sources.workbook import MAX_SHEET_ROWS, write_workbook


def is_complete(path: str) -> bool:
    """True when ``path`` holds a finished Spark output or is a single file,
    which another program wrote and a job must not replace."""
    return is_plain_file(path) or path_exists(f"{path.rstrip('/')}/_SUCCESS")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; NULL and empty fields are empty.

    In a table of one column they are written as a quoted empty field, since
    readers skip blank lines and would lose the row.
    """
    empty = ""
    if len(df.columns) == 1:
        empty = '""'
        df = df.select(F.coalesce(df[df.columns[0]].cast("string"), F.lit("")).alias(df.columns[0]))
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", empty)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_avro(df: DataFrame, path: str, avro_schema: dict, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro with writer schema ``avro_schema`` (a record
    schema as a dict).  Columns are cast to the schema's types first."""
    casts = {"string": "string", "int": "int", "long": "bigint", "float": "float", "double": "double", "boolean": "boolean"}
    cols = []
    for field in avro_schema["fields"]:
        types = field["type"] if isinstance(field["type"], list) else [field["type"]]
        base = next(t for t in types if t != "null")
        cols.append(F.col(field["name"]).cast(casts[base]).alias(field["name"]))
    (
        df.select(*cols).write.mode(mode).format(avro_format(df.sparkSession))
        .option("avroSchema", json.dumps(avro_schema)).save(path)
    )


def _bracket(batches):
    first = True
    for batch in batches:
        lines = batch.column("j").to_pylist()
        if not lines:
            continue
        out = []
        for line in lines:
            out.append(("[" if first else ",") + line)
            first = False
        yield pa.record_batch([pa.array(out)], names=["value"])
    yield pa.record_batch([pa.array(["[]" if first else "]"])], names=["value"])


def write_json_arrays(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Each partition becomes one file holding a JSON array of objects."""
    objects = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    objects.mapInArrow(_bracket, "value string").write.mode(mode).text(path)


def _workbook_writer(path: str, header: list[str], max_rows: int, prefix: str):
    def write(batches):
        import itertools

        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        files, counts = [], []
        for index in itertools.count():
            chunk = itertools.islice(rows, max_rows)
            first = next(chunk, None)
            if first is None and files:
                break
            name = f"{path.rstrip('/')}/{prefix}{part:05d}-{index:03d}.xlsx"
            fs, inner, out = open_output(f"{name}.attempt-{attempt}")
            with out:
                n = write_workbook(out, header, itertools.chain([first], chunk) if first is not None else [])
            fs.move(inner, inner[: -len(f".attempt-{attempt}")])
            files.append(name)
            counts.append(n)
            if first is None:
                break
        yield pa.record_batch([pa.array(files), pa.array(counts, pa.int64())], names=["file", "rows"])

    return write


def write_workbooks(
    df: DataFrame, path: str, max_rows: int = MAX_SHEET_ROWS - 1, prefix: str = "part-", replace: bool = True
) -> list[tuple[str, int]]:
    """Write ``df`` as ``.xlsx`` workbooks named ``{prefix}NNNNN-NNN.xlsx``
    under ``path``, one or more per partition so no sheet exceeds the
    spreadsheet row limit.  With ``replace`` the folder's previous contents
    are replaced, otherwise the workbooks are added to it.

    Returns (file, rows) for every workbook written.  Each workbook is
    written under an attempt-specific name and renamed when complete, so a
    retried task never leaves a truncated file behind.
    """
    spark = df.sparkSession
    if replace:
        # Spark's own overwrite mode replaces the previous output folder.
        spark.createDataFrame([], "value string").write.mode("overwrite").text(path)
    writer = _workbook_writer(path, df.columns, max_rows, prefix)
    written = df.mapInArrow(writer, "file string, rows bigint").collect()
    return [(r.file, r.rows) for r in written]
