"""File listing and cheap per-file probes.

Listing goes through Spark's ``binaryFile`` source with only the ``path``
column selected, so file contents are not read.  Probes (the header line of
a CSV, the first character of a JSON file) open each file on an executor
and read its first bytes only.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PROBE_BYTES = 1 << 16


def list_files(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> list[str]:
    """Files under ``paths`` (files, folders or patterns), sorted."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(paths if isinstance(paths, list) else [paths]).select("path")
    return sorted(r.path for r in listing.collect())


def local_path(path: str) -> str:
    """Path string usable by a file system client (``file:`` prefix removed)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def file_system(path: str):
    """The file system of ``path`` and the path within it."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        # Spark names the same store s3a that pyarrow knows as s3.
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), local_path(path)


def open_input(path: str):
    filesystem, inner = file_system(path)
    return filesystem.open_input_stream(inner)


def open_random_access(path: str):
    filesystem, inner = file_system(path)
    return filesystem.open_input_file(inner)


def open_output(path: str):
    filesystem, inner = file_system(path)
    filesystem.create_dir(os.path.dirname(inner), recursive=True)
    return filesystem, inner, filesystem.open_output_stream(inner)


def path_exists(path: str) -> bool:
    filesystem, inner = file_system(path)
    return filesystem.get_file_info(inner).type.name != "NotFound"


def is_plain_file(path: str) -> bool:
    filesystem, inner = file_system(path)
    return filesystem.get_file_info(inner).is_file


def _probe(batches):
    for batch in batches:
        out_path, first_line, first_char = [], [], []
        for p in batch.column("path").to_pylist():
            with open_input(p) as f:
                head = f.read(_PROBE_BYTES)
            text = head.decode("utf-8", errors="replace").lstrip("﻿")
            line = text.split("\n", 1)[0].rstrip("\r")
            stripped = text.lstrip()
            out_path.append(p)
            first_line.append(line)
            first_char.append(stripped[:1])
        yield pa.record_batch(
            [pa.array(out_path), pa.array(first_line), pa.array(first_char)],
            names=["path", "first_line", "first_char"],
        )


def probe_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, first_line, first_char) for each file, read on executors."""
    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    return listing.mapInArrow(_probe, "path string, first_line string, first_char string")


def stem_of(path_col: F.Column) -> F.Column:
    """File name without folder and last suffix."""
    name = F.element_at(F.split(path_col, "/"), -1)
    return F.regexp_replace(name, r"\.[^.]*$", "")
