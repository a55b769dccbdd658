"""Readers for the shop's export formats.

Every reader returns a lazy DataFrame.  Text formats are read as strings
first and typed by explicit casts, so missing-value tokens, leading zeros
and blanks are handled by rule rather than by a reader's guesses.

Files that cannot be split (multi-line CSV, JSON documents, workbooks) are
read one task per file; parallelism comes from the number of files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from emporia.functions import MISSING_TOKENS, null_missing_tokens
from emporia.sources.files import list_files, probe_files

# Field names that older exports use for a column, mapped to the name the
# warehouse uses.
FIELD_ALIASES = {"login_success": "login_successful"}

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )


def _cast_all(df: DataFrame, schema: StructType | None) -> DataFrame:
    if schema is None:
        return df
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, paths: str | list[str], empty_as: str | None = "") -> DataFrame:
    """CSV with a header, every field as text exactly as written.

    Empty fields become ``empty_as`` (the empty string by default).
    """
    df = _csv_reader(spark).csv(paths)
    if empty_as is not None:
        df = df.fillna(empty_as)
    return df


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """CSV with a header; missing-value ``tokens`` become NULL, then columns
    are cast to ``schema`` when given.  Files whose headers differ are read
    separately and aligned by column name."""
    files = list_files(spark, paths)
    headers = probe_files(spark, files).select("path", "first_line").collect()
    groups: dict[str, list[str]] = {}
    for row in headers:
        groups.setdefault(row.first_line, []).append(row.path)
    parts = []
    for _, group in sorted(groups.items()):
        df = _csv_reader(spark).csv(group)
        df = df.select(*[null_missing_tokens(c, tokens).alias(c) for c in df.columns])
        parts.append(df)
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return _cast_all(merged, schema)


def _fitting(c: Column) -> dict[str, Column]:
    """For each type, whether a field can have it without being altered.

    Numbers are plain digits without extra leading zeros, so that codes such as
    00123, 12D or 1e5 stay text, within 64 bits or, with decimals, the 15 digits
    that a double always keeps.  Times are complete and at most as fine as
    microseconds; 2024-01 is no time.
    """
    number = r"^-?(0|[1-9]\d*)"
    digits = F.length(F.regexp_replace(F.regexp_replace(c, r"[-.]", ""), "^0+", ""))
    time = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$"
    return {
        "bigint": c.rlike(number + "$") & (c.try_cast("bigint").cast("string") == c),
        "double": c.rlike(number + r"(\.\d+)?$") & (digits <= 15),
        "boolean": c.isin("true", "false"),
        "timestamp_ntz": c.rlike(time) & c.try_cast("timestamp_ntz").isNotNull(),
    }


def infer_text_types(df: DataFrame) -> StructType:
    """The first type per text column that all its non-NULL fields fit: bigint,
    double, boolean, timestamp (zoneless), else string.  No value changes: only
    its notation may, as in 1.50 read as 1.5.  One aggregation over the data."""
    checks = {
        (k, kind): F.min(F.coalesce(fits, F.lit(False)) | field.isNull())
        for k, field in enumerate(F.col(f"`{c}`") for c in df.columns)
        for kind, fits in _fitting(field).items()
    }
    filled = [F.max(F.col(f"`{c}`").isNotNull()).alias(f"filled_{k}") for k, c in enumerate(df.columns)]
    row = df.agg(*filled, *(check.alias(f"{kind}_{k}") for (k, kind), check in checks.items())).first()
    fields = []
    for k, c in enumerate(df.columns):
        kinds = [kind for (j, kind) in checks if j == k and row[f"filled_{k}"] and row[f"{kind}_{k}"]]
        fields.append(StructField(c, _type(kinds[0] if kinds else "string"), True))
    return StructType(fields)


def _type(name: str) -> DataType:
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(name)


def read_csv_inferred(spark: SparkSession, paths: str | list[str], tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """CSV with tokens as NULL and column types inferred from the values."""
    df = read_csv(spark, paths, None, tokens)
    return _cast_all(df, infer_text_types(df))


def _rename_aliases(df: DataFrame) -> DataFrame:
    for old, new in FIELD_ALIASES.items():
        if old in df.columns:
            if new in df.columns:
                df = df.withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
            else:
                df = df.withColumnRenamed(old, new)
    return df


def _with_aliases(schema: StructType) -> StructType:
    fields = list(schema.fields)
    for old, new in FIELD_ALIASES.items():
        for f in schema.fields:
            if f.name == new and old not in schema.fieldNames():
                fields.append(StructField(old, f.dataType, True))
    return StructType(fields)


def read_json_records(spark: SparkSession, paths: str | list[str], schema: StructType | None = None) -> DataFrame:
    """JSON files holding an array of objects, one row per object.

    A file that is cut off or isn't JSON raises an error when it is read.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(_with_aliases(schema))
    df = _rename_aliases(reader.json(paths))
    return _cast_all(df, schema)


def read_json_columns(spark: SparkSession, paths: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Column-oriented JSON files, ``{column: {row label: value}}``.

    Values with the same label form one row; a label missing under a column
    gives NULL there.  Labels align values only within one file.  Without a
    schema every value is read as text.
    """
    if schema is not None:
        read_schema = StructType([StructField(f.name, MapType(StringType(), f.dataType), True) for f in _with_aliases(schema).fields])
        raw = spark.read.option("multiLine", True).option("mode", "FAILFAST").schema(read_schema).json(paths)
        columns = read_schema.fieldNames()
        maps = raw
    else:
        text = spark.read.option("wholetext", True).text(paths)
        maps_col = F.from_json("value", MapType(StringType(), MapType(StringType(), StringType())), {"mode": "FAILFAST"})
        parsed = text.select(maps_col.alias("m"))
        keys = sorted({k for r in parsed.select(F.explode(F.map_keys("m")).alias("k")).distinct().collect() for k in [r.k]})
        maps = parsed.select(*[F.col("m")[k].alias(k) for k in keys])
        columns = keys
    # Merge the column maps by label in one pass (map_zip_with indexes the
    # keys), then explode once: one row per label.  Looking each label up
    # in every map would scan the maps once per row.
    types = {f.name: f.dataType.valueType for f in maps.schema.fields if f.name in columns}
    filled = [F.coalesce(F.col(c), F.create_map().cast(MapType(StringType(), types[c]))) for c in columns]
    merged = F.transform_values(filled[0], lambda _k, v: F.struct(v.alias(columns[0])))
    for i, c in enumerate(columns[1:], start=1):
        merged = F.map_zip_with(merged, filled[i], _append_field(columns[:i], c))
    out = maps.select(F.explode(merged).alias("_label", "_row")).select(
        *[F.col("_row")[c].alias(c) for c in columns]
    )
    return _cast_all(_rename_aliases(out), schema)


def _append_field(done: list[str], name: str):
    def merge(_key, acc, value):
        return F.struct(*[acc[d].alias(d) for d in done], value.alias(name))

    return merge


def read_json_any(spark: SparkSession, paths: str | list[str], schema: StructType | None = None) -> DataFrame:
    """JSON files in either layout, decided per file: an array of records
    (first character ``[``) or a column-oriented object (``{``)."""
    files = list_files(spark, paths)
    kinds = probe_files(spark, files).select("path", "first_char").collect()
    records = [r.path for r in kinds if r.first_char == "["]
    columnar = [r.path for r in kinds if r.first_char == "{"]
    other = [r.path for r in kinds if r.first_char not in ("[", "{")]
    if other:
        raise ValueError(f"not a JSON array or object: {other[:3]}")
    parts = []
    if records:
        parts.append(read_json_records(spark, records, schema))
    if columnar:
        parts.append(read_json_columns(spark, columnar, schema))
    if not parts:
        raise ValueError("no JSON files found")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _footers(batches):
    """Timestamp columns with nanosecond precision of each Parquet file."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from emporia.sources.files import open_random_access

    for batch in batches:
        paths, found = batch.column("path").to_pylist(), []
        for path in paths:
            with open_random_access(path) as f:
                schema = pq.read_schema(f)
            found.append([x.name for x in schema if pa.types.is_timestamp(x.type) and x.type.unit == "ns"])
        yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(found, pa.list_(pa.string()))], names=["path", "nanos"])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its embedded schema.

    Spark rejects nanosecond timestamps; such columns are read as integers
    and converted to zoneless microsecond timestamps (sub-microsecond
    digits truncated).  Files may differ in their time units: every footer is
    read, and files of equal units are read together.
    """
    files = list_files(spark, path, glob="*.parquet") or list_files(spark, path)
    footers = spark.createDataFrame([(f,) for f in files], "path string").mapInArrow(_footers, "path string, nanos array<string>")
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in footers.collect():
        groups.setdefault(tuple(sorted(row.nanos)), []).append(row.path)
    if len(groups) == 1:
        return _read_parquet_units(spark, [path], next(iter(groups)))
    base = {} if path in files else {"basePath": path}
    parts = [_read_parquet_units(spark, some, nanos, **base) for nanos, some in sorted(groups.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_parquet_units(spark: SparkSession, paths: list[str], nanos: tuple[str, ...], **options: str) -> DataFrame:
    """Parquet files that all store the columns ``nanos`` in nanoseconds."""
    if not nanos:
        return spark.read.options(**options).parquet(*paths)
    key = "spark.sql.legacy.parquet.nanosAsLong"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        df = spark.read.options(**options).parquet(*paths)
        # Resolve the scan while the setting is on.
        df = df.select(*df.columns)
        df.schema
    finally:
        spark.conf.set(key, previous)
    from emporia.functions.time import EPOCH_NTZ

    return df.select(*[
        F.timestamp_add("MICROSECOND", F.call_function("div", F.col(c), F.lit(1000)), F.expr(EPOCH_NTZ)).alias(c)
        if c in nanos else F.col(c)
        for c in df.columns
    ])


def read_avro(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Avro container files with their writer schema."""
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as exc:  # the short name needs the module registered
            last = exc
            if "Failed to find data source" not in str(exc):
                raise
    raise last


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name this installation accepts."""
    for fmt in AVRO_FORMATS:
        try:
            spark.read.format(fmt).schema("x int").load([])
            return fmt
        except Exception as exc:
            if "Failed to find data source" not in str(exc):
                return fmt
    return AVRO_FORMATS[-1]
