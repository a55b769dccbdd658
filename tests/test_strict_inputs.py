"""Inputs that must not be altered, lost or overwritten."""

import os

import pytest
from pyspark.sql import functions as F
from emporia.jobs.convert import convert_csv_to_parquet, convert_json_folder_to_csv
from emporia.sinks.files import is_complete, write_csv
from emporia.sources.readers import infer_text_types, read_csv, read_json_columns, read_json_records, read_parquet


@pytest.mark.parametrize(
    "fields,expected",
    [
        (["12", "-8", "0", None], "bigint"),
        (["9223372036854775807"], "bigint"),
        (["9223372036854775808"], "string"),
        (["12345678901234567890123"], "string"),
        (["00123", "7"], "string"),
        (["+5"], "string"),
        ([" 5"], "string"),
        (["1.5", "2", "-0.25"], "double"),
        (["0.000123456789012345"], "double"),
        (["1.2345678901234567"], "string"),
        (["1.5e3"], "string"),
        (["true", "false"], "boolean"),
        (["true", "FALSE"], "string"),
        (["F", "F"], "string"),
        (["12D", "3D"], "string"),
        (["2024-01-31 10:00:00", "2024-02-29T23:59:59.123456"], "timestamp_ntz"),
        (["2024-01"], "string"),
        (["2024-01-31"], "string"),
        (["2023-02-29 10:00:00"], "string"),
        (["2024-01-31 10:00:00.1234567"], "string"),
        ([None], "string"),
    ],
)
def test_types_fit_only_what_they_do_not_alter(spark, fields, expected):
    rows = spark.createDataFrame([(f,) for f in fields], "`a.b c` string")
    assert infer_text_types(rows)[0].dataType.simpleString() == expected


def test_conversions_keep_other_words_and_list_plain_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    os.makedirs(f"{tmp_dir}/out")
    with open(f"{tmp_dir}/in/words.csv", "w") as f:
        f.write("word,n\n#NA,1\n-nan,2\nNA,3\n")
    assert sorted(str(r.word) for r in convert_csv_to_parquet(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()) == ["#NA", "-nan", "None"]
    with open(f"{tmp_dir}/in/r0.json", "w") as f:
        f.write('[{"a": 1}]')
    with open(f"{tmp_dir}/in/r1.json", "w") as f:
        f.write('[{"a": 1}, {"a": 2}]')
    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/r0.csv", "w") as f:
        f.write("a\n1\n2\n3\n")
    assert sorted(tuple(r) for r in convert_json_folder_to_csv(spark, f"{tmp_dir}/in", f"{tmp_dir}/csv").collect()) == [("r0", 3), ("r1", 2)]


@pytest.mark.parametrize(
    "read,text",
    [(read_json_records, '[{"id": 1}, {"id": 2'), (read_json_columns, '{"id": {"0": 1, "1": 2}, "percent": {"0": 5')],
)
@pytest.mark.parametrize("schema", [None, "id long"])
def test_truncated_json_fails(spark, tmp_dir, read, text, schema):
    from pyspark.sql.types import _parse_datatype_string

    path = os.path.join(tmp_dir, "cut.json")  # Made-up file that ends in the middle.
    with open(path, "w") as f:
        f.write(text)
    with pytest.raises(Exception):
        read(spark, path, schema and _parse_datatype_string(schema)).collect()


def test_a_plain_file_counts_as_finished(tmp_dir):
    path = os.path.join(tmp_dir, "r0.csv")
    assert not is_complete(path)
    with open(path, "w") as f:
        f.write("a\n1\n")
    assert is_complete(path)


def test_empty_fields_of_one_column_keep_their_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "one")
    write_csv(spark.createDataFrame([("a",), (None,), ("b",)], "x string").coalesce(1), path)
    assert sorted(str(r.x) for r in read_csv(spark, path).collect()) == ["None", "a", "b"]


@pytest.mark.parametrize("units", [("ns", "us"), ("us", "ns"), ("ns", "ns")])
def test_parquet_files_may_differ_in_time_units(spark, tmp_dir, units):
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    times = [datetime.datetime(2024, 5, 6, 7, 8, k) for k in range(2)]
    for k, unit in enumerate(units):
        table = pa.table({"id": [k], "at": pa.array([times[k]], pa.timestamp(unit))})
        pq.write_table(table, os.path.join(tmp_dir, f"{k}.parquet"))
    assert [(r.id, r.at) for r in read_parquet(spark, tmp_dir).orderBy("id").collect()] == list(enumerate(times))
