"""Readers, writers and table sinks on small files with awkward content."""

import datetime as dt
import io
import json
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from emporia.jobs.convert import convert_json_folder_to_csv
from emporia.sinks.files import write_csv, write_json_arrays
from emporia.sinks.tables import materialize_once, replace_table, restore_table, run_database
from emporia.sources.readers import  read_csv_text, read_json_columns, read_parquet


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_text_keeps_fields(spark, tmp_dir):
    write(f"{tmp_dir}/t.csv", "a,b,c\n1,,NA\n")
    assert [tuple(r) for r in read_csv_text(spark, f"{tmp_dir}/t.csv").collect()] == [("1", "", "NA")]


def test_json_columns_align_by_label(spark, tmp_dir):
    write(f"{tmp_dir}/c.json", '{"id":{"0":1,"1":2,"10":3},"pct":{"1":20,"0":10}}')
    got = sorted(tuple(r) for r in read_json_columns(spark, f"{tmp_dir}/c.json").collect())
    assert got == [("1", "10"), ("2", "20"), ("3", None)]


def test_parquet_nanoseconds_become_microseconds(spark, tmp_dir):
    t = pa.table({"id": [1, 2], "at": pa.array([1_700_000_000_123_456_789, None], pa.timestamp("ns"))})
    os.makedirs(f"{tmp_dir}/p")
    pq.write_table(t, f"{tmp_dir}/p/part-0.parquet")
    got = [tuple(r) for r in read_parquet(spark, f"{tmp_dir}/p").orderBy("id").collect()]
    assert got == [(1, dt.datetime(2023, 11, 14, 22, 13, 20, 123456)), (2, None)]


def _shared_string_workbook():
    """A workbook with shared strings, a skipped cell and a second sheet."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>id</t></si><si><t>name</t></si><si><t>Toys</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>2</v></c></row>'
                   '<row r="3"><c r="A3"><v>2</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{ns}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_replace_table_keeps_old_table_when_load_fails(spark):
    db = run_database(spark, scope="io-replace")
    replace_table(spark.createDataFrame([(1, "a")], "id bigint, s string"), f"{db}.t")
    replace_table(spark.createDataFrame([(2.5,)], "x double"), f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(2.5,)]
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("n"))
    with pytest.raises(Exception):
        replace_table(bad, f"{db}.t")
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(2.5,)]


@pytest.mark.parametrize("schema", ["id bigint", "id bigint, extra string"])
@pytest.mark.parametrize("step", range(1, 7))
def test_replacing_a_table_may_fail_at_any_step(spark, monkeypatch, schema, step):
    name = f"{run_database(spark)}.steps_{step}_{len(schema)}"
    old = spark.createDataFrame([(1,), (2,)], "id bigint")
    replace_table(old, name)
    replace_table(old, name)
    new = spark.createDataFrame([(3, "x")[: schema.count(",") + 1]], schema)
    run, calls = type(spark).sql, []

    def failing(self, query, *args, **kwargs):
        if query.startswith(("ALTER", "DROP")):
            calls.append(query)
            if len(calls) == step:
                raise RuntimeError("made-up failure")
        return run(self, query, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", failing)
        try:
            replace_table(new, name)
        except RuntimeError:
            pass
    restore_table(spark, name)
    assert sorted(r.id for r in spark.table(name).collect()) in ([1, 2], [3])
    replace_table(new, name)
    assert [r.id for r in spark.table(name).collect()] == [3]


def test_materialize_once_keeps_first_result(spark):
    db = run_database(spark, scope="io-once")
    assert materialize_once(spark.createDataFrame([(1,)], "x int"), f"{db}.m")
    assert not materialize_once(spark.createDataFrame([(2,)], "x int"), f"{db}.m")
    assert [r.x for r in spark.table(f"{db}.m").collect()] == [1]


def test_json_arrays_round_trip_with_nulls(spark, tmp_dir):
    df = spark.createDataFrame([("1", None), ("2", 'quote " and\nbreak')], "a string, b string").repartition(2)
    write_json_arrays(df, f"{tmp_dir}/ja")
    for name in os.listdir(f"{tmp_dir}/ja"):
        if name.startswith("part-"):
            with open(f"{tmp_dir}/ja/{name}") as f:
                data = json.load(f)
            assert isinstance(data, list) and all(set(o) == {"a", "b"} for o in data)
    back = spark.read.schema("a string, b string").option("multiLine", True).json(f"{tmp_dir}/ja")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_json_folder_to_csv_converts_only_new_files(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.json", '[{"x": "1,2", "y": "say \\"hi\\"\\nthere"}]')
    write(f"{tmp_dir}/in/b.json", '[{"z": 1}, {"z": 2}]')
    write(f"{tmp_dir}/in/notes.txt", "ignored")
    write_csv(spark.createDataFrame([(1,), (2,), (3,)], "q int"), f"{tmp_dir}/out/a.csv")
    got = {r.stem: r.rows for r in convert_json_folder_to_csv(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()}
    assert got == {"a": 3, "b": 2}
