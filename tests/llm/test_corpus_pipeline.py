"""All stages on a small folder of made-up documents."""

import random

import corpus_pipeline
import pytest


def prose(rng, count):
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 8))) for _ in range(count))


def write(spark, folder, rows, benchmark):
    # Columns whose names operators might use themselves.
    schema = "doc_id long, text string, lang string, score string, lang_pred int, _id string, _key double, kept_id int, n_chars long"
    clash = ("s", 1, "i", 0.5, 7, None)
    spark.createDataFrame([(*row, *clash) for row in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("labels", [True, False])
def test_stages_keep_clean_documents(spark, tmp_dir, labels):
    rng = random.Random(8)
    texts, benchmark = [prose(rng, 120 if k != 1 else 900) for k in range(12)], prose(rng, 40)
    near = texts[1].rsplit(" ", 1)[0]  # One word less.
    lang = "en" if labels else None
    rows = [(k, t, lang if k % 2 else None) for k, t in enumerate(texts)]
    rows += [(20, texts[0], lang), (21, near, lang), (22, f"{texts[2][:300]} {benchmark} {texts[3][:300]}", lang)]
    rows += [(23, None, None), (24, "", None), (25, "12 34", lang), (None, prose(rng, 80), lang), rows[5], rows[5]]
    write(spark, tmp_dir, rows, benchmark)
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    columns = docs.columns
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tmp_dir), "test")
        assert docs.columns == columns, name
        kept.append(sorted((r.doc_id if r.doc_id is not None else -1) for r in docs.collect()))
    clean = [-1, *range(2, 12)]
    assert [k for k in kept[-1] if k in clean] == clean
    assert {r.lang for r in docs.collect() if r.text} == {lang}
    assert len({0, 20} & set(kept[1])) == 1 and len({1, 21} & set(kept[2])) == 1 and 22 not in kept[3]
    assert kept[1].count(5) == 1
    assert ({23, 24, 25} & set(kept[0]) == set()) == labels
    packed = corpus_pipeline.packed(spark, docs, tmp_dir)
    assert sorted({r.doc_id if r.doc_id is not None else -1 for r in packed.collect()}) == sorted(set(kept[3]))


def test_an_empty_table_passes(spark, tmp_dir):
    write(spark, tmp_dir, [], "none")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
