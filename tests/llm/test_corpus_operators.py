"""Corpus operators against brute-force versions, round trips and held-out
accuracy, on small made-up rows with nulls, empty texts, ties and repeats."""

import hashlib
import json
import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporia.llm import contamination, copies, fingerprints, language, ngram_model, packing, token_files, tool_calls, wrappers
from emporia.llm.components import components
from emporia.llm.elias_fano import EliasFano, encode
from emporia.llm.tokens import TextEncoder, text_blocks
from emporia.llm.words import NOT_SPACE, word_hashes
from emporia.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, kept boolean, size string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sentence(rng, count, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))


def odd_rows():
    """Made-up documents: nulls in every column, repeats, ties, a long text."""
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = base + [base[0].upper(), base[0], base[1], base[2] + " end", "", None, None, " \n\t", "x", "…!?", sentence(rng, 30_000)]
    rows = [(k, t, "en" if k % 3 else None, None, "clash") for k, t in enumerate(texts)]
    return rows + [(None, base[3], None, True, None), (None, None, None, None, None), rows[5], rows[5], (5, "other text", "en", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-101 // 8) * bits
    for start, count in [(0, 101), (0, 0), (7, 1), (8, 9), (50, 51)]:
        assert token_files.unpack_ids(packed, bits, start, count).tolist() == ids[start : start + count].tolist()


def test_token_files_round_trip(spark, docs, nothing):
    path = scratch_path(spark, "test")
    token_files.write_token_files(docs, path, BYTES, 0)
    found = token_files.token_digests(spark, path).orderBy("start").collect()
    encoder = TextEncoder(BYTES, 0)
    expected = Counter()
    for doc_id, text, *_ in odd_rows():
        ids, _ = encoder.encode(pa.array([text], pa.string()))
        expected[doc_id, len(ids), zlib.crc32(ids.astype("<u4"))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    ends = np.cumsum([r.n_tokens for r in found])
    assert [r.start for r in found] == [0, *ends[:-1]]
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    whole = token_files.read_ids(spark, path, 0, int(ends[-1]))
    assert token_files.read_ids(spark, path, 1000, 777).tolist() == whole[1000:1777].tolist()
    path = scratch_path(spark, "test")
    token_files.write_token_files(nothing, path, BYTES, 0)
    assert token_files.token_digests(spark, path).count() == 0


def test_packing_places_every_piece_once(docs, nothing):
    rows = packing.pack_documents(docs, WORDS, 1, capacity=512).collect()
    by_sequence, sizes = {}, Counter()
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        sizes[r.doc_id] += r.length
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    encoder = TextEncoder(WORDS, 1)
    expected = Counter()
    for doc_id, text, *_ in odd_rows():
        expected[doc_id] += len(encoder.encode(pa.array([text], pa.string()))[0])
    assert sizes == expected
    assert packing.pack_documents(nothing, WORDS, 1).count() == 0


def test_words_that_return_stay_known():
    encoder, plain = TextEncoder(WORDS, 1, max_words=8), TextEncoder(WORDS, 1)
    learnt = []
    tokens_of = encoder.tokens
    encoder.tokens = lambda words: learnt.extend(words) or tokens_of(words)
    for k in range(30):
        text = pa.array([f"often seen {'abcdefghij'[k % 10] * (k + 2)} {'klmnopqrst'[k % 10] * (k + 2)}"])
        assert encoder.encode(text)[0].tolist() == plain.encode(text)[0].tolist()
    assert learnt.count("often") == 1 and len(encoder.numbers) <= 12


def test_plan_needs_hardly_more_sequences_than_ids():
    rng = random.Random(5)
    histogram = Counter(min(4096, int(rng.paretovariate(0.9) * 60)) for _ in range(30_000))
    runs = packing.plan_slots(histogram)
    used = Counter()
    for length, first, last, _, _, _ in runs:
        used[length] += last - first + 1
    assert used == histogram
    sequences = max(s + (last - first) // each for _, first, last, s, each, _ in runs) + 1
    assert sequences <= 1.01 * sum(k * n for k, n in histogram.items()) / 4096 + 1


def test_exact_copies_match_brute_force(docs, nothing):
    groups = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault(lowered(text), []).append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for doc_id in ids:
            expected[doc_id, keep, len(ids), hashlib.sha256(text).hexdigest()] += 1
    rows = copies.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter(lowered(r.text) for r in left.collect()) == Counter(groups.keys())
    assert copies.exact_copies(nothing).count() == copies.without_copies(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(900, 901), (901, 900), (950, 950)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("crowd", [1, 64])
def test_near_links_connect_like_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(9)
    values = {0, -1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value - (1 << 64) if value >> 63 else value)
    links = fingerprints.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    found = {r.node: r.component for r in components(links).collect()}
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            near = [group[b] for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
            group[a] = min(near)
    assert {v: found.get(v, v) for v in values} == group


def test_near_copies_on_odd_rows(docs, nothing):
    rows = fingerprints.near_copies(docs, 4, 4).collect()
    assert len(rows) == len(odd_rows())
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (None, 5)}
    assert by_id[16].fingerprint == by_id[19].fingerprint == "0" * 16
    assert by_id[12].component_id == by_id[13].component_id == 0
    left = fingerprints.without_near_copies(docs, 4, 4)
    assert left.columns == docs.columns
    # Two unlike texts share doc_id 5, so that id names two groups.
    assert left.count() == len({r.component_id for r in rows}) + 1
    assert fingerprints.near_copies(nothing, 4, 4).count() == 0
    with pytest.raises(ValueError):
        fingerprints.near_links(nothing.select(F.col("doc_id").alias("fp")), 3)


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(2)
    alphabets = {"aa": "abcdeé", "bb": "abfghi", "cc": "abjklm"}
    rows = [(k, sentence(rng, 20, alphabets[lang]), lang) for k in range(90) for lang in [sorted(alphabets)[k % 3]]]
    known = spark.createDataFrame(rows[:60], "doc_id long, text string, lang string")
    model = language.fit_language_model(known)
    asked = spark.createDataFrame([*rows[60:], (90, None, "aa"), (91, "12 !?", "bb"), (92, "", None)], known.schema)
    found = {r.doc_id: r for r in language.identify_language(asked, model).collect()}
    assert all(found[k].lang_pred == lang and 0 <= found[k].score <= 1 for k, _, lang in rows[60:])
    assert [found[k].lang_pred for k in (90, 91, 92)] == ["und"] * 3
    nobody = language.fit_language_model(nothing)
    assert {r.lang_pred for r in language.identify_language(asked, nobody).collect()} == {"und"}


def test_language_is_learnt_from_stretches_of_long_texts(spark):
    rng = random.Random(15)
    letters = {"x": "abcdefg", "y": "tuvwxyz"}
    rows = [(lang, "1 " * 5000 + sentence(rng, 5000, some)) for lang, some in letters.items()]
    model = language.fit_language_model(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["x", "y"]
    assert np.allclose(model.weights, math.log2(language.SAMPLE_CHARS + 2))
    bits, _ = model.bits(pa.array([sentence(rng, 30, some) for some in letters.values()]))
    assert bits.argmin(0).tolist() == [0, 1]


def test_phrases_match_greedy_parsing():
    rng = random.Random(4)
    sample = "".join(rng.choices("abc ", k=300))
    model = language.LanguageModel.fit({"x": [sample]})
    texts = ["".join(rng.choices("abcz ", k=n)) for n in (1, 5, 200, 511)]
    bits, _ = model.bits(pa.array(texts))
    for text, measured in zip(texts, bits[0]):
        phrases, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in sample:
                phrases, start = phrases + 1, end - 1 if text[end - 1] in sample else end
        assert round(measured * len(text) / model.weights[0]) == phrases


def test_elias_fano_finds_every_value():
    rng = np.random.default_rng(6)
    for count, top in [(1, 1 << 55), (500, 600), (2000, 1 << 40), (0, 1)]:
        values = np.unique(np.concatenate([rng.integers(0, top, count), np.arange(min(count, 50))]).astype(np.uint64))
        sequence = EliasFano(*encode(values))
        assert sequence.values(np.arange(len(values))).tolist() == values.tolist()
        asked = np.concatenate([values, rng.integers(0, top, 300).astype(np.uint64)])
        place = {v: k for k, v in enumerate(values.tolist())}
        assert sequence.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_scores_follow_the_counts(spark, docs, nothing):
    path = scratch_path(spark, "test")
    totals = ngram_model.build_model(docs, path)
    tokens = [lowered(t).split() + [None] for _, t, *_ in odd_rows()]
    words = Counter(w for text in tokens for w in text)
    pairs = Counter(p for text in tokens for p in zip([None, *text], text))
    after = Counter(a for a, _ in pairs)
    assert totals == {"tokens": sum(words.values()), "distinct": len(words)}
    asked = spark.createDataFrame([(1, odd_rows()[1][1]), (2, "never seen words"), (3, None)], "doc_id long, text string")
    chance = {w: (n + 1) / (totals["tokens"] + len(words) + 1) for w, n in words.items()}
    unseen = 1 / (totals["tokens"] + len(words) + 1)
    for row, (_, text) in zip(ngram_model.score_documents(asked, path, totals).orderBy("doc_id").collect(), asked.collect()):
        own = lowered(text).split() + [None]
        base = sum(math.log10(chance.get(w, unseen)) for w in own)
        both = 0.0
        for a, b in zip([None, *own], own):
            seen = max(pairs[a, b] - 0.75, 0) / words[a] if words[a] else 0
            both += math.log10(seen + (0.75 * after[a] / words[a] if words[a] else 1) * chance.get(b, unseen))
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in words for w in own))
        assert row.base_score == pytest.approx(base)
        mixed = math.log10(0.5) + max(base, both) + math.log10(1 + 10 ** -abs(base - both))
        assert row.score == pytest.approx(mixed, abs=0.021 * len(own))  # Half a step of the stored weights.
    empty = scratch_path(spark, "test")
    none = ngram_model.build_model(nothing, empty)
    assert none == {"tokens": 0, "distinct": 0}
    assert ngram_model.score_documents(asked, empty, none).count() == 3


def test_contamination_finds_copies_and_edited_copies(spark, docs, nothing):
    rng = random.Random(8)
    item = sentence(rng, 40).split()
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    half = item[:20] + sentence(rng, 20).split()
    texts = [item, edited, item[:10] + ["added"] + item[10:], half, sentence(rng, 300).split()]
    rows = [(k, f"{sentence(rng, 50)} {' '.join(t).upper()}. {sentence(rng, 50)}") for k, t in enumerate(texts)]
    some = spark.createDataFrame([*rows, (9, None), (None, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.contaminated(some, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1)} and found[0, 1] == found[2, 1] == 1.0
    left = contamination.without_contamination(some, benchmark)
    assert Counter(r.doc_id for r in left.collect()) == Counter([3, 4, 9, None])
    assert contamination.contaminated(nothing, benchmark).count() == 0
    assert contamination.without_contamination(docs, benchmark.limit(0)).count() == docs.count()


def test_contamination_finds_an_edited_copy_beside_an_unedited_one(spark):
    rng = random.Random(18)
    item = sentence(rng, 40).split()
    edited = [w if k % 6 else "changed" for k, w in enumerate(item)]  # 7 of 40 words
    rows = [(k, f"{sentence(rng, 50)} {' '.join(t)} {sentence(rng, 50)}") for k, t in enumerate([item, edited])]
    some = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in contamination.contaminated(some, benchmark).collect()}
    assert found == {0: 1.0, 1: pytest.approx(33 / 40, abs=0.026)}


def test_main_text_of_made_up_pages(spark):
    rng = random.Random(7)

    def page(body):
        menu = "".join(f"<li><a href=/x>{sentence(rng, 1)}</a>" for _ in range(5))
        return (
            f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul>{menu}</ul></nav>"
            f"<div class='cookie notice'>We use cookies</div><div class=\"post\">{body}<p>Thanks for reading</p></div>"
            f"<section id=comments><p>{sentence(rng, 40)}</p></section><footer>&copy; {sentence(rng, 3)}</footer></body></html>"
        )

    texts = [[sentence(rng, 30) for _ in range(3)] for _ in range(8)] + [["Short &"]]
    rows = [
        (k, f"https://A.example/{k}", page(f"<h1>{t[0]}</h1>" + "".join(f"<div>{x.replace('&', '&amp;')}\n <b>!</b><br></div>" for x in t)))
        for k, t in enumerate(texts)
    ]
    rows += [(90, None, None), (91, "::", ""), (92, "https://b.example/", "<p>only <b>one"), (None, None, "<div>" * 3000 + "deep")]
    found = {r.page_id: r for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, t in enumerate(texts):
        title = " ".join(t[0].split())
        assert found[k].text == "\n".join([title, *(f"{x} !" for x in t)])
    assert [found[k].text for k in (90, 91, 92, None)] == ["", "", "only one", "deep"]
    assert all(r.n_chars == len(r.text) for r in found.values())


@pytest.mark.parametrize(
    "before, after",
    [
        ("<body class='has-sidebar'><div>", "</div></body>"),
        ("<body><div class='content no-comments'>", "</div></body>"),
        ("<body><p>{k} May</p><form action=/><div>", "</div></form></body>"),
        ("<body class='has-sidebar'><form><div class='no-comments'>", "</div></form></body>"),
    ],
)
def test_main_text_inside_elements_named_like_asides(before, after):
    rng = random.Random(17)
    articles = [sentence(rng, 60) for _ in range(5)]
    aside = "<div class=sidebar><p>{}</p></div><form class=search>Find</form>"
    pages = [f"<html>{before.format(k=k)}<p>{a}</p>{aside.format(sentence(rng, 9))}{after}</html>" for k, a in enumerate(articles)]
    wrapper, *others = (wrappers.page_votes(wrappers.parse(page)[0]) for page in pages)
    for other in others:
        wrappers.merge(wrapper, other)
    assert [wrappers.main_text(page, wrapper) for page in pages] == [" ".join(a.split()) for a in articles]


def test_long_columns_are_hashed_in_little_memory():
    text = sentence(random.Random(5), 2000)
    batch = pa.record_batch([pa.array([text] * 1200)], names=["text"])
    tracemalloc.start()
    counts = [word_hashes(rows.column("text"), NOT_SPACE)[1][-1] for rows in text_blocks(batch)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 12_000_000 and sum(counts) == 1200 * 2000
    assert peak < 150_000_000


def test_main_text_is_not_the_longer_comments():
    rng = random.Random(19)
    article, comments = sentence(rng, 20), sentence(rng, 400)
    page = f"<body class='has-sidebar'><div><p>{article}</p></div><div class=comments><p>{comments}</p></div></body>"
    assert wrappers.main_text(page, None) == " ".join(article.split())
    assert wrappers.main_text("<body><div class=ad>Buy</div><form>Find</form><footer>Us</footer></body>", None) == ""


def edits(a, b):
    """Edit distance of two short texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_tool_calls(spark):
    tools = {"find": {"q": ("string", True), "n": ("integer", False)}}
    calls = [
        ("c", 9, "a", "find", '{"q": "x",  "n": 2}', None),
        ("c", 1, "b", "find", '{"q": "y"}', "a"),
        ("c", 2, "d", "find", '{"n": 1}', "b"),
        ("c", 3, "e", "find", '{"q": 5}', "gone"),
        ("c", 4, "f", "drop", "{}", None),
        ("c", 5, "g", "find", '{"q": "z"}', "h"),
        ("c", 6, "h", "find", '{"q": "z"}', "g"),
        ("c", 7, "a", "find", '{"q": "first"}', None),
        ("c", 8, "i", "find", "not json", None),
        (None, 1, "a", None, None, None),
    ]
    results = [("c", 2, "a", "one"), ("c", 3, "b", None), ("c", 4, "zz", "stray"), ("c", 1, None, "stray")]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        tools,
    ).collect()
    status = {(r.conv_id, r.call_id): (r.status, r.depth) for r in found}
    assert status == {
        ("c", "a"): ("ok", 0), ("c", "b"): ("ok", 1), ("c", "d"): ("invalid_arguments", 2), ("c", "e"): ("invalid_arguments", 0),
        ("c", "f"): ("unknown_tool", 0), ("c", "g"): ("circular", None), ("c", "h"): ("circular", None), ("c", "i"): ("invalid_arguments", 0),
        ("c", "zz"): ("no_call", None), ("c", None): ("no_call", None), (None, "a"): ("no_id", None),
    }
    first = next(r for r in found if r.call_id == "a" and r.conv_id)
    assert first.json == '{"arguments":{"q":"first"},"id":"a","name":"find","result":"one"}'
    assert json.loads(first.json)["result"] == "one"
