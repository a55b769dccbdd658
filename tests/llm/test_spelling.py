"""Spelling variants against edit distances of all pairs, on made-up words."""

import random
from collections import Counter

from emporia.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b))) if len(b) == len(a) + 1 else False


def made_up_words():
    """Made-up words: many close to each other, some of one letter, one very long."""
    rng = random.Random(6)
    words = Counter()
    for length, letters in [(1, "abcé"), (2, "abc"), (5, "ab"), (7, "abc"), (8, "ab"), (12, "abcdef")]:
        for _ in range(150):
            words["".join(rng.choices(letters, k=length))] += rng.choice([1, 1, 2, 30, 400])
    for k in range(1, 12):
        words["a" * k] += k * k
    long = "".join(rng.choices("abcdefgh", k=30_000))
    words.update({long: 50, long[:-1]: 2, long[1:]: 2, long[:9000] + "ÿ" + long[9001:]: 3})
    return words


def expected(words, ratio):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= ratio * words[word] else None
    rows = set()
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.add((word, form, root, words[word], len(near[word]), words[form] if form else None))
    return rows


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    words = made_up_words()
    rows = [(w, None) for w, n in words.items() for _ in range(n)] + [(None, "x")] * 3
    runs = spark.createDataFrame(rows, "word string, n string").repartition(3)
    frequent = Counter({w: n for w, n in words.items() if n >= 2})
    for crowd in (3, 512):  # Few words in a cell force it to be divided.
        monkeypatch.setattr(spelling, "CROWD", crowd)
        found = spelling.spelling_variants(runs, min_length=1, ratio=3).collect()
        assert len(found) == len(frequent)
        assert {tuple(r) for r in found} == expected(frequent, 3)
    assert spelling.spelling_variants(runs.limit(0)).count() == 0


def test_runs_of_letters(spark):
    texts = ["Über-ABC x1y, naÏve\nABC", None, "", "123", "日本 straße"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, word int")
    found = sorted((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    assert found == sorted([(0, w) for w in ("Über".replace("U", "u"), "abc", "x", "y", "naÏve", "abc")] + [(4, "straße")])
    assert sorted(r.word for r in spelling.letter_runs(docs, 5).collect()) == ["naÏve", "straße"]
