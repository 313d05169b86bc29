"""Spelling variants against all pairs compared in plain Python. All words are made up for the tests."""

from __future__ import annotations

import random

from loomstat.llm.spelling import spelling_variants


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def _expected(counts, times=5):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _edited(rng, word):
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + rng.choice("abcé") + word[i:], word[:i] + word[i + 1 :], word[:i] + "b" + word[i + 1 :]])


def _check(spark, counts, extra=()):
    texts = [(" - ".join([w] * n),) for w, n in counts.items()] + [(t,) for t in extra]
    got = spelling_variants(spark.createDataFrame(texts, "text string"))
    assert {r.word: tuple(r)[1:] for r in got.collect()} == _expected(counts)


def test_words_of_few_letters_have_many_neighbours(spark):
    rng = random.Random(11)
    counts = {"".join(rng.choices("abcé", k=rng.randint(6, 8))): rng.choice([5, 6, 25, 30, 150]) for _ in range(250)}
    _check(spark, counts)


def test_long_words_and_chains(spark):
    rng = random.Random(12)
    stems = ["".join(rng.choices("abcdefgh", k=k)) for k in (9, 38, 40, 41, 42, 90)] + ["a" * 60, "a" * 40]
    counts = {}
    for stem in stems:
        word, n = stem, 700
        while n >= 5:
            counts.setdefault(word, n)
            for _ in range(3):
                counts.setdefault(_edited(rng, word), 5)
            word, n = _edited(rng, word), n // 5
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    _check(spark, counts)


def test_odd_texts(spark):
    counts = {"straße": 5, "strasse": 30, "École×x": 6}
    _check(spark, counts, [None, "", "short words only", "rareword", "123 456"])
    upper = spelling_variants(spark.createDataFrame([("ABCDEF abcdef ABCDEf É " * 2,)], "text string"))
    assert [(r.word, r.n, r.root) for r in upper.collect()] == [("abcdef", 6, "abcdef")]
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
