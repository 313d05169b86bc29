"""Phrase fingerprints: the parse against its definition, and what likeness says of related texts."""

from __future__ import annotations

import random

import numpy as np

from loomstat.llm.phrase_fingerprints import SLOTS, fingerprint, likeness, phrase_ends, with_fingerprints


def _phrases(text):
    """The parse by definition: extend the phrase until it is new."""
    known, found, start = set(), [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.add(text[start:end])
            found.append(text[start:end])
            start = end
    return found


def _prose(seed, words):
    rng = random.Random(seed)
    stock = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(4 * words)]
    return " ".join(rng.choices(stock, k=words))


def test_parse_follows_the_definition():
    rng = random.Random(3)
    for text in ["", "a", "aaaaaaa", "abab", "é😀é😀é", *("".join(rng.choices("ab c", k=n)) for n in range(2, 300, 7))]:
        ends = phrase_ends(text)
        starts = [0, *(e + 1 for e in ends)]
        assert {text[a : b + 1] for a, b in zip(starts, ends)} == set(_phrases(text))


def test_likeness_estimates_the_shared_phrases():
    for seed in range(12):
        a, b, c = _prose(seed, 600), _prose(seed + 100, 600), _prose(seed + 200, 600)
        edited = a[: len(a) // 2] + b[len(b) // 2 :]
        sets = [set(_phrases(t)) for t in (a, edited, c)]
        prints = np.stack([fingerprint(t) for t in (a, edited, c)])
        for i in (1, 2):
            exact = len(sets[0] & sets[i]) / len(sets[0] | sets[i])
            assert abs(likeness(prints[0], prints[i]) - exact) < 4 * (exact * (1 - exact) / SLOTS) ** 0.5 + 0.01
        assert likeness(prints[0], prints[1]) > likeness(prints[0], prints[2])


def test_columns_of_odd_rows(spark):
    long = "x" * 300_000 + "end"
    rows = [(1, None, ""), (2, "a b c", "a b c"), (2, "a b c", "a b c"), (None, long, long), (3, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = with_fingerprints(docs, {"f": "text", "g": "other"}, {"near": ("f", "g")})
    assert got.columns == ["doc_id", "f", "g", "near"]
    assert sorted((r.doc_id or 0, r.near, r.f == r.g) for r in got.collect()) == [
        (0, 1.0, True), (1, 1.0, True), (2, 1.0, True), (2, 1.0, True), (3, 0.0, False)]
    assert with_fingerprints(docs.limit(0), {"f": "text"}, keep=["doc_id"]).count() == 0
