"""Exact, near-duplicate and vector deduplication against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pandas as pd

from loomstat.llm.components import connected_components
from loomstat.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from loomstat.llm.near_dedup import near_duplicates
from loomstat.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string, n long, size string, rep int"  # extra columns with names used inside


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, i, "x", 7) for i, t in enumerate(texts)], DOCS)


def _components(n, linked):
    root = list(range(n))
    for a, b in linked:
        x, y = root[a], root[b]
        root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long")).collect()}
    root = _components(200, links)
    ends = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: root[x] for x in ends}


def test_exact_duplicates_match_sql(spark):
    texts = ["a", "b", "a", None, "", "a ", "é" * 300, "é" * 299 + "è", "x" * 100_000, "x" * 100_000]
    docs = _docs(spark, texts)
    got = sorted(tuple(r) for r in exact_duplicates(docs, digest_all=True).collect())
    documents = docs.select("doc_id", "text").toPandas()
    with duckdb.connect() as con:
        con.register("documents", documents)
        assert got == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=repr)
    assert got == sorted([(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True), (2, 2, 2, True), (2, 2, 2, True)], key=repr)
    assert exact_duplicates(docs.limit(0)).count() == 0


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "one two", "One  two", "one two three", "É a b c d", "é a b c d"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [_shingles(t, 4) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = _components(len(texts), linked)
    got = near_duplicates(_docs(spark, texts), width=4).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == root
    assert [r.kept for r in got] == [r == i for i, r in enumerate(root)]


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(None, None, True), (4, 4, True), (4, 4, True), (9, 4, False)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:30] + 0.15 * rng.standard_normal((30, 16)), base[:10], 3 * base[10:15]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    frame = pd.DataFrame({"vec_id": range(len(rows) + len(odd)), "embedding": [*rows.tolist(), *odd]})
    got = near_duplicate_vectors(spark.createDataFrame(
        list(frame.itertuples(index=False, name=None)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = _components(len(rows), np.argwhere(near))
    assert [r.n_links for r in got] == [*(near.sum(1) - 1).tolist(), 0, 0, 0, 0, 0, 0, 1, 1]
    ids = range(len(rows), len(rows) + 6)
    assert [r.component_id for r in got] == [*root, *ids, ids[-1] + 1, ids[-1] + 1]


def test_vectors_pairs_inside_a_dense_topic(spark, scratch):
    rng = np.random.default_rng(8)

    def across(rows, other):
        rows = rows - (rows * other).sum(1, keepdims=True) * other
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # Cosine about 0.7 between any two, and 0.901 between the two of each of the last 2,000 pairs.
    middle = np.eye(1, 64)
    rows = 0.7**0.5 * middle + 0.3**0.5 * across(rng.standard_normal((20_000, 64)), middle)
    twins = 0.901 * rows[-2000:] + (1 - 0.901**2) ** 0.5 * across(rng.standard_normal((2000, 64)), rows[-2000:])
    rows = np.concatenate([rows, twins])
    pd.DataFrame({"vec_id": range(len(rows)), "embedding": list(rows)}).to_parquet(f"{scratch}/vectors.parquet")
    got = near_duplicate_vectors(spark.read.parquet(f"{scratch}/vectors.parquet"))
    group = got.orderBy("vec_id").toPandas()["component_id"].to_numpy()
    assert (group[-4000:-2000] == group[-2000:]).mean() > 0.99


def test_link_counts_match_brute_force_with_a_dense_group(spark, scratch):
    rng = np.random.default_rng(11)
    # A group of 5,000 vectors around the threshold to each other, pairs just above it, and unrelated vectors.
    rows = rng.standard_normal((20_000, 32))
    rows[:5000] = rows[0] + 0.33 * rng.standard_normal((5000, 32))
    rows[5000:7000] = rows[7000:9000] + 0.4 * rng.standard_normal((2000, 32))
    rng.shuffle(rows)
    rows = rows.astype(np.float32)
    pd.DataFrame({"vec_id": range(len(rows)), "embedding": list(rows)}).to_parquet(f"{scratch}/grouped.parquet")
    rows = rows.astype(np.float64)  # cosines are those of the stored values in double precision
    got = near_duplicate_vectors(spark.read.parquet(f"{scratch}/grouped.parquet")).orderBy("vec_id").toPandas()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = np.concatenate([(unit[i : i + 2000] @ unit.T >= 0.9).sum(1) - 1 for i in range(0, len(rows), 2000)])
    assert (got["n_links"].to_numpy() <= links).all()  # no pair below the threshold
    assert got["n_links"].sum() > 0.999 * links.sum()
    assert (got["n_links"].to_numpy() == links).mean() > 0.999
