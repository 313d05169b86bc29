"""The dataset manifest against a tree built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from loomstat.llm.manifest import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, place int, digest string, tree string"  # extra columns named as inside


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _proof(levels, i):
    found = ""
    for level in levels[:-1]:
        run = i - i % 16
        found += "".join(level[run:i] + level[i + 1 : run + 16])
        i //= 16
    return found


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([_leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0], _leaf(r)))]) for s in names]
    top = _levels([t[-1][0] for t in trees])
    return sorted((leaf, t[-1][0], top[-1][0], _digest(_proof(t, i) + _proof(top, g)))
                  for g, t in enumerate(trees) for i, leaf in enumerate(t[0]))


def _table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


def _got(df):
    return sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in df.collect())


def test_one_large_group_and_many_small_ones(spark):
    rows = [(i * 7919 - 900_000, "hot", f"text {i}") for i in range(600)]
    rows += [(i << 40, f"s{i % 19}", "é" * i) for i in range(40)] + [(-5, None, None), (8, "", "lone")]
    got = manifest(_table(spark, rows), COLUMNS)
    assert _got(got) == _expected(rows)
    assert got.where("verified").count() == len(rows)


def test_repeated_rows_and_missing_keys_stay_leaves(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, "a", None), (2, "a", ""), (65, "a", "w")]
    rows += [(3, "b", "same")] * 20
    assert _got(manifest(_table(spark, rows), COLUMNS)) == _expected(rows)


def test_an_altered_copy_fails_and_its_proof_folds_to_the_root(spark):
    rows = [(i, "a" if i % 3 else "b", f"Text {i}") for i in range(70)]
    altered = F.when(F.col("doc_id") == 30, F.lit("text 30")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in manifest(_table(spark, rows), COLUMNS, shown={"text": altered}, proofs=True).collect()}
    assert [i for i, r in got.items() if not r.verified] == [30]
    for r in got.values():
        node = r.leaf
        for left, right in zip(r.proof[::2], r.proof[1::2]):
            node = _digest(left + node + right)
        assert node == r.root and _digest("".join(r.proof)) == r.proof_sha256
        assert (r.folded_root == r.root) == r.verified


def test_single_rows_and_empty_tables(spark):
    only = manifest(_table(spark, [(4, None, "x")]), COLUMNS).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == _digest("")
    assert manifest(_table(spark, []), COLUMNS).count() == 0
