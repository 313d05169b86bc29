"""Approximate jobs against their stated error bounds, and the recommender's laws and quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.functions.cleaning import trim_white_space
from loomstat.plans import climate as cl
from loomstat.plans import recommend as rc
from loomstat.plans import text as tx
from loomstat.sources import tables
from loomstat.sources.tables import RATINGS_SCHEMA
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_vocabulary_size_within_five_percent(spark, folder):
    lines = tables.corpus_lines(spark, sf_dir(folder))
    est = tx.approx_vocabulary_size(lines).first()
    exact = {r.tokenizer: r for r in tx.vocabulary_size(lines).collect()}["folded"]
    assert est.tokens == exact.tokens
    assert abs(est.distinct_tokens - exact.distinct_tokens) <= 0.05 * exact.distinct_tokens


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_approx_top_words_bounds(spark, share):
    lines = tables.corpus_lines(spark, sf_dir("sf0.01"))
    counts = {r.word: r.n for r in tx.letter_word_count(lines).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_est for r in tx.approx_top_words(lines, share).collect()}
    assert all(w in got for w, n in counts.items() if n >= share * total)
    assert all(counts[w] >= share * total / 2 and abs(n - counts[w]) <= share * total / 2 for w, n in got.items())


def test_approx_median_rank_error(spark):
    readings = tables.readings(spark, sf_dir("sf0.01"))
    est = cl.approx_region_median_temp(readings)
    valid = cl.valid_readings(readings).select(trim_white_space("region").alias("region"), "avg_temperature")
    ranks = valid.join(est, "region").groupBy("region", "n", "median_est").agg(
        F.count(F.when(F.col("avg_temperature") < F.col("median_est"), 1)).alias("below"),
        F.count(F.when(F.col("avg_temperature") == F.col("median_est"), 1)).alias("equal"))
    for r in ranks.collect():
        assert r.equal >= 1
        assert r.below <= 0.51 * r.n and r.below + r.equal >= 0.49 * r.n


def test_split_is_complete_disjoint_and_seeded(spark):
    ratings = tables.ratings(spark, sf_dir("sf0.01"))
    a = rc.train_test_split(ratings).groupBy("split").count().collect()
    b = rc.train_test_split(ratings).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = dict((r.split, r["count"]) for r in a)
    n = ratings.count()
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] / n - 0.3) <= 4 * (0.21 / n) ** 0.5


def planted(spark, n_users=200, n_items=50, rank=2, seed=7):
    rng = np.random.default_rng(seed)
    u = rng.uniform(0.5, 1.5, (n_users, rank))
    v = rng.uniform(0.5, 1.5, (n_items, rank))
    scores = u @ v.T
    rows = [(i, j, float(scores[i, j]), None) for i in range(n_users) for j in range(n_items)]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_als_beats_global_mean_on_planted_low_rank_ratings(spark):
    ratings = planted(spark)
    train, test = rc.split_triples(ratings)
    scored = rc.predict_ratings(rc.fit_als(train, rank=2, iterations=15, reg=0.01), test)
    mse = rc.mean_squared_error(scored).first().mse
    mean = train.agg(F.avg("rating")).first()[0]
    mean_mse = test.agg(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).first()[0]
    assert mse < mean_mse / 10


def test_holdout_mse_beats_train_mean_on_large_table(spark):
    ratings = tables.ratings(spark, sf_dir("sf0.1"))
    train, test = rc.split_triples(ratings)
    model = rc.fit_als(train)
    scored = rc.predict_ratings(model, test)
    m = rc.mean_squared_error(scored).first()
    mean = train.agg(F.avg("rating")).first()[0]
    mean_mse = scored.agg(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).first()[0]
    assert np.isfinite(m.mse) and m.mse < mean_mse


def test_predictions_drop_unseen_ids(spark):
    rows = [(1, 10, 5.0, 1000), (1, 11, 3.0, 1001), (2, 10, 4.0, 1002), (2, 11, 2.5, 1003)]
    train = spark.createDataFrame(rows, RATINGS_SCHEMA).select(
        F.col("user_id").cast("int"), F.col("movie_id").cast("int"), "rating")
    model = rc.fit_als(train, rank=2, iterations=5)
    pairs = spark.createDataFrame([(3, 10, 1.0), (1, 12, 1.0), (1, 10, 5.0)], "user_id int, movie_id int, rating double")
    got = [(r.user_id, r.movie_id) for r in rc.predict_ratings(model, pairs).collect()]
    assert got == [(1, 10)]


def test_recommendations_follow_their_laws(spark):
    ratings = planted(spark, n_users=60, n_items=40)
    sparse = ratings.where(F.rand(3) < 0.5)
    train, _ = rc.split_triples(sparse)
    model = rc.fit_als(train, rank=2, iterations=5)
    recs = rc.recommend_top_movies(model, sparse, k=5, slack=3)
    rated = {(r.user_id, r.movie_id) for r in sparse.select("user_id", "movie_id").collect()}
    got = recs.collect()
    assert not any((r.user_id, r.movie_id) in rated for r in got)
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    items = {r.id for r in model.itemFactors.collect()}
    for user, rs in by_user.items():
        rs.sort(key=lambda r: r.rank)
        candidates = len(items - {m for u, m in rated if u == user})
        assert len(rs) == min(5, candidates)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert all(a.prediction >= b.prediction for a, b in zip(rs, rs[1:]))
    assert len(by_user) == model.userFactors.count()


def test_recommendations_match_brute_force(spark):
    ratings = planted(spark, n_users=30, n_items=25).where(F.rand(5) < 0.6)
    train, _ = rc.split_triples(ratings)
    model = rc.fit_als(train, rank=2, iterations=5)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rated = {(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()}
    got = {(r.user_id, r.rank): r.movie_id for r in rc.recommend_top_movies(model, ratings, k=3, slack=1).collect()}
    for u, uf in users.items():
        scored = sorted(((-float(np.float32(uf @ f)), m) for m, f in items.items() if (u, m) not in rated))
        want = [m for _, m in scored[:3]]
        assert [got[(u, i)] for i in range(1, len(want) + 1)] == want


def test_similar_movies_match_brute_force(spark):
    ratings = planted(spark, n_users=40, n_items=30)
    train, _ = rc.split_triples(ratings)
    model = rc.fit_als(train, rank=3, iterations=5)
    chunked = rc.similar_movies(model, k=4, block_rows=7).collect()
    whole = rc.similar_movies(model, k=4).collect()
    key = sorted((r.movie_id, r.rank, r.similar_movie_id) for r in chunked)
    assert key == sorted((r.movie_id, r.rank, r.similar_movie_id) for r in whole)
    vecs = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    for m, v in list(vecs.items())[:5]:
        sims = sorted(((-(v @ w) / np.linalg.norm(v) / np.linalg.norm(w), o) for o, w in vecs.items() if o != m))
        want = [o for _, o in sims[:4]]
        got = [r.similar_movie_id for r in sorted((r for r in whole if r.movie_id == m), key=lambda r: r.rank)]
        assert got == want


def test_grid_search_chooses_one_setting(spark):
    ratings = planted(spark, n_users=40, n_items=20)
    grid = rc.als_grid_search(ratings, ranks=(2, 4), regs=(0.01, 0.1), iterations=4).collect()
    assert len(grid) == 4 and sum(r.chosen for r in grid) == 1
    assert len({r.n_scored for r in grid}) == 1
    best = min(grid, key=lambda r: (r.mse, r.rank, -r.reg))
    assert best.chosen
