"""Climate zones, the recommender report, sessions and item sets against plain Python versions of their rules."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomstat.plans import habits, recommender_report as report, search, zones
from loomstat.sources import tables
from tests.conftest import assert_same_rows, duck_for, sf_dir


# ---------------------------------------------------------------- climate_zones

def _checked_zones(profiles, rows, k):
    """The laws every result keeps, from the cities' profiles themselves."""
    by_city = {(p.country_key, p.state_key, p.city_key): np.array([p[m] for m in zones.MONTHS]) for p in profiles}
    members = defaultdict(list)
    for r in rows:
        members[r.zone].append((by_city[r.country_key, r.state_key, r.city_key], r.distance))
    assert len(rows) == len(by_city) and sorted(members) == list(range(1, len(members) + 1))
    assert len(members) == min(k, len({tuple(p) for p in by_city.values()}))
    means = {z: np.mean([p for p, _ in m], 0) for z, m in members.items()}
    assert [z for z, _ in sorted(means.items(), key=lambda x: x[1].mean())] == sorted(means)
    own = [(p, d, z) for z, m in members.items() for p, d in m]
    assert all(math.isclose(d, np.linalg.norm(p - means[z]), abs_tol=1e-6) for p, d, z in own)
    nearest = sum(d <= min(np.linalg.norm(p - c) for c in means.values()) + 1e-6 for p, d, _ in own)
    assert nearest >= 0.95 * len(own)
    return sum(d * d for _, d, _ in own), sum(((p - np.mean(list(by_city.values()), 0)) ** 2).sum() for p, _, _ in own)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_climate_zones_keep_their_laws(spark, scratch, folder):
    rows = zones.climate_zones_job(spark, sf_dir(folder), os.path.join(scratch, "zones")).collect()
    within, total = _checked_zones(zones.month_profiles(tables.readings(spark, sf_dir(folder))).collect(), rows, 7)
    if len(rows) >= 100:
        assert within <= total / 4
    written = spark.read.parquet(os.path.join(scratch, "zones_profiles")).collect()
    assert {r.zone: r.cities for r in written} == Counter(r.zone for r in rows)


def test_zones_of_few_and_equal_profiles(spark):
    def profiles(levels):
        rows = [("c", None, str(i), *[float(x)] * 12) for i, x in enumerate(levels)]
        return spark.createDataFrame(rows, "country_key string, state_key string, city_key string, " + ", ".join(f"{m} double" for m in zones.MONTHS))

    for levels, k in [([1, 1, 1, 1], 3), ([5, 1, 1, 90, 90, 91], 3), ([2, 1], 1), ([0, 0, 0, 0, 0, 0, 50, 51], 3)]:
        found = profiles(levels)
        _checked_zones(found.collect(), zones.climate_zones(found, zones.zone_centres(found, k)).collect(), k)
    empty = profiles([1]).limit(0)
    assert zones.climate_zones(empty, zones.zone_centres(empty)).count() == 0


# ---------------------------------------------------------------- recommender_report

def test_top_lists_of_popular_movies(spark):
    rng = random.Random(4)
    train = [(rng.randrange(12), int(rng.triangular(0, 25, 3)), 3.0) for _ in range(150)]
    test = [(rng.randrange(14), rng.randrange(28), float(rng.randint(2, 5))) for _ in range(150)]
    schema = "user_id int, movie_id int, rating double"
    k, counts, own = 4, Counter(m for _, m, _ in train), defaultdict(set)
    for u, m, _ in train:
        own[u].add(m)
    wanted = {(u, m) for u, m, r in test if r >= 4 and m in counts and u in own and m not in own[u]}
    lists = {u: sorted(counts.keys() - seen, key=lambda m: (-counts[m], m))[:k] for u, seen in own.items()}
    hits = {(u, m) for u, m in wanted if m in lists[u]}
    train, test = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    asked = report.liked_movies(train, test)
    found = report.popular_hits(train, asked, k)
    assert {tuple(r) for r in asked.collect()} == wanted and {tuple(r) for r in found.collect()} == hits
    users = {u for u, _ in wanted}
    per_user = [(sum(h[0] == u for h in hits), sum(w[0] == u for w in wanted)) for u in users]
    want = (len(users), np.mean([h > 0 for h, _ in per_user]), np.mean([h / k for h, _ in per_user]), np.mean([h / n for h, n in per_user]))
    assert tuple(report.list_quality(asked, found, k).first()) == pytest.approx(want)


def test_report_from_a_ratings_file(spark, scratch):
    path = os.path.join(scratch, "ratings")
    ratings = tables.ratings(spark, sf_dir("sf0.01"))
    ratings.select(F.concat_ws("::", "user_id", "movie_id", "rating", "rated_at").alias("value")).write.text(path)
    rows = {r.method: r for r in report.recommender_report_job(spark, path, os.path.join(scratch, "out")).collect()}
    assert set(rows) == {"model", "popular"} and rows["model"].users == rows["popular"].users > 0
    assert all(max(r.precision, r.recall) <= r.hit_rate <= 1 and r.mse > 0 for r in rows.values())
    assert set(os.listdir(os.path.join(scratch, "out"))) == {"model", "report"}


# ---------------------------------------------------------------- sessions and item sets

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_sessions_match_their_sql(spark, folder):
    assert_same_rows(habits.rating_sessions_job(spark, sf_dir(folder)).collect(),
                     duck_for(sf_dir(folder)).execute(habits.RATING_SESSIONS_SQL).fetchall())


def test_sessions_end_after_the_gap(spark):
    rows = [(1, m, 4.0, t) for m, t in [(5, 0), (5, 86_400), (6, 86_400), (5, 172_801), (7, None)]] + [(2, 5, 1.0, 90_000)] * 2
    got = habits.rating_sessions(spark.createDataFrame(rows, tables.RATINGS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 86_400, 3, 2, 4.0), (1, 172_801, 172_801, 1, 1, 4.0), (2, 90_000, 90_000, 2, 1, 1.0)]


def test_movies_liked_together_match_all_subsets(spark):
    rng = random.Random(8)
    rows = [(u, m, float(rng.choice([2, 4, 5])), t) for u in range(20) for m in range(7) for t in range(2) if rng.random() < 0.75]
    rows += rows[:30] + [(99, 1, 1.0, None)] * 3
    latest = {}
    for u, m, r, t in rows:
        latest[u, m] = max(latest.get((u, m), (-1, 0)), (-1 if t is None else t, r))
    users = {u for u, *_ in rows}
    likes = {u: {m for (v, m), (_, r) in latest.items() if v == u and r >= 4} for u in users}

    def count(movies):
        return sum(set(movies) <= own for own in likes.values())

    want = set()
    for size in range(2, 8):
        for movies in itertools.combinations(range(7), size):
            n = count(movies)
            if n / len(users) >= 1 / 3:
                for m in movies:
                    rest = tuple(x for x in movies if x != m)
                    want.add((rest, m, n, round(n / count(rest) / (count([m]) / len(users)), 9)))
    got = habits.movies_liked_together(spark.createDataFrame(rows, tables.RATINGS_SCHEMA), min_support=1 / 3).collect()
    assert {(tuple(r.antecedent), r.consequent, r.n_users, round(r.lift, 9)) for r in got} == want and len(got) == len(want) > 30
    assert all(r.support == r.n_users / len(users) for r in got)


# ---------------------------------------------------------------- search_documents

def test_equal_scores_go_by_document_and_case_does_not_matter(spark):
    texts = ["Whale song", "whale SONG", "a whale", None, "whale song", "nothing here at all"]
    lines = spark.createDataFrame([(i, 10 - i, 1, t) for i, t in enumerate(texts)], tables.CORPUS_LINES_SCHEMA)
    got = search.search_documents(lines, ["WHALE song whale", "absent", ""], k=2).collect()
    assert [(r.query, r.rank, r.doc_id) for r in got] == [("WHALE song whale", 1, 6), ("WHALE song whale", 2, 9)]
