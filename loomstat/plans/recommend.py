"""Latent-factor recommendations: split, fit, score, evaluate, recommend, find similar movies.

The model is Spark ML's alternating least squares (explicit feedback). Its factor
blocks are partitioned by user and by movie and exchanged with shuffles each iteration,
so the fit scales with the number of ratings; the jobs around it stay DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.plans.ratings import ratings_triples
from loomstat.session import shared_dir
from loomstat.sources import tables
from loomstat.sources.sinks import write_lines, write_table

DEFAULT_WEIGHTS = (0.7, 0.3)
DEFAULT_SEED = 42


# ---------------------------------------------------------------- train_test_split

def train_test_split(ratings: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Label every row 'train' or 'test' at random, independently of user and movie.

    The label is a hash of the seed and of the row's place in its file, so it does not depend
    on how the files are cut into tasks. Rows that do not come straight from files are told
    apart by their values, and equal rows by a running number.
    """
    train_share = weights[0] / float(sum(weights))

    def label(*row: str) -> Column:
        draw = F.pmod(F.xxhash64(F.lit(seed), *row), F.lit(1 << 30)) / float(1 << 30)
        return F.when(draw < train_share, "train").otherwise("test")

    try:
        labelled = ratings.withColumn("split", label("_metadata.file_name", "_metadata.row_index"))
        if labelled.columns:  # resolves the names
            return labelled
    except AnalysisException:
        pass
    columns = ratings.columns
    again = F.row_number().over(Window.partitionBy(*columns).orderBy(*columns))
    numbered = ratings.withColumn("repeat_number", again)
    return numbered.withColumn("split", label(*columns, "repeat_number")).drop("repeat_number")


def train_test_split_job(spark: SparkSession, data_dir: str, out: str | None = None,
                         weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    df = train_test_split(tables.ratings(spark, data_dir), weights, seed)
    if out:
        write_table(df, out, partition_by=["split"])
    return df


# ---------------------------------------------------------------- fit / predict

def als(rank: int = 10, iterations: int = 10, reg: float = 0.01, seed: int = DEFAULT_SEED,
        blocks: int | None = None) -> ALS:
    """Explicit-feedback ALS; pairs with an unseen user or movie are dropped when scoring.

    The user and movie factor matrices are split into ``blocks`` blocks each (default: the
    cluster's default parallelism, at least 2), so every core works on each half-step.
    """
    if blocks is None:
        from pyspark import SparkContext
        sc = SparkContext.getOrCreate()
        blocks = max(2, min(sc.defaultParallelism, 4096))
    return ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, implicitPrefs=False,
               userCol="user_id", itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop",
               numUserBlocks=blocks, numItemBlocks=blocks)


def split_triples(ratings: DataFrame, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Validated (user, movie, rating) triples of the train and test sides of the split."""
    triples = ratings_triples(train_test_split(ratings, weights, seed), keep=["split"])
    train = triples.where(F.col("split") == "train").drop("split")
    test = triples.where(F.col("split") == "test").drop("split")
    return train, test


def fit_als(train: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.01,
            seed: int = DEFAULT_SEED) -> ALSModel:
    """Fit the model on (user_id, movie_id, rating) triples with 32-bit ids."""
    return als(rank, iterations, reg, seed).fit(train)


def model_factors(model: ALSModel) -> DataFrame:
    """User and movie factor vectors: kind ('user'/'movie'), id, features."""
    return model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("long").alias("id"), "features") \
        .unionByName(model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("long").alias("id"),
                                              "features"))


def fit_als_job(spark: SparkSession, data_dir: str, out: str | None = None,
                rank: int = 10, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Fit on the train side of the seeded split; with ``out`` the model is saved there."""
    train, _ = split_triples(tables.ratings(spark, data_dir))
    model = fit_als(train, rank, iterations, reg)
    if out:
        model.write().overwrite().save(out)
    return model_factors(model)


def predict_ratings(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Unclipped model scores of (user_id, movie_id) pairs; unseen users or movies give no row."""
    return model.transform(pairs).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("movie_id").cast("long").alias("movie_id"),
        "rating", F.col("prediction").cast("double").alias("prediction"))


def trained_model(train: DataFrame, model_path: str | None = None) -> ALSModel:
    """The model saved at ``model_path`` by ``fit_als_job``, or a fresh fit on ``train``."""
    return ALSModel.load(model_path) if model_path else fit_als(train)


def predict_ratings_job(spark: SparkSession, data_dir: str, out: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """Score the test side of the seeded split with the saved model (or a fresh fit)."""
    train, test = split_triples(tables.ratings(spark, data_dir))
    df = predict_ratings(trained_model(train, model_path), test)
    if out:
        write_table(df, out)
    return df


def mean_squared_error(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: mse over the scored rows (each row once) and n_scored."""
    return scored.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2)).alias("mse"),
                      F.count(F.lit(1)).alias("n_scored"))


def als_holdout_mse(ratings: DataFrame, weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED,
                    rank: int = 10, iterations: int = 10, reg: float = 0.01) -> DataFrame:
    """Split, fit on the train side, report the mean squared error on held-out pairs."""
    train, test = split_triples(ratings, weights, seed)
    return mean_squared_error(predict_ratings(fit_als(train, rank, iterations, reg, seed), test))


def als_holdout_mse_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ratings are read with their declared schema; ``out`` gets 'Mean Squared Error: <mse>'."""
    df = als_holdout_mse(tables.ratings(spark, data_dir))
    if out:
        write_lines(df.select(F.concat(F.lit("Mean Squared Error: "), F.col("mse").cast("string")).alias("line")),
                    out)
    return df


# ---------------------------------------------------------------- als_grid_search

def als_grid_search(ratings: DataFrame, ranks: Sequence[int] = (5, 10, 20),
                    regs: Sequence[float] = (0.01, 0.1, 1.0), iterations: int = 10,
                    weights=DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out error of every (rank, reg) setting on one shared split; one row is chosen.

    The split is written once to the checkpoint folder (cutting its lineage), so every fit
    sees identical rows even if executors are lost between fits; without a checkpoint
    folder it is persisted instead. Only the per-setting metrics (one row each) come back
    to the driver.
    """
    spark = ratings.sparkSession
    train, test = split_triples(ratings, weights, seed)
    if spark.sparkContext.getCheckpointDir():
        train, test = train.checkpoint(), test.checkpoint()
    train, test = train.persist(), test.persist()
    try:
        rows = []
        for rank in ranks:
            for reg in regs:
                m = mean_squared_error(predict_ratings(fit_als(train, rank, iterations, reg, seed), test)).first()
                rows.append((int(rank), float(reg), m["mse"], int(m["n_scored"])))
    finally:
        train.unpersist()
        test.unpersist()
    best = min(rows, key=lambda r: (float("inf") if r[2] is None else r[2], r[0], -r[1]))
    schema = "rank int, reg double, mse double, n_scored bigint, chosen boolean"
    return spark.createDataFrame([(*r, r == best) for r in rows], schema)


def als_grid_search_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = als_grid_search(tables.ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- recommend_top_movies

def recommend_top_movies(model: ALSModel, ratings: DataFrame, k: int = 10, slack: int = 64) -> DataFrame:
    """For every user of the model, the k best-scored movies of the model they never rated.

    Exact without scoring every pair into a table: a user who rated ``h`` of the model's
    movies needs at most the model's top ``k + h`` movies to keep ``k`` unrated ones. Users
    are grouped into tiers by history size (up to ``slack``, then doubling bounds), and
    each tier asks the model for ``k`` + its bound, so every user's candidate list is at
    most about twice what their own history requires. Rated movies are removed from the
    candidates of all tiers together and the best k kept, ties by movie_id ascending.
    """
    spark = ratings.sparkSession
    rated = ratings.select(F.col("user_id").cast("int").alias("user_id"),
                           F.col("movie_id").cast("int").alias("movie_id")).distinct()
    model_items = model.itemFactors.select(F.col("id").alias("movie_id"))
    history = rated.join(model_items, "movie_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    path = shared_dir(spark, "rating-histories")
    model.userFactors.select(F.col("id").alias("user_id")).join(history, "user_id", "left").select(
        "user_id", F.coalesce("h", F.lit(0).cast("long")).alias("h")).write.parquet(path)
    users = spark.read.schema("user_id int, h long").parquet(path)
    longest = users.agg(F.max("h")).first()[0] or 0

    low, bound = -1, slack
    candidates = None
    while candidates is None or low < longest:
        tier = users.where((F.col("h") > low) & (F.col("h") <= bound)).select("user_id")
        found = model.recommendForUserSubset(tier, k + bound)
        candidates = found if candidates is None else candidates.unionByName(found)
        low, bound = bound, bound * 2
    flat = candidates.select("user_id", F.explode("recommendations").alias("r")).select(
        "user_id", F.col("r.movie_id").alias("movie_id"), F.col("r.rating").cast("double").alias("prediction"))
    fresh = flat.join(rated, ["user_id", "movie_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    return fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("rank").cast("int").alias("rank"),
        F.col("movie_id").cast("long").alias("movie_id"), "prediction")


def recommend_top_movies_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10,
                             model_path: str | None = None) -> DataFrame:
    """Recommend against all ratings rows with the saved model (or a fit on the train side)."""
    ratings = tables.ratings(spark, data_dir)
    train, _ = split_triples(ratings)
    df = recommend_top_movies(trained_model(train, model_path), ratings, k)
    if out:
        write_table(df.repartition("user_id"), out, sort_within=["user_id", "rank"])
    return df


# ---------------------------------------------------------------- similar_movies

SIMILAR_BLOCK = 2000  # movies on each side of one comparison


def _most_similar(k: int):
    """The k nearest movies, within one pair of blocks, of every movie of either block."""

    def best(ids: np.ndarray, unit: np.ndarray, other_ids: np.ndarray, other_unit: np.ndarray) -> pd.DataFrame:
        similarity = unit @ other_unit.T
        similarity[ids[:, None] == other_ids[None, :]] = -np.inf
        nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :k]  # ids ascend, so ties go to the smaller
        value = np.take_along_axis(similarity, nearest, 1).ravel()
        rows = pd.DataFrame({"movie_id": np.repeat(ids, nearest.shape[1]), "similar_movie_id": other_ids[nearest.ravel()],
                             "similarity": value})
        return rows[np.isfinite(value)]

    def run(movies: pd.DataFrame) -> pd.DataFrame:
        movies = movies.sort_values("id")
        vectors = np.stack(movies["features"].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
        ids, block = movies["id"].to_numpy(), movies["block"].to_numpy()
        a, b = block == block.min(), block == block.max()
        found = best(ids[a], unit[a], ids[b], unit[b])
        # A pair of different blocks is compared once and serves the movies of both.
        return found if a.all() else pd.concat([found, best(ids[b], unit[b], ids[a], unit[a])])

    return run


def similar_movies(model: ALSModel, k: int = 10, block_rows: int = SIMILAR_BLOCK) -> DataFrame:
    """For each movie, the k movies with the most similar factor vectors (cosine similarity).

    The movies are dealt into blocks of about ``block_rows``. Every two blocks meet in one
    task step, a matrix product of bounded size, which returns only the k best per movie;
    the winners of all steps are merged into the final top k. Ties go to the smaller id.
    """
    items = model.itemFactors.select(F.col("id").cast("long").alias("id"), "features")
    blocks = max(1, -(-items.count() // block_rows))
    dealt = items.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = met.applyInPandas(_most_similar(k), "movie_id long, similar_movie_id long, similarity double")
    w = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), F.col("similar_movie_id").asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("movie_id", "rank", "similar_movie_id", "similarity")


def similar_movies_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10,
                       model_path: str | None = None) -> DataFrame:
    """Similar movies by cosine of the saved model's (or a fresh fit's) movie factors."""
    train, _ = split_triples(tables.ratings(spark, data_dir))
    df = similar_movies(trained_model(train, model_path), k)
    if out:
        write_table(df, out)
    return df
