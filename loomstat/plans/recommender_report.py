"""Is the recommender worth it? Its held-out error and its top lists against plain popularity.

    python -m loomstat run recommender_report --data RATINGS_FILE --out DIR
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.operators.aggregates import top_k
from loomstat.plans.recommend import fit_als, mean_squared_error, predict_ratings, recommend_top_movies, split_triples
from loomstat.session import shared_dir
from loomstat.sources.sinks import write_table
from loomstat.sources.text_files import read_ratings


def liked_movies(train: DataFrame, test: DataFrame, liked: float = 4) -> DataFrame:
    """(user_id, movie_id) a top list could have foretold: liked in test, known from train, new to the user."""
    rated = train.select("user_id", "movie_id").distinct()
    return test.where(F.col("rating") >= liked).select("user_id", "movie_id").distinct().join(
        rated.select("movie_id").distinct(), "movie_id", "left_semi").join(
        rated.select("user_id").distinct(), "user_id", "left_semi").join(rated, ["user_id", "movie_id"], "left_anti")


def popular_hits(train: DataFrame, wanted: DataFrame, k: int = 10) -> DataFrame:
    """The rows of ``wanted`` that are among the ``k`` most rated movies new to their user; ties by movie_id.

    No list is built: a movie is on it if its popularity rank, less the more popular movies the
    user has rated, is at most ``k``. Movies beyond ``k`` plus the longest history are on none.
    """
    rated = train.select("user_id", "movie_id").distinct()
    longest = rated.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    popular = train.groupBy("movie_id").agg(F.count("*").alias("n"))
    ranks = top_k(popular, [F.desc("n"), F.col("movie_id")], k + longest, rank_col="place").select("movie_id", "place")
    both = rated.withColumn("known", F.lit(1)).unionByName(wanted.withColumn("known", F.lit(0))).join(ranks, "movie_id")
    known_before = F.sum("known").over(Window.partitionBy("user_id").orderBy("place"))
    return both.withColumn("before", known_before).where((F.col("known") == 0) & (F.col("place") - F.col("before") <= k)).select(
        "user_id", "movie_id")


def list_quality(wanted: DataFrame, hits: DataFrame, k: int = 10) -> DataFrame:
    """One row: users with a movie to find, the share with a hit, mean precision and recall of their lists."""
    found = hits.groupBy("user_id").agg(F.count("*").alias("hits"))
    users = wanted.groupBy("user_id").agg(F.count("*").alias("liked")).join(found, "user_id", "left").fillna(0, ["hits"])
    return users.agg(F.count("*").alias("users"), F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
                     F.avg(F.col("hits") / k).alias("precision"), F.avg(F.col("hits") / F.col("liked")).alias("recall"))


def recommender_report_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10, liked: float = 4) -> DataFrame:
    """Compare the fitted recommender ('model') with popularity ('popular') on held-out ratings.

    ``data_dir`` is a file or folder of lines user::movie::rating[::timestamp]; a malformed
    line fails the job. Returns method, users, hit_rate, precision, recall and mse (of the
    same held-out ratings, by the model and by each movie's mean). With ``out`` the report is
    written to ``out``/report and the model to ``out``/model.
    """
    path = shared_dir(spark, "ratings-split")
    for name, part in zip(("train", "test"), split_triples(read_ratings(spark, data_dir))):
        part.write.parquet(f"{path}/{name}")
    train, test = spark.read.parquet(f"{path}/train"), spark.read.parquet(f"{path}/test")
    model = fit_als(train)
    wanted = liked_movies(train, test, liked)
    listed = recommend_top_movies(model, train, k).select("user_id", "movie_id")
    scored = predict_ratings(model, test)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    rows = [("model", listed.join(wanted, ["user_id", "movie_id"], "left_semi"), mean_squared_error(scored)),
            ("popular", popular_hits(train, wanted, k), mean_squared_error(scored.join(means, "movie_id"), prediction="mean"))]
    parts = [list_quality(wanted, hits, k).crossJoin(mse.select("mse")).select(F.lit(name).alias("method"), "*")
             for name, hits, mse in rows]  # one row each
    df = parts[0].unionByName(parts[1])
    if out:
        model.write().overwrite().save(f"{out}/model")
        write_table(df, f"{out}/report")
    return df
