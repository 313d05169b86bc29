"""What users do with ratings: the sessions they rate in, and the movies they like together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.plans.ratings import ratings_latest
from loomstat.sources import tables
from loomstat.sources.sinks import write_table


# ---------------------------------------------------------------- rating_sessions

def rating_sessions(ratings: DataFrame, gap: int = 86_400) -> DataFrame:
    """Runs of a user's ratings in which each comes at most ``gap`` seconds after the one before.

    Ratings of one movie at one moment are added up before the shuffle; those without a time
    are left out.
    """
    moments = ratings.where("rated_at is not null").groupBy("user_id", "rated_at", "movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    order = Window.partitionBy("user_id").orderBy("rated_at")
    first = F.coalesce(F.col("rated_at") - F.lag("rated_at").over(order) > gap, F.lit(True)).cast("int")
    numbered = moments.withColumn("first", first).withColumn("session", F.sum("first").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"), F.sum("n").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"), (F.sum("total") / F.sum("n")).alias("avg_rating")).drop("session")


RATING_SESSIONS_SQL = """
WITH r AS (SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
           FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE pause > 86400) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM r)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM s GROUP BY user_id, session
"""


def rating_sessions_job(spark: SparkSession, data_dir: str, out: str | None = None, gap: int = 86_400) -> DataFrame:
    df = rating_sessions(tables.ratings(spark, data_dir), gap)
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- movies_liked_together

def movies_liked_together(ratings: DataFrame, min_support: float = 0.2, liked: float = 4) -> DataFrame:
    """Sets of movies that at least ``min_support`` of all users like, as rules: who likes these also likes that one.

    A user's latest rating of a movie counts. Movies too few users like are removed first, so
    a user's list holds only frequent ones; Spark ML's parallel FP-growth finds the sets.
    """
    likes = ratings_latest(ratings).where(F.col("rating") >= liked).select("user_id", "movie_id")
    users = ratings.select("user_id").distinct()
    n_all = users.count()
    least = min_support * n_all * (1 - 1e-12)  # a share that is reached exactly counts
    frequent = likes.groupBy("movie_id").count().where(F.col("count") >= least)
    lists = likes.join(frequent, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("items"))
    share = max(0.0, (least - 0.5) / max(n_all, 1))
    every = users.join(lists, "user_id", "left").select(F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(every).freqItemsets.where(F.col("freq") >= least).select(
        F.array_sort("items").alias("items"), "freq").persist()
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_users"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent"))).drop("items")
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_before"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_alone"))
    confidence = F.col("n_users") / F.col("n_before")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "n_users", (F.col("n_users") / F.lit(n_all)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("n_alone") / F.lit(n_all))).alias("lift"))


def movies_liked_together_job(spark: SparkSession, data_dir: str, out: str | None = None, min_support: float = 0.2) -> DataFrame:
    df = movies_liked_together(tables.ratings(spark, data_dir), min_support)
    if out:
        write_table(df, out)
    return df
