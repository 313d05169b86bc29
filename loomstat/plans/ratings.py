"""Statistics over movie ratings: validated triples, per-movie and per-user profiles, genres.

Ratings are skewed (one movie is far more popular than the rest; user activity is long
tailed). Every job here aggregates ratings per movie or per user first -- a partial
aggregation, so the popular movie costs one row per task in the shuffle -- and joins the
small catalogue only to the aggregated rows, with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.operators.aggregates import latest_per_key, top_k
from loomstat.operators.joins import checked_broadcast
from loomstat.sources import tables
from loomstat.sources.sinks import write_table

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ratings(spark, data_dir)


# ---------------------------------------------------------------- ratings_triples

def ratings_triples(ratings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(user_id, movie_id, rating) with 32-bit ids; a malformed row fails the whole job.

    A null id or rating, or an id outside the 32-bit signed range, raises an error when
    the row is evaluated instead of being skipped. ``keep`` names extra columns passed through.
    """
    def checked_id(c: str):
        ok = F.col(c).isNotNull() & F.col(c).between(INT_MIN, INT_MAX)
        return F.when(ok, F.col(c).cast("int")).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed rating row: bad {c} "), F.coalesce(F.col(c).cast("string"), F.lit("null")))))

    rating = F.when(F.col("rating").isNotNull(), F.col("rating")).otherwise(
        F.raise_error(F.lit("malformed rating row: null rating")))
    return ratings.select(checked_id("user_id").alias("user_id"), checked_id("movie_id").alias("movie_id"),
                          rating.cast("double").alias("rating"), *(keep or []))


RATINGS_TRIPLES_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating FROM ratings
"""


def ratings_triples_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = ratings_triples(_ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- simple profiles

def global_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean of all ratings and the number of rows."""
    return ratings.agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n"))


GLOBAL_MEAN_RATING_SQL = "SELECT avg(rating) AS mean_rating, count(*) AS n FROM ratings"


def global_mean_rating_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = global_mean_rating(_ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"


def rating_histogram_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = rating_histogram(_ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: rows, distinct raters, mean rating, and the title (null if unknown)."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
    titles = checked_broadcast(movies.select("movie_id", "title"))
    return stats.join(titles, "movie_id", "left").select("movie_id", "title", "n_ratings", "n_users", "avg_rating")


MOVIE_RATING_STATS_SQL = """
SELECT s.movie_id, m.title, s.n_ratings, s.n_users, s.avg_rating FROM (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
  FROM ratings GROUP BY movie_id) s LEFT JOIN movies m ON s.movie_id = m.movie_id
"""


def movie_rating_stats_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = movie_rating_stats(_ratings(spark, data_dir), tables.movies(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The k best mean ratings among movies with at least ``min_ratings`` rows, ranked 1..k."""
    stats = movie_rating_stats(ratings, movies).where(F.col("n_ratings") >= min_ratings)
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k(stats, order, k, rank_col="rank").select(
        F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "avg_rating")


TOP_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings, avg_rating
FROM ({MOVIE_RATING_STATS_SQL}) WHERE n_ratings >= 50
ORDER BY avg_rating DESC, n_ratings DESC, movie_id LIMIT 10
"""


def top_rated_movies_job(spark: SparkSession, data_dir: str, out: str | None = None,
                         k: int = 10, min_ratings: int = 50) -> DataFrame:
    df = top_rated_movies(_ratings(spark, data_dir), tables.movies(spark, data_dir), k, min_ratings)
    if out:
        write_table(df, out)
    return df


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last non-null rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


def user_activity_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = user_activity(_ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- genre_avg_rating

def genre_avg_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating, rows and rated movies per genre; a rating counts for each genre of its movie.

    Ratings are reduced to (count, sum) per movie before meeting the catalogue, so the
    genre explosion runs over one row per movie instead of one per rating.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    catalogue = checked_broadcast(movies.select("movie_id", "genres"))
    genres = per_movie.join(catalogue, "movie_id", "inner").select(
        "movie_id", "c", "s", F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre"))
    return genres.groupBy("genre").agg(
        F.sum("c").alias("n_ratings"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


GENRE_AVG_RATING_SQL = """
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT movie_id) AS n_movies FROM (
  SELECT r.movie_id, r.rating, unnest(list_distinct(string_split(m.genres, '|'))) AS genre
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id)
GROUP BY genre
"""


def genre_avg_rating_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = genre_avg_rating(_ratings(spark, data_dir), tables.movies(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- ratings_latest

def ratings_latest(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie (null time oldest; ties: larger rating)."""
    return latest_per_key(ratings, ["user_id", "movie_id"], ["rated_at", "rating"])


RATINGS_LATEST_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM ratings) WHERE rn = 1
"""


def ratings_latest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """With ``out``, the result is written as a table clustered by (user_id, movie_id)."""
    df = ratings_latest(_ratings(spark, data_dir)).select("user_id", "movie_id", "rating", "rated_at")
    if out:
        write_table(df.repartition("user_id", "movie_id"), out, sort_within=["user_id", "movie_id"])
    return df


# ---------------------------------------------------------------- mse_item_mean

def mse_item_mean(ratings: DataFrame) -> DataFrame:
    """Mean squared error of predicting each rating by its movie's mean rating.

    The squared errors of a movie add up to its variance times its ratings, so one
    aggregation per movie is enough, and a popular movie costs one partial row per task.
    """
    movies = ratings.groupBy("movie_id").agg(F.var_pop("rating").alias("v"), F.count("rating").alias("c"))
    return movies.agg((F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("mse"), F.sum("c").alias("n"))


MSE_ITEM_MEAN_SQL = """
SELECT avg(power(rating - m, 2)) AS mse, count(*) AS n
FROM ratings JOIN (SELECT movie_id, avg(rating) AS m FROM ratings GROUP BY movie_id) USING (movie_id)
"""


def mse_item_mean_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = mse_item_mean(_ratings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- user_genre_affinity

def user_genre_affinity(ratings: DataFrame, movies: DataFrame, top: int = 3, min_ratings: int = 3) -> DataFrame:
    """Per user, the genres they rate furthest above their own mean rating.

    A rating counts once for every genre of its movie. ``lift`` is the user's mean rating in
    the genre minus the user's mean over all their ratings, also of movies absent from the
    catalogue; genres without a positive lift, or with fewer than ``min_ratings`` of the
    user's ratings, are left out. Ratings are first reduced per (user, movie), and the window that
    picks each user's ``top`` genres sees one row per (user, genre).
    """
    catalogue = checked_broadcast(movies.select("movie_id", F.array_distinct(F.split("genres", r"\|", -1)).alias("g")))
    per_pair = ratings.groupBy("user_id", "movie_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
    rated = per_pair.join(catalogue, "movie_id", "inner")
    user = per_pair.groupBy("user_id").agg((F.sum("s") / F.sum("c")).alias("user_mean"))
    genre = rated.select("user_id", "s", "c", F.explode("g").alias("genre")).groupBy("user_id", "genre").agg(
        (F.sum("s") / F.sum("c")).alias("genre_mean"), F.sum("c").alias("n_ratings"))
    scored = genre.where(F.col("n_ratings") >= min_ratings).join(user, "user_id").withColumn(
        "lift", F.col("genre_mean") - F.col("user_mean")).where("lift > 0")
    w = Window.partitionBy("user_id").orderBy(F.col("lift").desc(), F.col("genre").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "user_id", "rank", "genre", "n_ratings", "genre_mean", "user_mean", "lift")


USER_GENRE_AFFINITY_SQL = """
WITH r AS (SELECT r.user_id, r.movie_id, r.rating, m.genres FROM ratings r JOIN movies m USING (movie_id)),
u AS (SELECT user_id, avg(rating) AS user_mean FROM ratings GROUP BY user_id),
g AS (SELECT user_id, genre, avg(rating) AS genre_mean, count(*) AS n_ratings
      FROM (SELECT user_id, rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM r) GROUP BY user_id, genre),
s AS (SELECT g.user_id, genre, n_ratings, genre_mean, user_mean, genre_mean - user_mean AS lift
      FROM g JOIN u USING (user_id) WHERE n_ratings >= 3 AND genre_mean > user_mean)
SELECT user_id, rank, genre, n_ratings, genre_mean, user_mean, lift FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY lift DESC, genre) AS INTEGER) AS rank FROM s)
WHERE rank <= 3
"""


def user_genre_affinity_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = user_genre_affinity(_ratings(spark, data_dir), tables.movies(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- movie_yearly_ratings

def movie_yearly_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar year of ``rated_at`` (UTC): rating count and mean rating.

    The year comes from whole days since the epoch, so it does not depend on the session
    time zone; rows without a rating time are left out.
    """
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / F.lit(86400)).cast("int"))
    return ratings.where(F.col("rated_at").isNotNull()).groupBy("movie_id", F.year(day).alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))


MOVIE_YEARLY_RATINGS_SQL = """
SELECT movie_id, CAST(year(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""


def movie_yearly_ratings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = movie_yearly_ratings(_ratings(spark, data_dir))
    if out:
        write_table(df, out, partition_by=["year"])
    return df
