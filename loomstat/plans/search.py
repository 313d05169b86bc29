"""Search the corpus: the documents that match a query's words best, by BM25."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import letter_tokens
from loomstat.plans import sql_text as S
from loomstat.sources import tables
from loomstat.sources.sinks import write_table

QUERIES = ("whale ocean Ahab", "creature death nature")
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
TIE = 1e-9  # scores closer than this are equal


def search_documents(lines: DataFrame, queries: Sequence[str] = QUERIES, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every query: query, rank, doc_id, score; ties by doc_id.

    Words are lower-cased runs of ASCII letters. Only counts of the queries' words leave a
    task, so the shuffle does not carry the corpus.
    """
    spark = lines.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    words = asked.select("query", F.explode(F.array_distinct(letter_tokens("query"))).alias("word"))
    wanted = [r.word for r in words.select("word").distinct().collect()]
    tokens = lines.select("doc_id", letter_tokens("value").alias("tokens"))
    lengths = tokens.groupBy("doc_id").agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("length"))
    size = lengths.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length"))
    counts = tokens.select("doc_id", F.explode(F.filter("tokens", lambda t: t.isin(wanted))).alias("word")).groupBy(
        "doc_id", "word").agg(F.count("*").alias("n"))
    holding = counts.groupBy("word").agg(F.count("*").alias("d"))  # at most one row per query word
    d, n = F.col("d"), F.col("n")
    rarity = F.log(1 + (F.col("documents") - d + 0.5) / (d + 0.5))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    each = counts.join(lengths, "doc_id").join(F.broadcast(holding), "word").join(F.broadcast(size)).join(
        F.broadcast(words), "word").select("query", "doc_id", (rarity * (SATURATION + 1) * n / (n + SATURATION * long)).alias("part"))
    scored = each.groupBy("query", "doc_id").agg(F.sum("part").alias("score"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    last = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).groupBy("query").agg(
        F.min("score").alias("last"))
    near = scored.join(F.broadcast(last), "query").where(F.col("score") > F.col("last") - TIE)
    apart = F.coalesce(F.lag("score").over(best) - F.col("score") >= TIE, F.lit(False)).cast("int")
    level = near.withColumn("apart", apart).withColumn("level", F.sum("apart").over(best))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("level", "doc_id"))
    return level.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")


SEARCH_DOCUMENTS_SQL = f"""
WITH q AS (SELECT query, unnest(list_distinct({S.letter_tokens('query')})) AS word
           FROM (VALUES {", ".join(f"('{q}')" for q in QUERIES)}) AS v(query)),
t AS (SELECT doc_id, {S.letter_tokens('value')} AS tokens FROM corpus_lines),
l AS (SELECT doc_id, sum(len(tokens)) AS length FROM t GROUP BY doc_id),
c AS (SELECT doc_id, word, count(*) AS n FROM (SELECT doc_id, unnest(tokens) AS word FROM t) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word),
s AS (SELECT query, doc_id, sum(ln(1 + ((SELECT count(*) FROM l) - d + 0.5) / (d + 0.5))
             * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM l)))) AS score
      FROM q JOIN c USING (word) JOIN d USING (word) JOIN l USING (doc_id) GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s QUALIFY rank <= 10
"""


def search_documents_job(spark: SparkSession, data_dir: str, out: str | None = None, queries: Sequence[str] = QUERIES,
                         k: int = 10) -> DataFrame:
    df = search_documents(tables.corpus_lines(spark, data_dir), queries, k)
    if out:
        write_table(df, out)
    return df
