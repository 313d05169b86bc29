"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the full hash.

Each level looks only at texts that share the previous level's key with another text. The
surviving keys travel as a fixed-size table of flags (``stored.flags``), so texts are never
shuffled: they are read, hashed where they stand, and only ids and hashes move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.stored import flags, stored, with_flag

PREFIX_CHARS = 200


def _repeated(keys: DataFrame) -> DataFrame:
    """Flags for the values of column ``key`` that occur at least twice."""
    return flags(keys.groupBy("key").count().where("count > 1"), F.col("key"))


def exact_duplicates(docs: DataFrame, normalise: Callable[[Column], Column] | None = None,
                     digest_all: bool = False) -> DataFrame:
    """Group rows of equal text; of each group the row with the largest doc_id stays.

    ``docs`` has doc_id and text; other columns are ignored. ``normalise`` maps the text
    column to what is compared (default: the text as it is). Returns one row per row of
    ``docs``: doc_id, keep_id (doc_id of the row that stays), group_size, kept, text_sha256
    (of the normalised text in UTF-8; null for texts that an earlier level found unique,
    unless ``digest_all``).

    A null text counts as empty. A row without doc_id stays only if its group has no row
    with one. An exact repeat of a whole row has the same doc_id and the same answer.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = normalise(text) if normalise else text
    rows = docs.select(F.col("doc_id"), text.alias("text")).withColumn(
        "length_key", F.xxhash64(F.octet_length("text")))
    prefix_key = F.when(F.col("again"), F.xxhash64("length_key", F.substring("text", 1, PREFIX_CHARS)))
    by_length = F.broadcast(_repeated(rows.select(F.col("length_key").alias("key"))))
    rows = with_flag(rows, F.col("length_key"), by_length, "again").withColumn("prefix_key", prefix_key)
    by_prefix = _repeated(rows.where("again").select(F.col("prefix_key").alias("key")))
    rows = with_flag(rows.drop("again"), F.col("prefix_key"), by_prefix, "again")
    digest = F.sha2("text", 256)
    hashed = stored(rows.select("doc_id", "again", (digest if digest_all else F.when(F.col("again"), digest)).alias(
        "text_sha256")), "digests")
    groups = hashed.where("again").groupBy(F.col("text_sha256").alias("digest")).agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")).where("size > 1")
    # Unique texts carry a key of their own, so they spread instead of meeting under null.
    own_key = F.coalesce("text_sha256", F.col("doc_id").cast("string"), F.lit(""))
    keep = F.coalesce("largest", "doc_id")
    return hashed.join(groups, own_key == F.col("digest"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the ``documents`` table, with the digest of every text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), digest_all=True)
