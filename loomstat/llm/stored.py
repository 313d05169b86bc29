"""Intermediate tables on the cluster's shared storage, and fixed-size membership filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.session import shared_dir

# Words of 64 flags each: 2^17 words are 8.4 million flags in a broadcast of about 2 MB.
FLAG_WORDS = 1 << 17


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files, also after an executor is lost.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _word(key: Column, words: int) -> Column:
    return F.pmod(key, F.lit(words)).cast("int")


def _bit(key: Column) -> Column:
    place = F.pmod(F.shiftrightunsigned(key, 40), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def flags(keys: DataFrame, key: Column, words: int = FLAG_WORDS) -> DataFrame:
    """A table of at most ``words`` rows that flags every hashed ``key`` (a 64-bit integer)."""
    marked = keys.where(key.isNotNull()).select(_word(key, words).alias("flag_word"), _bit(key).alias("flag_bit"))
    return marked.groupBy("flag_word").agg(F.bit_or("flag_bit").alias("flag_bits"))


def with_flag(df: DataFrame, key: Column, flagged: DataFrame, name: str, words: int = FLAG_WORDS) -> DataFrame:
    """Add boolean ``name``: true for every flagged key, and for few others while the table is sparse.

    The table is broadcast; its row count is bounded by ``words`` whatever the data. A full
    table answers true for more keys, which costs the caller work and never loses a row.
    """
    probe = df.withColumn("probe_word", _word(key, words)).withColumn("probe_bit", _bit(key))
    joined = probe.join(F.broadcast(flagged), F.col("probe_word") == F.col("flag_word"), "left")
    hit = F.coalesce(F.col("flag_bits").bitwiseAND(F.col("probe_bit")) != 0, F.lit(False))
    return joined.select(*[F.col(c) for c in df.columns], hit.alias(name))
