"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame; ``run`` writes every result as Parquet on shared storage and hands it to the next
step, so a lost executor costs at most one step. All steps but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm import exact_dedup, language, mixing, near_dedup, packing
from loomstat.llm.stored import fresh_name, stored
from loomstat.llm.tokens import tokenizer_path

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language; set ``lang`` to the language found.

    The model learns from the labelled documents themselves. When none is labelled there is
    no language to tell, and every document with letters stays as it is.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language_found, score = fresh_name("found", docs), fresh_name("score", docs)
    found = language.with_language(docs, model, language_found, score)
    sure = (F.col(language_found) != language.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).withColumn("lang", F.col(language_found)).select(*docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a number for every row, and that column's name.

    Decisions are made per row: a doc_id may be missing or name several different texts.
    """
    row = fresh_name("row", docs)
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every distinct text, the one with the largest doc_id."""
    rows, row = _numbered(docs)
    found = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col(f"doc_id.{row}").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    rows, row = _numbered(docs)
    found = near_dedup.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    return rows.join(found.where("kept").select(F.col("doc_id").alias(row)), row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of groups below their target weight, up to twice; every document is used."""
    mixed = mixing.mix(docs, mixing.corpus_levels(), weights=mixing.CORPUS_WEIGHTS, min_epochs=1, max_epochs=2)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 2048."""
    return packing.pack(stored(packing.document_pieces(docs, tokenizer_path("word_bpe_49k.json")), "pieces"))


STAGES = [
    ("language", keep_known_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
