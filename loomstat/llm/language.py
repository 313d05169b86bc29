"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts, per language, the n-grams of a bounded sample of labelled texts. The
model is one matrix of log probabilities (``BUCKETS`` rows, one column per language); it is
broadcast, and every task scores whole texts in batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.arrow_text import slices

BUCKETS = 1 << 16
UNKNOWN = "und"
# About this many labelled texts of each language are used for training.
SAMPLE_PER_LANGUAGE = 4000
BLOCK_CHARS = 1 << 20

_IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, bucket) of every 2-gram and 3-gram around a letter, in bounded blocks.

    Letters are lower-cased and everything else is a space, so digits and markup count only
    as borders of words. Texts are processed whole; a block holds about ``BLOCK_CHARS``.
    """
    padded = (f" {t.lower()} " for t in texts)
    pieces = ((i, t[at : at + BLOCK_CHARS + 2]) for i, t in enumerate(padded) for at in range(0, len(t) - 2, BLOCK_CHARS))
    held: list[tuple[int, str]] = []
    size = 0
    for i, piece in pieces:
        held.append((i, piece))
        size += len(piece)
        if size >= BLOCK_CHARS:
            yield _gram_block(held)
            held, size = [], 0
    if held:
        yield _gram_block(held)


def _gram_block(held: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    code = np.frombuffer("".join(t for _, t in held).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for _, t in held])
    letter = _IS_LETTER[code]
    code = np.where(letter, code, np.uint32(32))
    centre = np.flatnonzero(letter[1:-1]) + 1
    # The first and last character of a piece are borders or belong to the neighbouring piece.
    starts = np.cumsum(lengths) - lengths
    edge = np.zeros(len(code), bool)
    edge[starts] = edge[starts + lengths - 1] = True
    centre = centre[~edge[centre]]
    left, mid, right = code[centre - 1], code[centre], code[centre + 1]
    two = (left * np.uint32(0x9E3779B1) + mid * np.uint32(0x85EBCA77)) ^ np.uint32(0x27D4EB2F)
    three = two * np.uint32(0xC2B2AE3D) + right * np.uint32(0x165667B1)
    buckets = np.stack([two, three], 1)
    buckets = ((buckets ^ (buckets >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    index = np.repeat(np.array([i for i, _ in held]), lengths)[centre]
    return index, buckets


@dataclass
class LanguageModel:
    """Languages and the log probability of every n-gram bucket under each (``BUCKETS`` x languages)."""

    languages: list[str]
    log_probability: np.ndarray

    def scores(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most probable language of every text and its posterior probability (equal priors)."""
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts), bool)
        for index, buckets in grams(texts):
            if len(index):
                each = self.log_probability[buckets[:, 0]] + self.log_probability[buckets[:, 1]]
                first = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
                np.add.at(total, index[first], np.add.reduceat(each, first, dtype=np.float64))
                seen[index] = True
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(1)
        sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen)], np.where(seen, sure, 0.0)


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on columns text and lang; rows with a null in either are ignored.

    Uses every labelled row of a language with up to ``per_language`` of them, else a sample
    of about that many, drawn by a hash of the text. The n-gram counts come to the driver as
    at most ``BUCKETS`` rows per language. Without labelled rows the model knows no language.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    shares = labelled.groupBy("lang").count().select("lang", F.least(F.lit(1.0), per_language / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("text", "lang")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for index, buckets in grams(batch["text"].to_pylist()):
                for lang in set(langs[index]):
                    own = buckets[langs[index] == lang].ravel()
                    totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=BUCKETS)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                                             ["lang", "bucket", "n"])

    counted = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.zeros((BUCKETS, len(languages)))
    if languages:
        place = {lang: k for k, lang in enumerate(languages)}
        counts[rows["bucket"].to_numpy(), [place[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
        counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32) if languages else counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score (0 to 1).

    Only the text decides. A text that is null or has no letter is ``und`` with score 0.
    Rows keep their doc_id, also when it is null or repeated; other columns are ignored.
    """
    return with_language(docs.select("doc_id", "text"), model, "lang_pred", "score", keep=["doc_id"])


def with_language(docs: DataFrame, model: LanguageModel, language: str, score: str, keep: list[str] | None = None) -> DataFrame:
    """As ``identify_languages``, with the columns ``keep`` (default: all); the two new names must not be taken."""
    keep = keep or docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for part in slices(batch):
                langs, scores = shared.value.scores([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(langs, pa.string()), pa.array(scores)],
                                                 [*keep, language, score])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.mapInArrow(predict, f"{kinds}`{language}` string, `{score}` double")


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """True for the rows of one fold: the CRC-32 of the id's decimal text, modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"), 4)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
