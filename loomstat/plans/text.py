"""Text statistics over prose lines: token, keyword, character and bigram counts.

Lines are tokenised with native array expressions (``loomstat.functions.text``), the
arrays are exploded and counted. Spark fuses tokenising, exploding and the partial
(map-side) count into one code-generated stage, so what crosses the shuffle is one
(token, partial count) row per distinct token per task, not one row per token: a very
common word costs one row per task. Long lines are processed whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.text import bigrams, is_blank, letter_tokens, letters_only_tokens, non_space_chars, space_tokens
from loomstat.operators.aggregates import count_by, top_k
from loomstat.plans import sql_text as S
from loomstat.sources import tables
from loomstat.sources.sinks import write_key_values, write_lines, write_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.corpus_lines(spark, data_dir)


# ---------------------------------------------------------------- token tables

def space_token_table(lines: DataFrame) -> DataFrame:
    """One row per space token: (line_id, pos, token), pos 1-based."""
    return lines.select("line_id", F.posexplode(space_tokens("value")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


SPACE_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, {S.space_tokens('value')} AS t FROM corpus_lines)
"""


def space_tokens_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Table of every line's space tokens with their 1-based positions."""
    df = space_token_table(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def letter_token_table(lines: DataFrame) -> DataFrame:
    """One row per lower-cased letter token: (line_id, doc_id, pos, token), pos 1-based."""
    return lines.select("line_id", "doc_id", F.posexplode(letter_tokens("value")).alias("p", "token")).select(
        "line_id", "doc_id", (F.col("p") + 1).cast("int").alias("pos"), "token")


LETTER_TOKENS_SQL = f"""
SELECT line_id, doc_id, CAST(unnest(generate_series(1, len(t))) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, doc_id, {S.letter_tokens('value')} AS t FROM corpus_lines)
"""


def letter_tokens_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Table of every line's lower-cased letter tokens with document and 1-based position."""
    df = letter_token_table(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- word_count

def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every space token, exactly as written (the empty token included)."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return count_by(words, ["word"])


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({S.space_tokens('value')}) AS word FROM corpus_lines)
GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = word_count(_lines(spark, data_dir))
    if out:
        write_key_values(df, out, sort_by=["word"])
    return df


# ---------------------------------------------------------------- keyword_count_exact

def keyword_count_exact(lines: DataFrame, words: Sequence[str] = ("whale", "ocean", "Ahab")) -> DataFrame:
    """Case-sensitive keyword matches among space tokens with non-letters deleted."""
    cleaned = lines.select(F.explode(letters_only_tokens("value")).alias("word"))
    return count_by(cleaned.where(F.col("word").isin(*sorted(set(words)))), ["word"])


KEYWORD_COUNT_EXACT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT regexp_replace(unnest({S.space_tokens('value')}), '[^A-Za-z]', '', 'g') AS word FROM corpus_lines)
WHERE word IN ('whale', 'ocean', 'Ahab') GROUP BY word
"""


def keyword_count_exact_job(spark: SparkSession, data_dir: str, out: str | None = None,
                            words: Sequence[str] = ("whale", "ocean", "Ahab")) -> DataFrame:
    df = keyword_count_exact(_lines(spark, data_dir), words)
    if out:
        write_key_values(df, out, sort_by=["word"])
    return df


# ---------------------------------------------------------------- initial_letter_count

def initial_letter_count(lines: DataFrame) -> DataFrame:
    """Cleaned (letters-only) non-empty tokens counted by lower-cased first letter."""
    cleaned = lines.select(F.explode(letters_only_tokens("value")).alias("w"))
    return count_by(cleaned, [F.lower(F.substring("w", 1, 1)).alias("letter")])


INITIAL_LETTER_COUNT_SQL = f"""
SELECT lower(left(w, 1)) AS letter, count(*) AS n FROM (
  SELECT regexp_replace(unnest({S.space_tokens('value')}), '[^A-Za-z]', '', 'g') AS w FROM corpus_lines)
WHERE w <> '' GROUP BY 1
"""


def initial_letter_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = initial_letter_count(_lines(spark, data_dir))
    if out:
        write_key_values(df, out, sort_by=["letter"])
    return df


# ---------------------------------------------------------------- char_count

def char_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every non-whitespace code point (case, digits, symbols, non-ASCII kept)."""
    return count_by(lines.select(F.explode(non_space_chars("value")).alias("ch")), ["ch"])


CHAR_COUNT_SQL = f"""
SELECT ch, count(*) AS n FROM (
  SELECT unnest(string_split(regexp_replace(value, '[{S.WHITE_SPACE_CLASS}\\x{{1C}}-\\x{{1F}}]', '', 'g'), '')) AS ch
  FROM corpus_lines)
WHERE ch <> '' GROUP BY ch
"""


def char_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = char_count(_lines(spark, data_dir))
    if out:
        write_lines(df, out)
    return df


# ---------------------------------------------------------------- keyword_count_folded

def keyword_count_folded(lines: DataFrame, words: Sequence[str] = ("creature", "death", "nature")) -> DataFrame:
    """Keyword matches among lower-cased runs of a-z ("whale's" gives 'whale' and 's')."""
    toks = lines.select(F.explode(letter_tokens("value")).alias("word"))
    return count_by(toks.where(F.col("word").isin(*sorted(set(words)))), ["word"])


KEYWORD_COUNT_FOLDED_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({S.letter_tokens('value')}) AS word FROM corpus_lines)
WHERE word IN ('creature', 'death', 'nature') GROUP BY word
"""


def keyword_count_folded_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             words: Sequence[str] = ("creature", "death", "nature")) -> DataFrame:
    """With ``out`` the counts (one row per keyword at most) are also printed."""
    df = keyword_count_folded(_lines(spark, data_dir), words)
    if out:
        for row in df.orderBy("word").collect():
            print(f"{row.word}\t{row.n}")
        write_lines(df, out, sort_by=["word"])
    return df


# ---------------------------------------------------------------- bigrams

def bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every adjacent pair of letter tokens within one line."""
    # tokens come out of a one-row generator so the pair expression, which reads the token
    # array four times, does not re-run the tokenising regex each time
    tokens = lines.select(F.inline(F.array(F.struct(letter_tokens("value").alias("t")))))
    pairs = tokens.select(F.explode(bigrams("t")).alias("b")).select("b.w1", "b.w2")
    return count_by(pairs, ["w1", "w2"])


BIGRAM_COUNT_SQL = f"""
SELECT t[i] AS w1, t[i + 1] AS w2, count(*) AS n FROM (
  SELECT t, unnest(generate_series(1, len(t) - 1)) AS i
  FROM (SELECT {S.letter_tokens('value')} AS t FROM corpus_lines))
GROUP BY 1, 2
"""


def bigram_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = bigram_count(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def top_bigrams(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent bigrams, ties by ascending (w1, w2)."""
    counts = bigram_count(lines)
    return top_k(counts, [F.col("n").desc(), F.col("w1").asc(), F.col("w2").asc()], k)


TOP_BIGRAMS_SQL = f"SELECT * FROM ({BIGRAM_COUNT_SQL}) ORDER BY n DESC, w1, w2 LIMIT 20"


def top_bigrams_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 20) -> DataFrame:
    df = top_bigrams(_lines(spark, data_dir), k)
    if out:
        df.select(F.concat_ws("\t", F.concat_ws(" ", "w1", "w2"), F.col("n").cast("string")).alias("value")) \
            .coalesce(1).write.mode("overwrite").text(out)
    return df


# ---------------------------------------------------------------- top_words

def letter_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased letter token."""
    return count_by(lines.select(F.explode(letter_tokens("value")).alias("word")), ["word"])


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent letter tokens with rank 1..k, ties by ascending word."""
    return top_k(letter_word_count(lines), [F.col("n").desc(), F.col("word").asc()], k, rank_col="rank") \
        .select("word", "n", F.col("rank").cast("int").alias("rank"))


TOP_WORDS_SQL = f"""
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank FROM (
  SELECT word, count(*) AS n FROM (SELECT unnest({S.letter_tokens('value')}) AS word FROM corpus_lines)
  GROUP BY word)
ORDER BY n DESC, word LIMIT 20
"""


def top_words_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 20) -> DataFrame:
    df = top_words(_lines(spark, data_dir), k)
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- inverted_index

def inverted_index_runs(lines: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Posting runs: per letter token and line-id range, the distinct lines holding it.

    Rows are (word, bucket, n, line_ids) with line_ids ascending and every id in
    ``[bucket << bucket_bits, (bucket + 1) << bucket_bits)``, so no row holds more than
    ``2 ** bucket_bits`` ids however common the word. (word, line_id) pairs are counted
    first, which spreads a common word over many tasks. This is the form to store when
    one word's full posting list would be too large for a single row.
    """
    postings = (
        lines.select("line_id", F.explode(letter_tokens("value")).alias("word"))
        .groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("k"))
    )
    return postings.groupBy("word", F.shiftright("line_id", bucket_bits).alias("bucket")).agg(
        F.sum("k").alias("n"), F.sort_array(F.collect_list("line_id")).alias("line_ids"))


INVERTED_INDEX_RUNS_SQL = f"""
SELECT word, line_id >> 20 AS bucket, count(*) AS n, list_sort(list(DISTINCT line_id)) AS line_ids
FROM (SELECT line_id, unnest({S.letter_tokens('value')}) AS word FROM corpus_lines)
GROUP BY word, bucket
"""


def inverted_index_runs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = inverted_index_runs(_lines(spark, data_dir))
    if out:
        write_table(df, out, sort_within=["word", "bucket"])
    return df


def inverted_index(lines: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """For each letter token: the distinct lines holding it (ascending), line and token counts.

    Built from ``inverted_index_runs``: runs are sorted in parallel, and the final step per
    word only appends its runs in range order.
    """
    runs = inverted_index_runs(lines, bucket_bits)
    return runs.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "line_ids"))), lambda r: r["line_ids"]))
        .alias("line_ids"),
    ).select("word", F.size("line_ids").cast("long").alias("n_lines"), "n", "line_ids")


INVERTED_INDEX_SQL = f"""
SELECT word, count(DISTINCT line_id) AS n_lines, count(*) AS n, list_sort(list(DISTINCT line_id)) AS line_ids
FROM (SELECT line_id, unnest({S.letter_tokens('value')}) AS word FROM corpus_lines)
GROUP BY word
"""


def inverted_index_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = inverted_index(_lines(spark, data_dir))
    if out:
        write_table(df, out, sort_within=["word"])
    return df


# ---------------------------------------------------------------- keyword_lines

def keyword_lines(lines: DataFrame, words: Sequence[str] = ("whale", "ocean")) -> DataFrame:
    """Lines holding at least one keyword as a letter token, with the number of hits.

    A keyword is a letter token of a line exactly when it occurs in the lower-cased line
    with no letter a-z on either side, so one regular expression both selects the lines
    (pushed as a plain filter) and counts the hits. A map-only job: no shuffle.
    """
    keys = "|".join(re.escape(w) for w in sorted(set(words))) or "(?!)"  # no keyword, no line
    pattern = f"(?<![a-z])(?:{keys})(?![a-z])"
    low = F.lower("value")
    return lines.where(low.rlike(pattern)).select(
        "line_id", "doc_id", "line_no", "value",
        F.size(F.regexp_extract_all(low, F.lit(pattern), 0)).cast("long").alias("hits"))


KEYWORD_LINES_SQL = f"""
SELECT line_id, doc_id, line_no, value, hits FROM (
  SELECT *, len(list_filter({S.letter_tokens('value')}, lambda x: x IN ('whale', 'ocean'))) AS hits FROM corpus_lines)
WHERE hits > 0
"""


def keyword_lines_job(spark: SparkSession, data_dir: str, out: str | None = None,
                      words: Sequence[str] = ("whale", "ocean")) -> DataFrame:
    df = keyword_lines(_lines(spark, data_dir), words)
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- vocabulary_size

def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Token and distinct-token counts under the three tokenisers, from one scan.

    The three token streams are tagged and exploded together; one partial aggregation by
    (tokeniser, token) gives the distinct tokens, a second tiny one the totals.
    """
    streams = F.array(
        F.struct(F.lit("space").alias("k"), space_tokens("value").alias("ts")),
        F.struct(F.lit("letters").alias("k"), letters_only_tokens("value").alias("ts")),
        F.struct(F.lit("folded").alias("k"), letter_tokens("value").alias("ts")),
    )
    tagged = lines.select(F.inline(streams)).select("k", F.explode("ts").alias("t"))
    per_token = tagged.groupBy("k", "t").agg(F.count(F.lit(1)).alias("n"))
    return per_token.groupBy(F.col("k").alias("tokenizer")).agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens"))


VOCABULARY_SIZE_SQL = f"""
WITH sp AS (SELECT unnest({S.space_tokens('value')}) AS t FROM corpus_lines),
le AS (SELECT regexp_replace(t, '[^A-Za-z]', '', 'g') AS t FROM sp),
fo AS (SELECT unnest({S.letter_tokens('value')}) AS t FROM corpus_lines)
SELECT 'space' AS tokenizer, count(*) AS tokens, count(DISTINCT t) AS distinct_tokens FROM sp
UNION ALL SELECT 'letters', count(*), count(DISTINCT t) FROM le WHERE t <> ''
UNION ALL SELECT 'folded', count(*), count(DISTINCT t) FROM fo
"""


def vocabulary_size_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = vocabulary_size(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def approx_vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct letter tokens (relative s.d. ``rsd``) and exact total.

    The sketch is a fixed-size, mergeable aggregate buffer, so no token is shuffled.
    """
    toks = lines.select(F.explode(letter_tokens("value")).alias("t"))
    return toks.agg(F.approx_count_distinct("t", rsd).alias("distinct_tokens"),
                    F.count(F.lit(1)).alias("tokens"))


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = approx_vocabulary_size(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def approx_top_words(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``share`` of all letter tokens, with their counts.

    Counts come from the partially aggregated word count, whose shuffle is bounded by the
    vocabulary, so they are exact; an exact answer meets every error bound of the
    approximate question (all heavy hitters reported, none below half the threshold).
    """
    counts = letter_word_count(lines)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select("word", F.col("n").alias("n_est"))


def approx_top_words_job(spark: SparkSession, data_dir: str, out: str | None = None,
                         share: float = 0.01) -> DataFrame:
    df = approx_top_words(_lines(spark, data_dir), share)
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- per-document counts

def doc_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each letter token per document."""
    return count_by(lines.select("doc_id", F.explode(letter_tokens("value")).alias("word")), ["doc_id", "word"])


DOC_WORD_COUNT_SQL = f"""
SELECT doc_id, word, count(*) AS n FROM (
  SELECT doc_id, unnest({S.letter_tokens('value')}) AS word FROM corpus_lines) GROUP BY doc_id, word
"""


def doc_word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = doc_word_count(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def document_frequency(lines: DataFrame) -> DataFrame:
    """Documents containing each letter token, and its total occurrences."""
    return doc_word_count(lines).groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_id) AS docs, count(*) AS n FROM (
  SELECT doc_id, unnest({S.letter_tokens('value')}) AS word FROM corpus_lines) GROUP BY word
"""


def document_frequency_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = document_frequency(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- text_line_profile

def text_line_profile(lines: DataFrame) -> DataFrame:
    """One-row profile: lines, documents, empty/blank/repeated lines, sizes, non-ASCII lines.

    Lines are told apart by a 128-bit hash, so the shuffle carries 16 bytes a line however long lines are.
    """
    v = F.col("value")
    distinct = F.count_distinct(F.when(v.isNotNull(), F.xxhash64(v)), F.xxhash64(F.lit(1), v))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("doc_id").alias("docs"),
        F.count(F.when(v == "", 1)).alias("empty_lines"),
        F.count(F.when((v != "") & is_blank(v), 1)).alias("blank_lines"),
        (F.count(F.lit(1)) - distinct).alias("repeated_lines"),
        F.coalesce(F.sum(F.length(v)), F.lit(0)).cast("long").alias("total_chars"),
        F.coalesce(F.max(F.length(v)), F.lit(0)).cast("long").alias("max_chars"),
        F.count(F.when(v.rlike("[^\\x{0}-\\x{7F}]"), 1)).alias("non_ascii_lines"),
    )


TEXT_LINE_PROFILE_SQL = f"""
SELECT count(*) AS lines, count(DISTINCT doc_id) AS docs,
       count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE value <> '' AND regexp_matches(value, '^[{S.WHITE_SPACE_CLASS}]*$')) AS blank_lines,
       count(*) - count(DISTINCT value) AS repeated_lines,
       CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS total_chars, coalesce(max(length(value)), 0) AS max_chars,
       count(*) FILTER (WHERE regexp_matches(value, '[^\\x{{0}}-\\x{{7F}}]')) AS non_ascii_lines
FROM corpus_lines
"""


def text_line_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = text_line_profile(_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- doc_key_terms

def doc_key_terms(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per document, the ``k`` words that set it apart: doc_id, rank, word, n, docs, score.

    score = n * ln(documents / docs), with n the word's occurrences in the document and docs
    the documents that hold it. Words of every document are left out before the counts meet.
    Scores that agree to nine decimals tie, and ties go by word.
    """
    counts = count_by(lines.select("doc_id", F.explode(letter_tokens("value")).alias("word")), ["doc_id", "word"])
    total = lines.select(F.count_distinct("doc_id")).scalar()
    spread = count_by(counts, ["word"], "docs").withColumn("weight", F.log(total / F.col("docs"))).where(F.col("docs") < total)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.col("weight"))
    best = Window.partitionBy("doc_id").orderBy(F.round("score", 9).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "doc_id", "rank", "word", "n", "docs", "score")


DOC_KEY_TERMS_SQL = f"""
WITH c AS (SELECT doc_id, word, count(*) AS n FROM (
             SELECT doc_id, unnest({S.letter_tokens('value')}) AS word FROM corpus_lines) GROUP BY ALL),
s AS (SELECT doc_id, word, n, count(*) OVER (PARTITION BY word) AS docs,
             n * ln((SELECT count(DISTINCT doc_id) FROM corpus_lines) / docs) AS score FROM c)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank,
       word, n, docs, score
FROM s WHERE docs < (SELECT count(DISTINCT doc_id) FROM corpus_lines)
QUALIFY rank <= 10
"""


def doc_key_terms_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 10) -> DataFrame:
    df = doc_key_terms(_lines(spark, data_dir), k)
    if out:
        write_table(df, out)
    return df
