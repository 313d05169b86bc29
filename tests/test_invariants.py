"""Relations that must hold between jobs, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loomstat.functions import clean_name, letters_only
from loomstat.plans import capitals as cap
from loomstat.plans import climate as cl
from loomstat.plans import ingest as ing
from loomstat.plans import records as rec
from loomstat.plans import text as tx
from loomstat.sources import tables
from loomstat.streaming import incremental
from tests.conftest import assert_same_rows, sf_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaned_counts_follow_from_the_word_count(spark, folder):
    lines = tables.corpus_lines(spark, sf_dir(folder))
    words = tx.word_count(lines).select(letters_only("word").alias("w"), "n").where(F.col("w") != "")
    by_letter = words.groupBy(F.lower(F.substring("w", 1, 1)).alias("letter")).agg(F.sum("n").alias("n"))
    assert_same_rows(by_letter.collect(), tx.initial_letter_count(lines).collect())
    keywords = words.where(F.col("w").isin("whale", "ocean", "Ahab")).groupBy(F.col("w").alias("word")).agg(
        F.sum("n").alias("n"))
    assert_same_rows(keywords.collect(), tx.keyword_count_exact(lines).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_totals_agree(spark, folder):
    lines = tables.corpus_lines(spark, sf_dir(folder))
    vocab = {r.tokenizer: r for r in tx.vocabulary_size(lines).collect()}
    wc = tx.word_count(lines).agg(F.sum("n"), F.count(F.lit(1))).first()
    assert (vocab["space"].tokens, vocab["space"].distinct_tokens) == (wc[0], wc[1])
    assert vocab["space"].tokens == tx.space_token_table(lines).count()
    assert vocab["folded"].tokens == tx.letter_token_table(lines).count()
    pairs = lines.select(F.greatest(F.size(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]+"), 0)) - 1,
                                    F.lit(0)).alias("p")).agg(F.sum("p")).first()[0]
    counts = tx.bigram_count(lines)
    assert counts.agg(F.sum("n")).first()[0] == pairs
    top = [tuple(r) for r in counts.orderBy(F.col("n").desc(), "w1", "w2").limit(20).collect()]
    assert top == [tuple(r) for r in tx.top_bigrams(lines, 20).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_and_document_laws(spark, folder):
    lines = tables.corpus_lines(spark, sf_dir(folder))
    idx = tx.inverted_index(lines)
    assert idx.where((F.size("line_ids") != F.col("n_lines")) | (F.col("n_lines") > F.col("n"))).count() == 0
    docs = lines.select("doc_id").distinct().count()
    df = tx.document_frequency(lines)
    assert df.where((F.col("docs") > F.col("n")) | (F.col("docs") > docs)).count() == 0
    per_doc = tx.doc_word_count(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert_same_rows(per_doc.collect(), tx.letter_word_count(lines).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_laws(spark, folder):
    lines = tables.record_lines(spark, sf_dir(folder))
    counts = {r.value: r.n for r in rec.field_value_count(lines).collect()}
    top = rec.most_frequent_values(lines).collect()
    assert top and all(counts[r.value] == r.n == max(counts.values()) for r in top)
    parsed = rec.parse_quoted_records(lines)
    states = rec.state_count_quoted(lines).agg(F.sum("n")).first()[0]
    assert states == parsed.where(F.col("n_fields") >= 4).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_classes_add_up(spark, folder):
    lines = tables.reading_lines(spark, sf_dir(folder))
    summary = ing.upload_file_summary(lines)
    classes = sum(F.col(f"{c}_lines") for c in ing.CLASSES)
    assert summary.where(classes != F.col("lines")).count() == 0
    loaded = summary.agg(F.sum("loaded_lines")).first()[0]
    assert loaded == ing.load_observation_lines(lines).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_capital_join_forms_agree(spark, folder):
    readings, capitals = tables.readings(spark, sf_dir(folder)), tables.capitals(spark, sf_dir(folder))
    merge = cap.capital_avg(readings, capitals, "merge").collect()
    assert_same_rows(cap.capital_avg(readings, capitals, "broadcast").collect(), merge)
    # with one clean capital line per country the two max rules give the same rows
    clean_caps = cap.capital_lookup(capitals).select(
        F.lit(1).cast("long").alias("line_no"), F.col("country_key").alias("country"),
        F.col("capital_key").alias("capital"), F.lit(None).cast("string").alias("code"))
    clean_readings = readings.select(
        "region", F.lower(clean_name("country")).alias("country"), "state",
        F.lower(clean_name("city")).alias("city"), "month", "day", "year", "avg_temperature", "received_at")
    assert_same_rows(cap.capital_max_broadcast(clean_readings, clean_caps).collect(),
                     cap.capital_max_shuffle(clean_readings, clean_caps).collect())


def test_posting_runs_are_bounded_and_rebuild_the_index(spark):
    lines = tables.corpus_lines(spark, sf_dir("sf0.01"))
    runs = tx.inverted_index_runs(lines, bucket_bits=4)
    assert runs.where(F.size("line_ids") > 16).count() == 0
    assert runs.where(F.exists("line_ids", lambda x: F.shiftright(x, 4) != F.col("bucket"))).count() == 0
    rebuilt = runs.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.size("line_ids")).alias("n_lines"))
    want = tx.inverted_index(lines).select("word", "n", "n_lines")
    assert_same_rows(rebuilt.collect(), want.collect())


def test_an_infinite_reading_makes_every_mean_of_its_group_infinite(spark, scratch):
    """Made-up readings of one capital: 10 and infinity in 2001, 20 in 2002."""
    at = dt.datetime(2003, 1, 1)
    rows = [("R", "C", None, "P", 1, d, y, t, at) for d, y, t in [(1, 2001, 10.0), (2, 2001, float("inf")), (1, 2002, 20.0)]]
    readings = spark.createDataFrame(rows, tables.READINGS_SCHEMA)
    capitals = spark.createDataFrame([(2, "C", "P", None)], tables.CAPITALS_SCHEMA)
    endless = float("inf")
    assert cap.capital_avg(readings, capitals).first().avg_temp == endless
    assert cap.capital_avg(readings, capitals, "broadcast", since_year=2002).first().avg_temp == 20
    assert cap.capital_month_climatology(readings, capitals).first().avg_temp == endless
    both = cap.capital_vs_country_avg(readings, capitals).first()
    assert both.capital_avg == both.country_avg == endless
    assert [r.avg_temp for r in cap.capital_yearly_avg(readings, capitals).collect()][1] == "20.00"
    assert {r.year: r.avg_temp for r in cl.year_anomaly(readings).collect()} == {2001: endless, 2002: 20}
    merged = incremental.incremental_country_year_avg(spark, readings, os.path.join(scratch, "means"))
    assert {r.year: r.avg_temp for r in merged.collect()} == {2001: endless, 2002: 20}
