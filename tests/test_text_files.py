"""Raw-file readers: round trips through text and CSV files in a fresh folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loomstat.plans import capitals as cap
from loomstat.plans import climate as cl
from loomstat.plans import text as tx
from loomstat.sources import tables, text_files
from tests.conftest import assert_same_rows, sf_dir


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_lines_round_trip(spark, scratch):
    corpus = tables.corpus_lines(spark, sf_dir("odd"))
    out = os.path.join(scratch, "lines")
    corpus.select("value").write.text(out)
    back = text_files.read_lines(spark, out)
    assert_same_rows(tx.word_count(back).collect(), tx.word_count(corpus).collect())


def test_document_lines_split_on_any_line_break(spark):
    # made-up documents with mixed line breaks
    docs = spark.createDataFrame([(1, "a b\r\nc\rd\n"), (2, "")], "doc_id long, text string")
    got = sorted(tuple(r) for r in text_files.document_lines(docs).collect())
    assert got == [(1, 1, "a b"), (1, 2, "c"), (1, 3, "d"), (1, 4, ""), (2, 1, "")]


def test_observation_and_capital_csv_round_trip(spark, scratch):
    readings = tables.readings(spark, sf_dir("sf0.001")).where(F.col("year").isNotNull())
    obs_dir = os.path.join(scratch, "obs")
    readings.select(
        F.col("region").alias("Region"), F.col("country").alias("Country"), F.col("state").alias("State"),
        F.col("city").alias("City"), F.col("month").alias("Month"), F.col("day").alias("Day"),
        F.col("year").alias("Year"), F.col("avg_temperature").alias("AvgTemperature"),
    ).write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "").csv(obs_dir)
    back = text_files.read_observations(spark, obs_dir)
    assert_same_rows(cl.region_avg(back).collect(), cl.region_avg(readings).collect())

    cap_file = os.path.join(scratch, "capitals.csv")
    # made-up capital list with a quoted comma and a later line for the same country
    write_text(cap_file, ["country,capital,code", 'Norvia,"Port Alvin, D.M.",NOR', "Sudria,Gamma,SUD",
                          "Norvia,Alpha,NOR"])
    caps = text_files.read_capitals(spark, cap_file)
    assert sorted(tuple(r) for r in caps.collect()) == [
        (2, "Norvia", "Port Alvin, D.M.", "NOR"), (3, "Sudria", "Gamma", "SUD"), (4, "Norvia", "Alpha", "NOR")]
    assert sorted(tuple(r) for r in cap.capital_lookup(caps).collect()) == [("norvia", "alpha"), ("sudria", "gamma")]


def test_read_ratings_ignores_timestamp_and_fails_on_bad_lines(spark, scratch):
    good = os.path.join(scratch, "good.dat")
    write_text(good, ["1::10::5::1000", "1::11::3::1001", "2::10::4::1002", "2::11::2.5::1003", "3::10::1"])
    got = sorted(tuple(r) for r in text_files.read_ratings(spark, good).collect())
    assert got == [(1, 10, 5.0), (1, 11, 3.0), (2, 10, 4.0), (2, 11, 2.5), (3, 10, 1.0)]
    bad = os.path.join(scratch, "bad.dat")
    write_text(bad, ["1::10::5::1000", "3::x::1::1004"])
    with pytest.raises(Exception):
        text_files.read_ratings(spark, bad).collect()


def test_drop_header_and_from_rows(spark):
    df = text_files.from_rows(spark, [("Region", 1), ("Asia", 2), (None, 3)], "first string, n int")
    assert sorted(r.n for r in text_files.drop_header(df, "first", "Region").collect()) == [2, 3]
