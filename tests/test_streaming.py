"""Streams and incremental merges: stopping and restarting must neither lose nor double count.

Each test lands a stored table as arrival-ordered files, runs the stream over the first
files, stops, lands the rest, restarts from the same checkpoint, and compares the final
table with the batch job over the whole table.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from pyspark.sql import functions as F

from loomstat.plans import capitals as cap
from loomstat.plans import climate as cl
from loomstat.plans import ingest as ing
from loomstat.plans import records as rec
from loomstat.plans import text as tx
from loomstat.sources import tables
from loomstat.streaming import incremental, jobs
from tests.conftest import assert_same_rows, sf_dir

DATA = "odd"


def split_files(df, order, scratch, name, n=4):
    """Write ``df`` as ``n`` range-ordered part files; return their paths in order."""
    staged = os.path.join(scratch, f"{name}-staged")
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def land(files, landing, start_mtime):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(landing, os.path.basename(f))
        shutil.copy(f, target)
        os.utime(target, (start_mtime + i, start_mtime + i))


def run_twice(spark, scratch, df, order, start):
    files = split_files(df, order, scratch, "in")
    landing = os.path.join(scratch, "landing")
    half = len(files) // 2
    land(files[:half], landing, 1_000_000)
    first = start(landing)
    land(files[half:], landing, 2_000_000)
    second = start(landing)
    return first, second


def test_stream_word_count_survives_restart(spark, scratch):
    lines = tables.corpus_lines(spark, sf_dir(DATA))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _, sink = run_twice(spark, scratch, lines, [F.col("line_id")],
                        lambda landing: jobs.stream_word_count(spark, landing, ck, out))
    assert_same_rows(sink.read(spark).select("word", "n").collect(), tx.word_count(lines).collect())


def test_stream_field_value_count_survives_restart(spark, scratch):
    lines = tables.record_lines(spark, sf_dir(DATA))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _, sink = run_twice(spark, scratch, lines, [F.col("line_id")],
                        lambda landing: jobs.stream_field_value_count(spark, landing, ck, out))
    assert_same_rows(sink.read(spark).select("value", "n").collect(), rec.field_value_count(lines).collect())


def test_stream_region_min_max_and_capital_avg(spark, scratch):
    readings = tables.readings(spark, sf_dir(DATA))
    capitals = tables.capitals(spark, sf_dir(DATA))
    ck1, out1 = os.path.join(scratch, "ck1"), os.path.join(scratch, "out1")
    ck2, out2 = os.path.join(scratch, "ck2"), os.path.join(scratch, "out2")

    def both(landing):
        return (jobs.stream_region_min_max(spark, landing, ck1, out1),
                jobs.stream_capital_avg(spark, landing, capitals, ck2, out2))

    _, (mm, ca) = run_twice(spark, scratch, readings, [F.col("received_at")], both)
    assert_same_rows(mm.read(spark).select("region", "min_temp", "max_temp").collect(),
                     cl.region_min_max(readings).collect())
    assert_same_rows(ca.read(spark).select("capital", "country", "avg_temp").collect(),
                     cap.capital_avg(readings, capitals).collect())


def test_stream_movie_rating_stats(spark, scratch):
    ratings = tables.ratings(spark, sf_dir(DATA))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _, sink = run_twice(spark, scratch, ratings, [F.col("rated_at").asc_nulls_last()],
                        lambda landing: jobs.stream_movie_rating_stats(spark, landing, ck, out))
    want = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"))
    assert_same_rows(sink.read(spark).select("movie_id", "n_ratings", "avg_rating").collect(), want.collect())


def test_stream_observation_ingest_writes_each_line_once(spark, scratch):
    lines = tables.reading_lines(spark, sf_dir(DATA))
    ck = os.path.join(scratch, "ck")
    typed_dir, quar_dir = os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine")
    _, (typed, quarantine) = run_twice(
        spark, scratch, lines, [F.col("line_id")],
        lambda landing: jobs.stream_observation_ingest(spark, landing, ck, typed_dir, quar_dir))
    got = typed.read(spark).select(*ing.READING_COLUMNS)
    assert_same_rows(got.collect(), ing.load_observation_lines(lines).collect())
    assert_same_rows(quarantine.read(spark).select("line_id", "file_name", "line_no", "value", "reason").collect(),
                     ing.quarantined_lines(lines).collect())
    assert got.count() == got.select("line_id").distinct().count()


@pytest.mark.parametrize("n_files", [1, 3])
def test_daily_region_avg_drops_late_rows_however_files_land(spark, scratch, n_files):
    readings = tables.readings(spark, sf_dir(DATA))
    landing = os.path.join(scratch, "landing")
    readings.repartition(n_files).write.parquet(landing)
    sink = jobs.stream_daily_region_avg_late(spark, landing, os.path.join(scratch, "ck"), os.path.join(scratch, "out"),
                                             max_files=1)
    day = F.make_date("year", "month", "day")
    in_time = cl.valid_readings(readings).where(
        F.unix_timestamp("received_at") - F.unix_date(day).cast("long") * 86400 <= 3 * 86400)
    late = cl.valid_readings(readings).where("year is not null").count() - in_time.count()
    got = sink.read(spark).select("region", "day", "n")
    expected = in_time.groupBy(F.btrim("region", F.lit(" \t")).alias("region"), day.alias("day")).agg(F.count("*").alias("n"))
    assert late > 0
    assert_same_rows(got.collect(), expected.collect())


def test_incremental_country_year_avg_resumes(spark, scratch):
    readings = tables.readings(spark, sf_dir(DATA))
    table = os.path.join(scratch, "table")
    incremental.incremental_country_year_avg(spark, readings, table, interval_days=1500, max_batches=2)
    resumed = incremental.incremental_country_year_avg(spark, readings, table, interval_days=1500)
    assert_same_rows(resumed.collect(), cl.country_year_avg(readings).collect())
    again = incremental.incremental_country_year_avg(spark, readings, table, interval_days=1500)
    assert_same_rows(again.collect(), cl.country_year_avg(readings).collect())


def test_replayed_batch_after_a_crash_is_not_double_counted(spark, scratch):
    from loomstat.streaming.sinks import KeyedUpdates

    lines = tables.corpus_lines(spark, sf_dir(DATA))
    files = split_files(lines, [F.col("line_id")], scratch, "in")
    landing = os.path.join(scratch, "landing")
    land(files, landing, 1_000_000)
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    sink = KeyedUpdates(out, ["word"])
    crashed = []

    def crash_after_writing(batch, batch_id):
        sink(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated failure after the batch was written")

    updates = jobs.word_count_updates(jobs.read_landing(spark, landing, "corpus_lines", max_files=1))
    with pytest.raises(Exception):
        jobs.start(updates, crash_after_writing, ck)
    assert crashed == [1]
    jobs.start(jobs.word_count_updates(jobs.read_landing(spark, landing, "corpus_lines", max_files=1)), sink, ck)
    assert_same_rows(sink.read(spark).select("word", "n").collect(), tx.word_count(lines).collect())


def test_compacted_keyed_log_reads_the_same(spark, scratch):
    lines = tables.corpus_lines(spark, sf_dir(DATA))
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    files = split_files(lines, [F.col("line_id")], scratch, "in")
    landing = os.path.join(scratch, "landing")
    land(files[:2], landing, 1_000_000)
    sink = jobs.stream_word_count(spark, landing, ck, out, max_files=1)
    assert sink.compact(spark, ck) == 1
    land(files[2:], landing, 2_000_000)
    sink = jobs.stream_word_count(spark, landing, ck, out, max_files=1)
    assert_same_rows(sink.read(spark).select("word", "n").collect(), tx.word_count(lines).collect())
    assert sink.compact(spark, ck) == 3
    assert_same_rows(sink.read(spark).select("word", "n").collect(), tx.word_count(lines).collect())
    assert_same_rows(sink.read(spark, ck).select("word", "n").collect(), tx.word_count(lines).collect())


def test_lateness_depends_on_the_row_alone(spark, scratch):
    import datetime as dt

    from loomstat.sources.tables import READINGS_SCHEMA

    def reading(day, temp, arrived):
        # made-up readings for one region
        return ("Asia", "Norvia", None, "Alpha", 1, day, 2020, temp, dt.datetime(2020, 1, arrived, 12))

    batches = [
        [reading(1, 10.0, 1), reading(2, 20.0, 2), reading(3, 30.0, 3)],
        [reading(10, 40.0, 10)],
        [reading(11, 45.0, 11)],
        [reading(2, 99.0, 12), reading(9, 50.0, 12)],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        staged = os.path.join(scratch, f"b{i}")
        spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(staged)
        land(sorted(glob.glob(os.path.join(staged, "part-*.parquet"))), landing, 1_000_000 + 10 * i)
    sink = jobs.stream_daily_region_avg_late(spark, landing, os.path.join(scratch, "ck"),
                                             os.path.join(scratch, "out"), allowed_delay="3 days")
    got = sorted((r.day.day, r.avg_temp, r.n) for r in sink.read(spark).collect())
    assert got == [(1, 10.0, 1), (2, 20.0, 1), (3, 30.0, 1), (10, 40.0, 1), (11, 45.0, 1)]


def test_incremental_merge_counts_rows_that_arrive_in_the_open_window(spark, scratch):
    readings = tables.readings(spark, sf_dir("sf0.001"))
    table = os.path.join(scratch, "table")
    early = readings.where(F.col("received_at") < F.lit("2010-06-01").cast("timestamp"))
    first = incremental.incremental_country_year_avg(spark, early, table, interval_days=1826)
    assert_same_rows(first.collect(), cl.country_year_avg(early).collect())
    grown = incremental.incremental_country_year_avg(spark, readings, table, interval_days=1826)
    assert_same_rows(grown.collect(), cl.country_year_avg(readings).collect())
