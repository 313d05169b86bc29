"""Physical plan shapes, writer round trips and the Python-function wrappers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from loomstat.operators.udfs import filter_with, map_with
from loomstat.plans import capitals as cap
from loomstat.plans import climate as cl
from loomstat.plans import text as tx
from loomstat.sources import sinks, tables
from tests.conftest import assert_same_rows, sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_and_merge_joins_are_planned(spark):
    data = sf_dir("sf0.01")
    assert "BroadcastHashJoin" in plan(cap.capital_avg_broadcast_job(spark, data))
    assert "BroadcastHashJoin" in plan(cap.capital_max_broadcast_job(spark, data))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "SortMergeJoin" in plan(cap.capital_max_shuffle_job(spark, data))
        assert "SortMergeJoin" in plan(cap.capital_avg_job(spark, data))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_python_in_native_jobs(spark):
    data = sf_dir("sf0.01")
    for job in (tx.word_count_job, tx.char_count_job, tx.top_bigrams_job, cl.country_month_avg_job,
                cap.capital_yearly_avg_job, cap.capital_max_broadcast_job):
        p = plan(job(spark, data))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_filters_and_columns_reach_the_scan(spark):
    df = cl.country_city_avg_job(spark, sf_dir("sf0.01"), country="Nordavia")
    p = plan(df)
    pushed = p[p.index("PushedFilters: ["):]
    assert "GreaterThan(avg_temperature,-90.0)" in pushed and "EqualTo(coun" in pushed
    assert "ReadSchema: struct<country:string,city:string,avg_temperature:double>" in p


def test_aggregations_are_partial_before_the_shuffle(spark):
    p = plan(tx.word_count_job(spark, sf_dir("sf0.01")))
    assert p.count("HashAggregate") >= 2 or "partial_count" in p


def test_key_value_writer_sorts_and_refuses_existing_output(spark, scratch):
    counts = tx.word_count_job(spark, sf_dir("sf0.01"))
    out = os.path.join(scratch, "wc")
    sinks.write_key_values(counts, out, sort_by=["word"])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    words = [ln.split("\t")[0] for ln in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    back = {ln.rsplit("\t", 1)[0]: int(ln.rsplit("\t", 1)[1]) for ln in lines}
    assert back == {r.word: r.n for r in counts.collect()}
    with pytest.raises(Exception):
        sinks.write_key_values(counts, out, sort_by=["word"])


def test_tsv_writer_makes_one_file_and_keeps_text(spark, scratch):
    df = spark.createDataFrame([(" padded ", 1.5), ('say "x"', None)], "name string, v double")
    out = os.path.join(scratch, "tsv")
    sinks.write_tsv(df, out)
    sinks.write_tsv(df, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert sorted(fh.read().split("\n")[:-1]) == sorted([" padded \t1.5", 'say "x"\t'])


def test_table_round_trip(spark, scratch):
    df = cl.clean_readings_job(spark, sf_dir("odd"))
    out = os.path.join(scratch, "clean")
    back = cl.clean_readings_job(spark, sf_dir("odd"), out=out)
    assert_same_rows(back.collect(), df.collect())


def test_python_rules_agree_with_native_expressions(spark):
    data = sf_dir("sf0.01")
    readings, capitals = tables.readings(spark, data), tables.capitals(spark, data)
    native = cap.capital_avg(readings, capitals, "broadcast", since_year=2012)
    by_udf = cap.capital_avg(filter_with(readings, lambda y: y is not None and y >= 2012, ["year"]),
                             capitals, "broadcast")
    assert_same_rows(by_udf.collect(), native.collect())

    def sentence(capital, country, t):
        return f"{capital} is the capital of {country} and its average temperature is {t:.2f}"

    formatted = map_with(native, sentence, ["capital", "country", "avg_temp"], "final_output").select("final_output")
    assert sorted(r[0] for r in formatted.collect()) == sorted(
        r[0] for r in cap.capital_avg_sentence(native).collect())


def test_results_do_not_depend_on_partitioning(spark):
    lines = tables.corpus_lines(spark, sf_dir("sf0.01"))
    a = tx.bigram_count(lines).collect()
    b = tx.bigram_count(lines.repartition(13, F.rand(1))).collect()
    assert sorted(a) == sorted(b)


def test_saved_model_is_reused_for_scoring(spark, scratch):
    from loomstat.plans import recommend as rc
    data = sf_dir("sf0.001")
    model_dir = os.path.join(scratch, "model")
    rc.fit_als_job(spark, data, out=model_dir)
    fresh = rc.predict_ratings_job(spark, data).collect()
    saved = rc.predict_ratings_job(spark, data, model_path=model_dir).collect()
    assert_same_rows(saved, fresh)


def test_job_outputs(spark, scratch, capsys):
    data = sf_dir("sf0.001")
    out = os.path.join(scratch, "kw")
    df = tx.keyword_count_folded_job(spark, data, out=out, words=("whale", "ocean"))
    printed = capsys.readouterr().out.strip().splitlines()
    assert sorted(printed) == sorted(f"{r.word}\t{r.n}" for r in df.collect())
    sent = os.path.join(scratch, "sentences")
    cap.capital_avg_sentence_job(spark, data, out=sent)
    assert len(glob.glob(os.path.join(sent, "part-*"))) == 1


def test_stored_clean_readings_prune_by_region(spark, scratch):
    out = os.path.join(scratch, "clean")
    stored = cl.clean_readings_job(spark, sf_dir("sf0.01"), out=out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "region=*")))
    p = plan(stored.where(F.col("region") == "Europe"))
    partition_filters = p[p.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "region" in partition_filters and "Europe" in partition_filters
    assert stored.where(F.col("region") == "Europe").count() == \
        cl.clean_readings_job(spark, sf_dir("sf0.01")).where(F.col("region") == "Europe").count()


def test_stored_clean_readings_keep_empty_region(spark, scratch):
    import datetime as dt

    from loomstat.sources.tables import READINGS_SCHEMA
    # made-up readings, one with a region of only spaces
    rows = [("  ", "Norvia", None, "Alpha", 1, 1, 2020, 10.0, dt.datetime(2020, 1, 2)),
            ("Asia", "Norvia", None, "Beta", 1, 1, 2020, 12.0, dt.datetime(2020, 1, 2))]
    data = os.path.join(scratch, "tables")
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(os.path.join(data, "readings.parquet"))
    stored = cl.clean_readings_job(spark, data, out=os.path.join(scratch, "clean"))
    assert sorted(r.region for r in stored.collect()) == ["", "Asia"]


def test_lines_with_other_line_ends_and_long_quoted_fields(spark):
    from loomstat.sources.delimited import plain_fields, quoted_fields

    for end in ("\r", "\u0085", "\u2028"):
        row = spark.createDataFrame([(f"1,a,b,{end}",)], "v string").select(plain_fields("v")).first()
        assert row[0] == ["1", "a", "b", end]
    text = 'x""y,' * 40_000  # made up: a field of 200,000 characters with doubled quotes
    row = spark.createDataFrame([(f'1,"{text}",z',)], "v string").select(quoted_fields("v")).first()
    assert row[0] == ["1", text.replace('""', '"'), "z"]


def test_split_labels_do_not_depend_on_how_files_are_cut(spark):
    from loomstat.plans.recommend import train_test_split
    from loomstat.sources import tables

    found = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        labelled = train_test_split(tables.ratings(spark, sf_dir("sf0.1")))
        found.append(sorted(map(tuple, labelled.groupBy("user_id", "split").count().collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]
    plain = spark.createDataFrame([(1, 1, 3.0)] * 400, "user_id long, movie_id long, rating double")
    assert 200 < train_test_split(plain).where("split = 'train'").count() < 360
