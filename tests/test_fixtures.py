"""Edge cases on small hand-built tables whose answers are worked out by hand.

All names and values here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loomstat.plans import capitals as cap
from loomstat.plans import climate as cl
from loomstat.plans import ingest as ing
from loomstat.plans import ratings as ra
from loomstat.plans import records as rec
from loomstat.plans import text as tx
from loomstat.sources.tables import (
    CAPITALS_SCHEMA, CORPUS_LINES_SCHEMA, RATINGS_SCHEMA, READING_LINES_SCHEMA, READINGS_SCHEMA,
    RECORD_LINES_SCHEMA,
)

LINES = ["The whale,  the Whale", "", "   ", " whale's ocean ", "42 café", "whale"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, 1, i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)


def as_dict(df, key="word", val="n"):
    return {r[key]: r[val] for r in df.collect()}


def test_word_count_keeps_empty_token_and_punctuation(lines):
    got = as_dict(tx.word_count(lines))
    assert got.pop("") == 3
    assert got == {w: 1 for w in ["The", "whale,", "the", "Whale", "whale's", "ocean", "42", "café", "whale"]}


def test_keyword_count_exact_deletes_non_letters_and_keeps_case(lines):
    assert as_dict(tx.keyword_count_exact(lines, ("whale", "ocean", "Ahab"))) == {"whale": 2, "ocean": 1}


def test_initial_letter_count(lines):
    assert as_dict(tx.initial_letter_count(lines), "letter") == {"c": 1, "o": 1, "t": 2, "w": 4}


def test_char_count_skips_whitespace_keeps_accents(lines):
    got = as_dict(tx.char_count(lines), "ch")
    assert sum(got.values()) == 40
    assert got["e"] == 7 and got["é"] == 1


def test_char_count_keeps_emoji_whole_and_drops_unicode_spaces(spark):
    # made-up line with a no-break space, an ideographic space, a file separator and an emoji
    df = spark.createDataFrame([(1, 1, 1, "a b　c\x1c😀")], CORPUS_LINES_SCHEMA)
    assert as_dict(tx.char_count(df), "ch") == {"a": 1, "b": 1, "c": 1, "😀": 1}


def test_keyword_count_folded_splits_on_apostrophes(lines):
    assert as_dict(tx.keyword_count_folded(lines, ("whale", "ocean"))) == {"whale": 4, "ocean": 1}


def test_top_bigrams_stay_within_lines(lines):
    got = {(r.w1, r.w2): r.n for r in tx.top_bigrams(lines, 20).collect()}
    assert got == {("the", "whale"): 2, ("s", "ocean"): 1, ("whale", "s"): 1, ("whale", "the"): 1}
    assert [tuple(r)[:2] for r in tx.top_bigrams(lines, 2).collect()] == [("the", "whale"), ("s", "ocean")]


def test_space_token_positions(lines):
    toks = [(r.line_id, r.pos, r.token) for r in tx.space_token_table(lines).where("line_id = 4").collect()]
    assert sorted(toks) == [(4, 1, ""), (4, 2, "whale's"), (4, 3, "ocean")]


def test_inverted_index_lists_each_line_once(spark):
    df = spark.createDataFrame([(10, 1, 1, "whale whale"), (3, 1, 2, "Whale"), (7, 2, 1, "ocean")], CORPUS_LINES_SCHEMA)
    got = {r.word: (r.n_lines, r.n, r.line_ids) for r in tx.inverted_index(df, bucket_bits=2).collect()}
    assert got == {"whale": (2, 3, [3, 10]), "ocean": (1, 1, [7])}


RECORDS = ["1,a,b,X", "2,a,b, X ,z", "3,a,b,Y", "4,a,b,Y", "5,a,b,", "6,a,b,,z", "7,a", '8,"a,b",Q,Z']


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(list(enumerate(RECORDS, start=1)), RECORD_LINES_SCHEMA)


def test_field_value_count_ignores_quotes(records):
    assert as_dict(rec.field_value_count(records), "value") == {"X": 2, "Y": 2, "": 1, "Q": 1}


def test_most_frequent_values_keeps_ties(records):
    assert as_dict(rec.most_frequent_values(records), "value") == {"X": 2, "Y": 2}


def test_most_frequent_values_empty_in_empty_out(spark):
    empty = spark.createDataFrame([(1, "a,b")], RECORD_LINES_SCHEMA)
    assert rec.most_frequent_values(empty).count() == 0


def test_split_fields_trailing_empties(spark):
    df = spark.createDataFrame([(1, "a,b,c,"), (2, "a,b,,e"), (3, ""), (4, ",,,")], RECORD_LINES_SCHEMA)
    got = {r.line_id: (r.fields, r.n_fields) for r in rec.split_record_fields(df).collect()}
    assert got == {1: (["a", "b", "c"], 3), 2: (["a", "b", "", "e"], 4), 3: ([""], 1), 4: ([], 0)}


def test_quoted_parse_keeps_commas_and_unescapes_quotes(spark):
    df = spark.createDataFrame(
        [(1, "id,name,street,state,zip,phone"), (2, '8,"a,b",Q,Z'), (3, '9,"say ""hi""",st, ny ,1,2,extra'), (4, "5,x")],
        RECORD_LINES_SCHEMA)
    got = {r.line_id: tuple(r)[1:] for r in rec.parse_quoted_records(df).collect()}
    assert got == {2: (4, "8", "a,b", "Q", "Z", None, None),
                   3: (7, "9", 'say "hi"', "st", " ny ", "1", "2"),
                   4: (2, "5", "x", None, None, None, None)}
    assert as_dict(rec.state_count_quoted(df), "state") == {"Z": 1, "ny": 1}


OBS = [
    ("Asia", "Norvia", None, "Alpha", 1, 1, 2011, 10.0),
    ("Asia", "Norvia", None, "Alpha", 1, 2, 2012, 20.0),
    ("ASIA", "Norvia", None, "ALPHA", 1, 3, 2012, 60.0),
    ("Asia", "Norvia", None, "Alpha", 2, 1, 2012, -99.0),
    ("Asia", "Norvia", None, "Alpha", 2, 2, 2012, -90.0),
    ("Asia", "Norvia", None, "Beta", 10, 1, 2012, 40.0),
    ("Europe", "Sudria", None, "Alpha", 1, 1, 2012, 50.0),
    ("Europe", "Sudria", None, "Gamma", 1, 1, 2012, 0.125),
    ("Asia", "Norvia", None, "Beta", 3, 1, 2012, float("nan")),
    ("Asia", "Norvia", None, "Beta", 3, 2, 2012, None),
]
CAPS = [(2, "Norvia", "Beta", None), (3, "Norvia", "Alpha", None), (4, "Sudria", "Gamma", None),
        (5, "Estria", "Delta, D.C.", None)]


@pytest.fixture(scope="module")
def obs(spark):
    import datetime as dt
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([r + (at,) for r in OBS], READINGS_SCHEMA)


@pytest.fixture(scope="module")
def caps(spark):
    return spark.createDataFrame(CAPS, CAPITALS_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_country_month_avg(obs):
    assert rows(cl.country_month_avg(obs, "Asia")) == [("Norvia", "01", 30.0), ("Norvia", "10", 40.0)]


def test_region_min_max_and_region_avg(obs):
    assert rows(cl.region_min_max(obs)) == [("ASIA", 60.0, 60.0), ("Asia", 10.0, 40.0), ("Europe", 0.125, 50.0)]
    got = dict(rows(cl.region_avg(obs)))
    assert got["ASIA"] == 60.0 and got["Europe"] == 25.0625 and abs(got["Asia"] - 70 / 3) < 1e-12


def test_region_yearly(obs):
    assert rows(cl.region_yearly_trend(obs, "Europe")) == [(2012, 25.0625)]
    assert rows(cl.region_yearly_avg(obs, "Europe")) == [(2012, 25.0625)]


def test_top_cities_prints_two_decimals(obs):
    assert [tuple(r) for r in cl.top_cities_by_avg(obs, "Norvia", 2).collect()] == [("ALPHA", "60.00"), ("Beta", "40.00")]


def test_country_city_avg(obs):
    assert rows(cl.country_city_avg(obs, "Sudria")) == [("Alpha", 50.0), ("Gamma", 0.125)]


def test_capital_max_rules_differ(obs, caps):
    assert rows(cap.capital_max_broadcast(obs, caps)) == [
        ("Norvia", "ALPHA", 60.0), ("Norvia", "Alpha", 20.0), ("Sudria", "Gamma", 0.125)]
    assert rows(cap.capital_max_shuffle(obs, caps)) == [
        ("Norvia", "Alpha", 60.0), ("Norvia", "Beta", 40.0), ("Sudria", "Gamma", 0.125)]


def test_capital_yearly_avg_pools_namesakes(obs, caps):
    assert [tuple(r) for r in cap.capital_yearly_avg(obs, caps).collect()] == [
        ("Norvia", 2011, "10.00"), ("Norvia", 2012, "36.67"), ("Sudria", 2012, "0.12")]
    assert [tuple(r) for r in cap.capital_yearly_avg(obs, caps, match_country=True).collect()] == [
        ("Norvia", 2011, "10.00"), ("Norvia", 2012, "30.00"), ("Sudria", 2012, "0.12")]


def test_capital_avg_family(obs, caps):
    want = [("Alpha", "Norvia", 15.0), ("Beta", "Norvia", 40.0), ("Gamma", "Sudria", 0.125)]
    assert rows(cap.capital_avg(obs, caps, "merge")) == want
    assert rows(cap.capital_avg(obs, caps, "broadcast")) == want
    since = cap.capital_avg(obs, caps, "broadcast", since_year=2012)
    assert rows(since) == [("Alpha", "Norvia", 20.0), ("Beta", "Norvia", 40.0), ("Gamma", "Sudria", 0.125)]
    sentences = sorted(r.final_output for r in cap.capital_avg_sentence(since).collect())
    assert sentences == [
        "Alpha is the capital of Norvia and its average temperature is 20.00",
        "Beta is the capital of Norvia and its average temperature is 40.00",
        "Gamma is the capital of Sudria and its average temperature is 0.12",
    ]


def test_capitals_without_readings(obs, caps):
    assert rows(cap.capitals_without_readings(obs, caps)) == [(5, "Estria", "Delta, D.C.")]


def test_fixed2_rounds_half_to_even_on_binary_value(spark):
    from loomstat.functions import fixed2
    df = spark.createDataFrame([(2.675,), (0.125,), (-1.005,), (1234567.891,)], "x double")
    assert [r[0] for r in df.select(fixed2("x")).collect()] == ["2.67", "0.12", "-1.00", "1234567.89"]


def test_clean_name(spark):
    from loomstat.functions import clean_name
    # made-up names with padding, quotes and accents
    df = spark.createDataFrame([(" São Teluma\t",), ('Fort "Old" Harrow',), (None,)], "s string")
    assert [r[0] for r in df.select(clean_name("s")).collect()] == ["So Teluma", "Fort Old Harrow", ""]


def test_upload_lines_classification(spark):
    # made-up upload lines covering every class
    values = ["Region,Country,State,City,Month,Day,Year,AvgTemperature", "Asia,Norvia,,Alpha,1,1,2019,10.5",
              ' Asia ,"Port Alvin, D.M." ,,Beta,2,3,2020,-99', "Asia,Norvia,,Alpha,Mar,1,2019,10",
              "Asia,Norvia,,Alpha,1,1,2019,n/a", "Asia,Norvia,,Alpha,1,1,2019,NaN", "Asia,Norvia,,Alpha,1,1,2019,",
              "Asia,Norvia,Alpha", "", "   ", "Asia,Norvia,St,Alpha,1,1,2019,12,", '"Asia",Norvia,,Gamma,12,31,2020,-5',
              'Asia, "Port Alvin, D.M.",,Beta,2,3,2020,1']
    df = spark.createDataFrame([(i, "f.csv", i, v) for i, v in enumerate(values, start=1)], READING_LINES_SCHEMA)
    reasons = {r.line_id: r.reason for r in ing.classify_lines(df).collect()}
    assert reasons == {1: "header", 2: "loaded", 3: "missing", 4: "bad_number", 5: "bad_number", 6: "missing",
                       7: "bad_number", 8: "short", 9: "blank", 10: "blank", 11: "loaded", 12: "loaded",
                       13: "bad_number"}
    # a quote opens a quoted field only as the field's first character, so the comma
    # inside the second field of line 13 splits it and shifts the numbers
    typed = {r.line_id: tuple(r)[1:] for r in ing.load_observation_lines(df).collect()}
    assert typed[2] == ("Asia", "Norvia", None, "Alpha", 1, 1, 2019, 10.5)
    assert typed[11] == ("Asia", "Norvia", "St", "Alpha", 1, 1, 2019, 12.0)
    assert typed[12] == ("Asia", "Norvia", None, "Gamma", 12, 31, 2020, -5.0)
    summary = ing.upload_file_summary(df).first()
    assert summary.lines == 13 and summary.loaded_lines == 3 and summary.blank_lines == 2


RATINGS = [(1, 10, 5.0, 1000), (1, 11, 3.0, 1001), (2, 10, 4.0, 1002), (2, 11, 2.5, 1003)]


def test_ratings_triples_validate(spark):
    good = spark.createDataFrame(RATINGS + [(3, 10, 1.0, None)], RATINGS_SCHEMA)
    assert ra.ratings_triples(good).count() == 5
    bad = spark.createDataFrame(RATINGS + [(3, 2 ** 40, 1.0, 1004)], RATINGS_SCHEMA)
    with pytest.raises(Exception):
        ra.ratings_triples(bad).collect()


def test_constant_prediction_mse(spark):
    from loomstat.plans.recommend import mean_squared_error
    df = spark.createDataFrame(RATINGS, RATINGS_SCHEMA).withColumn("prediction", F.lit(4.0))
    assert mean_squared_error(df).first().mse == 1.0625


def test_ratings_latest_prefers_later_then_larger(spark):
    df = spark.createDataFrame([(1, 10, 3.0, None), (1, 10, 2.0, 5), (1, 10, 4.0, 5), (2, 10, 1.0, None),
                                (2, 10, 5.0, None)], RATINGS_SCHEMA)
    assert rows(ra.ratings_latest(df).select("user_id", "movie_id", "rating", "rated_at")) == [
        (1, 10, 4.0, 5), (2, 10, 5.0, None)]


def test_missing_table_fails_at_planning(spark, scratch):
    from loomstat.sources import tables
    with pytest.raises(AnalysisException):
        tables.readings(spark, scratch).collect()


def test_quoted_parse_keeps_leading_and_repeated_empty_fields(spark):
    from loomstat.sources.delimited import quoted_fields
    df = spark.createDataFrame([(",",), (",x",), (",,",), ("",), ('"",a',), ('a,"b,c",',)], "value string")
    got = [r[0] for r in df.select(quoted_fields("value")).collect()]
    assert got == [["", ""], ["", "x"], ["", "", ""], [""], ["", "a"], ["a", "b,c", ""]]
