"""Property tests: the Spark column expressions against plain Python versions of the rules.

Random lines mix letters, accents, digits, punctuation, quotes, commas, spaces, tabs,
no-break and ideographic spaces, and an emoji; each example is one Spark job over a batch.
"""

from __future__ import annotations

import csv
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomstat.functions import letter_tokens, letters_only_tokens, non_space_chars, space_tokens
from loomstat.sources.delimited import plain_fields, quoted_fields

ALPHABET = list("abcXYZéÇ09 ,.;'\"!-_\t") + [" ", "　", "\u001c", "😀"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=20, max_size=20)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def java_split(s: str, sep: str) -> list[str]:
    """str.split with trailing empty strings removed (an empty line keeps its one field)."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def evaluate(spark, lines, *exprs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    rows = df.select("i", *[e.alias(f"c{k}") for k, e in enumerate(exprs)]).orderBy("i").collect()
    return [tuple(r)[1:] for r in rows]


@SETTINGS
@given(lines=LINES)
def test_tokenisers_match_their_rules(spark, lines):
    got = evaluate(spark, lines, space_tokens("value"), letter_tokens("value"),
                   letters_only_tokens("value"), non_space_chars("value"))
    for s, (sp, folded, letters, chars) in zip(lines, got):
        assert sp == java_split(s, " ")
        assert folded == re.findall("[a-z]+", s.lower())
        assert letters == [w for w in (re.sub("[^A-Za-z]", "", t) for t in java_split(s, " ")) if w]
        assert chars == [c for c in s if not (c.isspace() or "\x1c" <= c <= "\x1f")]


@SETTINGS
@given(lines=LINES)
def test_plain_fields_match_java_split(spark, lines):
    got = evaluate(spark, lines, plain_fields("value"), plain_fields("value", ";"))
    for s, (comma, semi) in zip(lines, got):
        assert comma == java_split(s, ",")
        assert semi == java_split(s, ";")


FIELD = st.one_of(
    st.text(alphabet=list("ab é.-"), max_size=6),
    st.text(alphabet=list("ab ,\"é"), max_size=6).map(lambda v: '"' + v.replace('"', '""') + '"'),
)
RECORDS = st.lists(st.lists(FIELD, min_size=1, max_size=6).map(",".join), min_size=20, max_size=20)


@SETTINGS
@given(lines=RECORDS)
def test_quoted_fields_match_the_csv_module(spark, lines):
    got = evaluate(spark, lines, quoted_fields("value"))
    for s, (fields,) in zip(lines, got):
        assert fields == (next(csv.reader([s])) if s else [""])


@SETTINGS
@given(lines=LINES)
def test_word_count_law_holds(spark, lines):
    df = spark.createDataFrame([(i, 0, i, s) for i, s in enumerate(lines)],
                               "line_id long, doc_id long, line_no int, value string")
    from loomstat.plans.text import word_count
    counts = {r.word: r.n for r in word_count(df).collect()}
    expected = {}
    for s in lines:
        for t in java_split(s, " "):
            expected[t] = expected.get(t, 0) + 1
    assert counts == expected
    assert sum(counts.values()) == df.select(F.explode(space_tokens("value"))).count()


NAMES = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET + ["\x00", "\x7f", "ã", " "], max_size=12)),
                 min_size=20, max_size=20)


@SETTINGS
@given(names=NAMES)
def test_trims_and_name_cleaning_match_their_rules(spark, names):
    from loomstat.functions import clean_name, trim_control, trim_white_space
    from loomstat.functions.cleaning import CONTROL_CHARS, WHITE_SPACE_CHARS
    got = evaluate(spark, names, trim_white_space("value"), trim_control("value"), clean_name("value"))
    for s, (ws, ctrl, clean) in zip(names, got):
        assert ws == (None if s is None else s.strip(WHITE_SPACE_CHARS))
        assert ctrl == (None if s is None else s.strip(CONTROL_CHARS))
        assert clean == re.sub(r'[^\x20\x21\x23-\x7E]', "", (s or "").strip(CONTROL_CHARS))


NUMBERS = st.lists(st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                             st.integers(-80000, 80000).map(lambda k: k / 8)), min_size=20, max_size=20)


@SETTINGS
@given(numbers=NUMBERS)
def test_fixed2_matches_python_formatting(spark, numbers):
    from loomstat.functions import fixed2
    df = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(fixed2("x")).collect()]
    assert got == ["%.2f" % x for x in numbers]


ROWS = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.0, 2.5])),
                          st.sampled_from(["a", "b"])), min_size=1, max_size=25)


def _order(v, nan_high=False):
    if v is None:
        return (0, 0.0)
    if nan_high and v != v:
        return (2, 0.0)
    return (1, v)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    from loomstat.operators.aggregates import latest_per_key
    df = spark.createDataFrame(rows, "k int, ts int, v double, tag string")
    got = {r.k: (r.ts, r.v, r.tag) for r in latest_per_key(df, ["k"], ["ts", "v"]).collect()}
    want = {}
    for k, ts, v, tag in rows:
        key = (_order(ts), _order(v, nan_high=True), tag)
        if k not in want or key > want[k][0]:
            want[k] = (key, (ts, v, tag))
    assert set(got) == set(want)
    for k, (_, (ts, v, tag)) in want.items():
        gts, gv, gtag = got[k]
        assert (gts, gtag) == (ts, tag)
        assert (gv is None and v is None) or (gv != gv and v != v) or gv == v


@SETTINGS
@given(lines=LINES)
def test_bigram_counts_match_brute_force(spark, lines):
    from loomstat.plans.text import bigram_count
    df = spark.createDataFrame([(i, 0, i, s) for i, s in enumerate(lines)],
                               "line_id long, doc_id long, line_no int, value string")
    got = {(r.w1, r.w2): r.n for r in bigram_count(df).collect()}
    want = {}
    for s in lines:
        toks = re.findall("[a-z]+", s.lower())
        for pair in zip(toks, toks[1:]):
            want[pair] = want.get(pair, 0) + 1
    assert got == want


NAME_FIELD = st.one_of(st.sampled_from(["Asia", " Europe ", "Region", "", "Port Alvin"]),
                       st.sampled_from(['"Port Alvin, D.M."', '"Fort ""Old"" Harrow"']))
INT_FIELD = st.sampled_from(["1", "12", " 3 ", "Mar", "", "+4", "-2", "2147483648", "2020", "1.5"])
TEMP_FIELD = st.sampled_from(["10.5", "-99", "NaN", "n/a", "", ".5", "5.", "-90", "-89.9", " 7 ", "1e3", "nan"])
UPLOAD_LINE = st.one_of(
    st.tuples(NAME_FIELD, NAME_FIELD, NAME_FIELD, NAME_FIELD, INT_FIELD, INT_FIELD, INT_FIELD, TEMP_FIELD)
    .map(",".join),
    st.lists(NAME_FIELD, max_size=9).map(",".join),
    st.sampled_from(["", "   ", "\t", "Region,Country,State,City,Month,Day,Year,AvgTemperature"]),
    st.tuples(NAME_FIELD, NAME_FIELD, NAME_FIELD, NAME_FIELD, INT_FIELD, INT_FIELD, INT_FIELD, TEMP_FIELD,
              NAME_FIELD).map(",".join),
)
UPLOADS = st.lists(UPLOAD_LINE, min_size=20, max_size=20)


def classify_in_python(line):
    from loomstat.functions.cleaning import WHITE_SPACE_CHARS
    if line.strip(WHITE_SPACE_CHARS) == "":
        return "blank", None
    fields = [f.strip(WHITE_SPACE_CHARS) for f in next(csv.reader([line]))]
    if fields[0] == "Region":
        return "header", None
    if len(fields) < 8:
        return "short", None

    def integer(x):
        return int(x) if re.fullmatch(r"[+-]?[0-9]+", x) and -2 ** 31 <= int(x) < 2 ** 31 else None

    month, day, year = (integer(x) for x in fields[4:7])
    t = fields[7]
    temp = float(t) if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t) else None
    if None in (month, day, year) or (temp is None and t != "NaN"):
        return "bad_number", None
    if t == "NaN" or temp <= -90:
        return "missing", None
    return "loaded", (fields[0], fields[1], fields[2] or None, fields[3], month, day, year, temp)


@SETTINGS
@given(lines=UPLOADS)
def test_upload_classification_matches_python(spark, lines):
    from loomstat.plans.ingest import classify_lines
    from loomstat.sources.tables import READING_LINES_SCHEMA
    df = spark.createDataFrame([(i, "f.csv", i, s) for i, s in enumerate(lines)], READING_LINES_SCHEMA)
    got = {r.line_id: r for r in classify_lines(df).collect()}
    for i, s in enumerate(lines):
        reason, typed = classify_in_python(s)
        r = got[i]
        assert r.reason == reason, (s, r.reason, reason)
        if typed:
            assert (r.region, r.country, r.state, r.city, r.month, r.day, r.year, r.avg_temperature) == typed


RECORD_LINES = st.lists(st.text(alphabet=list("ab ,\t\x01") + [" "], max_size=12), min_size=20, max_size=20)


@SETTINGS
@given(lines=RECORD_LINES)
def test_record_field_profile_matches_brute_force(spark, lines):
    from loomstat.functions.cleaning import CONTROL_CHARS
    from loomstat.plans.records import record_field_profile
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, value string")
    got = {r.field_index: (r.present, r.empty, r.distinct_values) for r in record_field_profile(df).collect()}
    split = [java_split(s, ",") for s in lines]
    want = {-1: (len(lines), sum(1 for f in split if len(f) == 0 or f == [""]), len({len(f) for f in split}))}
    for i in range(max(len(f) for f in split)):
        values = [f[i].strip(CONTROL_CHARS) for f in split if len(f) > i]
        want[i] = (len(values), sum(1 for v in values if v == ""), len(set(values)))
    assert got == want


@SETTINGS
@given(lines=LINES)
def test_text_line_profile_matches_brute_force(spark, lines):
    from loomstat.functions.cleaning import WHITE_SPACE_CHARS
    from loomstat.plans.text import text_line_profile
    df = spark.createDataFrame([(i, i % 3, i, s) for i, s in enumerate(lines)],
                               "line_id long, doc_id long, line_no int, value string")
    got = tuple(text_line_profile(df).first())
    want = (len(lines), len({i % 3 for i in range(len(lines))}), sum(1 for s in lines if s == ""),
            sum(1 for s in lines if s and all(c in WHITE_SPACE_CHARS for c in s)), len(lines) - len(set(lines)),
            sum(len(s) for s in lines), max(len(s) for s in lines), sum(1 for s in lines if any(ord(c) > 127 for c in s)))
    assert got == want


PIECES = ["whale", "ocean", "whales", "Whale", "OCEAN", "xwhale", "whale's", "oceanic", "a", " ", ",", "é", "1", "_"]
KEYWORD_LINES = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=20, max_size=20)


@SETTINGS
@given(lines=KEYWORD_LINES)
def test_keyword_lines_match_token_membership(spark, lines):
    from loomstat.plans.text import keyword_lines
    df = spark.createDataFrame([(i, 0, i, s) for i, s in enumerate(lines)],
                               "line_id long, doc_id long, line_no int, value string")
    got = {r.line_id: r.hits for r in keyword_lines(df, ("whale", "ocean")).collect()}
    want = {}
    for i, s in enumerate(lines):
        hits = sum(1 for t in re.findall("[a-z]+", s.lower()) if t in ("whale", "ocean"))
        if hits:
            want[i] = hits
    assert got == want


COUNTRY_NAMES = ["Norvia", "NORVIA", " Norvia", "Norvia\t", "Nörvia", '"Norvia"', "Sudria"]
CITY_NAMES = ["Alpha", "ALPHA", "Alpha ", "Beta", "Älpha", '"Beta"']
TEMPS = [10.0, 20.5, -99.0, float("nan"), None, 60.0]
CAPITAL_ROWS = st.lists(st.tuples(st.sampled_from(COUNTRY_NAMES), st.sampled_from(CITY_NAMES)), min_size=1, max_size=6)
READING_ROWS = st.lists(st.tuples(st.sampled_from(COUNTRY_NAMES), st.sampled_from(CITY_NAMES), st.sampled_from(TEMPS)),
                        min_size=1, max_size=15)


@SETTINGS
@given(caps=CAPITAL_ROWS, obs=READING_ROWS)
def test_cleaned_capital_joins_match_brute_force(spark, caps, obs):
    import datetime as dt

    from loomstat.functions.cleaning import CONTROL_CHARS
    from loomstat.plans import capitals as cap
    from loomstat.sources.tables import CAPITALS_SCHEMA, READINGS_SCHEMA

    def clean(s):
        return re.sub(r'[^\x20\x21\x23-\x7E]', "", (s or "").strip(CONTROL_CHARS))

    capitals = spark.createDataFrame([(i + 2, c, k, None) for i, (c, k) in enumerate(caps)], CAPITALS_SCHEMA)
    at = dt.datetime(2020, 1, 1)
    readings = spark.createDataFrame([("Asia", c, None, k, 1, 1, 2020, t, at) for c, k, t in obs], READINGS_SCHEMA)
    valid = [(c, k, t) for c, k, t in obs if t is not None and t == t and t > -90]

    lookup = {}
    for line_no, (c, k) in enumerate(caps, start=2):
        lookup[clean(c).lower()] = (line_no, clean(k).lower()) if clean(c).lower() not in lookup or \
            line_no > lookup[clean(c).lower()][0] else lookup[clean(c).lower()]
    want_b = {}
    for c, k, t in valid:
        if clean(c).lower() in lookup and lookup[clean(c).lower()][1] == clean(k).lower():
            key = (clean(c), clean(k))
            want_b[key] = max(want_b.get(key, t), t)
    got_b = {(r.country, r.city): r.max_temp for r in cap.capital_max_broadcast(readings, capitals).collect()}
    assert got_b == want_b

    names = {}
    for c, k in caps:
        key = (clean(c).lower(), clean(k).lower())
        names[key] = min(names.get(key, (clean(c), clean(k))), (clean(c), clean(k)))
    maxima = {}
    for c, k, t in valid:
        key = (clean(c).lower(), clean(k).lower())
        maxima[key] = max(maxima.get(key, t), t)
    want_s = {names[key]: t for key, t in maxima.items() if key in names}
    got_s = {(r.country, r.capital): r.max_temp for r in cap.capital_max_shuffle(readings, capitals).collect()}
    assert got_s == want_s


YEARLY_OBS = st.lists(st.tuples(st.sampled_from(["Norvia", "Sudria", " Norvia"]), st.sampled_from(["Alpha", "Beta ", "ALPHA"]),
                                st.sampled_from([2011, 2012, None]), st.sampled_from([10.0, 20.125, -99.0, 0.5])),
                      min_size=1, max_size=15)
YEARLY_CAPS = st.lists(st.tuples(st.sampled_from(["Norvia", "Sudria ", "Estria"]), st.sampled_from(["Alpha", " Beta", "Gamma"])),
                       min_size=1, max_size=5)


@SETTINGS
@given(caps=YEARLY_CAPS, obs=YEARLY_OBS)
def test_capital_yearly_avg_matches_pair_means(spark, caps, obs):
    import datetime as dt
    from decimal import Decimal

    from loomstat.functions.cleaning import WHITE_SPACE_CHARS
    from loomstat.plans import capitals as cap
    from loomstat.sources.tables import CAPITALS_SCHEMA, READINGS_SCHEMA

    capitals = spark.createDataFrame([(i, c, k, None) for i, (c, k) in enumerate(caps)], CAPITALS_SCHEMA)
    at = dt.datetime(2020, 1, 1)
    readings = spark.createDataFrame([("Asia", c, None, k, 1, 1, y, t, at) for c, k, y, t in obs], READINGS_SCHEMA)
    for match_country in (False, True):
        sums = {}
        for c, k, y, t in obs:
            if y is None or t <= -90:
                continue
            for cc, ck in caps:
                same_city = k.strip(WHITE_SPACE_CHARS) == ck.strip(WHITE_SPACE_CHARS)
                same_country = c.strip(WHITE_SPACE_CHARS) == cc.strip(WHITE_SPACE_CHARS)
                if same_city and (same_country or not match_country):
                    key = (cc.strip(WHITE_SPACE_CHARS), y)
                    s, n = sums.get(key, (Decimal(0), 0))
                    sums[key] = (s + Decimal(repr(t)), n + 1)
        want = [(c, y, "%.2f" % (float(s) / n)) for (c, y), (s, n) in sorted(sums.items())]
        got = [tuple(r) for r in cap.capital_yearly_avg(readings, capitals, match_country=match_country).collect()]
        assert got == want


META_LINES = st.lists(st.text(alphabet=list("ab|.,* "), max_size=12), min_size=20, max_size=20)


@SETTINGS
@given(lines=META_LINES)
def test_plain_fields_split_on_metacharacters_literally(spark, lines):
    got = evaluate(spark, lines, plain_fields("value", "|"), plain_fields("value", "."), plain_fields("value", "*"))
    for s, (pipe, dot, star) in zip(lines, got):
        assert (pipe, dot, star) == (java_split(s, "|"), java_split(s, "."), java_split(s, "*"))


DOCS = st.lists(st.text(alphabet=list("ab \r\n\t"), max_size=15), min_size=10, max_size=10)


@SETTINGS
@given(docs=DOCS)
def test_document_lines_split_like_python(spark, docs):
    from loomstat.sources.text_files import document_lines
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = sorted(tuple(r) for r in document_lines(df).collect())
    want = sorted((i, n, line) for i, d in enumerate(docs)
                  for n, line in enumerate(re.split(r"\r\n|\r|\n", d), start=1))
    assert got == want


RATING_LINES = st.lists(st.tuples(st.integers(0, 2 ** 31 - 1), st.integers(0, 2 ** 31 - 1),
                                  st.integers(1, 10).map(lambda h: h / 2), st.one_of(st.none(), st.integers(0, 10 ** 10))),
                        min_size=1, max_size=20)


@SETTINGS
@given(rows=RATING_LINES)
def test_read_ratings_round_trips_text_lines(spark, rows):
    import os
    import tempfile

    from loomstat.sources.text_files import read_ratings
    folder = tempfile.mkdtemp(prefix="ratings-")
    path = os.path.join(folder, "ratings.dat")
    with open(path, "w", encoding="utf-8") as fh:
        for u, m, r, t in rows:
            fh.write(f"{u}::{m}::{r}" + ("" if t is None else f"::{t}") + "\n")
    got = sorted(tuple(x) for x in read_ratings(spark, path).collect())
    assert got == sorted((u, m, r) for u, m, r, _ in rows)


@SETTINGS
@given(lines=st.lists(st.lists(st.sampled_from(["ab", "ba", "c", "dd", "e", " ", "'"]), max_size=6).map("".join),
                      min_size=20, max_size=20), k=st.integers(1, 6))
def test_top_words_rank_and_ties_match_python(spark, lines, k):
    from collections import Counter

    from loomstat.plans.text import top_words
    df = spark.createDataFrame([(i, 0, i, s) for i, s in enumerate(lines)],
                               "line_id long, doc_id long, line_no int, value string")
    counts = Counter(t for s in lines for t in re.findall("[a-z]+", s.lower()))
    want = [(w, n, r) for r, (w, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k], start=1)]
    assert [tuple(r) for r in top_words(df, k).orderBy("rank").collect()] == want


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["Asia", "Asia ", "Europe"]),
                                 st.one_of(st.integers(-80, 110).map(float), st.just(-99.0), st.just(float("nan")))),
                       min_size=1, max_size=60))
def test_approx_median_meets_its_rank_bound(spark, values):
    import datetime as dt

    from loomstat.plans.climate import approx_region_median_temp
    from loomstat.sources.tables import READINGS_SCHEMA
    at = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(r, "X", None, "Y", 1, 1, 2020, t, at) for r, t in values], READINGS_SCHEMA)
    got = {r.region: (r.n, r.median_est) for r in approx_region_median_temp(df).collect()}
    groups = {}
    for r, t in values:
        if t == t and t > -90:
            groups.setdefault(r.strip(), []).append(t)
    assert set(got) == set(groups)
    for region, ts in groups.items():
        n, est = got[region]
        below, equal = sum(1 for t in ts if t < est), sum(1 for t in ts if t == est)
        assert n == len(ts) and equal >= 1
        assert below <= 0.51 * n and below + equal >= 0.49 * n


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["Asia", "ASIA ", "\tasia", "Asia\u00a0", "Europe"]),
                               st.sampled_from(["Norvia", " Norvia", "NORVIA"]), st.integers(1, 12),
                               st.sampled_from([10.0, 20.5, -99.0, -90.0, float("nan")])),
                     min_size=1, max_size=30))
def test_country_month_avg_matches_its_rules(spark, rows):
    import datetime as dt
    from decimal import Decimal

    from loomstat.functions.cleaning import CONTROL_CHARS
    from loomstat.plans.climate import country_month_avg
    from loomstat.sources.tables import READINGS_SCHEMA
    at = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(r, c, None, "X", m, 1, None, t, at) for r, c, m, t in rows], READINGS_SCHEMA)
    sums = {}
    for r, c, m, t in rows:
        if r.strip(CONTROL_CHARS).lower() == "asia" and t == t and t > -90:
            key = (c.strip(CONTROL_CHARS), "%02d" % m)
            s, n = sums.get(key, (Decimal(0), 0))
            sums[key] = (s + Decimal(repr(t)), n + 1)
    want = {k: float(s) / n for k, (s, n) in sums.items()}
    got = {(r.country, r.month): r.avg_temp for r in country_month_avg(df, "Asia").collect()}
    assert got == want


@SETTINGS
@given(ratings=st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5), st.integers(2, 10).map(lambda h: h / 2)),
                        min_size=1, max_size=30),
       genres=st.lists(st.sampled_from(["Drama", "Comedy|Drama", "(no genres listed)", "Action|Comedy|Drama"]),
                       min_size=4, max_size=4))
def test_genre_avg_rating_matches_brute_force(spark, ratings, genres):
    from loomstat.plans.ratings import genre_avg_rating
    from loomstat.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA
    movies = {m: g for m, g in zip(range(1, 5), genres)}  # movie 5 is missing from the catalogue
    rdf = spark.createDataFrame([(u, m, r, None) for u, m, r in ratings], RATINGS_SCHEMA)
    mdf = spark.createDataFrame([(m, f"Movie {m}", g) for m, g in movies.items()], MOVIES_SCHEMA)
    acc = {}
    for _, m, r in ratings:
        if m in movies:
            for g in movies[m].split("|"):
                n, s, ms = acc.get(g, (0, 0.0, set()))
                acc[g] = (n + 1, s + r, ms | {m})
    want = {g: (n, s / n, len(ms)) for g, (n, s, ms) in acc.items()}
    got = {r.genre: (r.n_ratings, r.avg_rating, r.n_movies) for r in genre_avg_rating(rdf, mdf).collect()}
    assert got == want


@SETTINGS
@given(ratings=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(2, 10).map(lambda h: h / 2)),
                        min_size=1, max_size=30))
def test_mse_item_mean_matches_brute_force(spark, ratings):
    from loomstat.plans.ratings import mse_item_mean
    from loomstat.sources.tables import RATINGS_SCHEMA
    df = spark.createDataFrame([(u, m, r, None) for u, m, r in ratings], RATINGS_SCHEMA)
    by_movie = {}
    for _, m, r in ratings:
        by_movie.setdefault(m, []).append(r)
    mean = {m: sum(v) / len(v) for m, v in by_movie.items()}
    want = sum((r - mean[m]) ** 2 for _, m, r in ratings) / len(ratings)
    got = mse_item_mean(df).first()
    assert got.n == len(ratings) and abs(got.mse - want) <= 1e-12


def test_latest_per_key_reduces_before_the_shuffle(spark):
    from loomstat.operators.aggregates import latest_per_key
    df = spark.range(100).selectExpr("id % 2 AS k", "id AS ts", "'x' AS tag")
    plan = latest_per_key(df, ["k"], ["ts"])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("partial_max")


def test_latest_per_key_bounds_the_rows_that_a_task_sorts(spark):
    from loomstat.operators.aggregates import latest_per_key
    df = spark.range(0, 1000, 1, 1).selectExpr("id % 3 AS k", "id AS ts", "'x' AS tag")
    latest = latest_per_key(df, ["k"], ["ts"], task_rows=100)
    assert sorted(map(tuple, latest.collect())) == [(0, 999, "x"), (1, 997, "x"), (2, 998, "x")]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") < plan.index("hashpartitioning(k", plan.index("partial_max"))
    assert ", 10), REPARTITION_BY_NUM" in plan
