"""Joins of temperature readings to the capital-city list.

The capital list is a small dimension; the readings are the large fact table. The jobs
use four different matching rules on purpose, because they answer different questions:

=============================  ==================  ===========================  ==================
job                            key                 normalisation                two capitals
=============================  ==================  ===========================  ==================
capital_max_broadcast          country, city       cleaned, lower case          later line wins
capital_max_shuffle            country, city       cleaned, lower case          both kept
capital_yearly_avg             city only           White_Space trim             pooled
capital_yearly_avg_by_country  country, city       White_Space trim             pooled
capital_avg and relatives      country, city       none (exact as stored)       both kept
=============================  ==================  ===========================  ==================

Plan shape: readings are first aggregated by their raw (country, city) -- a partial
aggregation that collapses billions of rows into one row per distinct city -- and only
then cleaned and joined, so the name cleaning and the join touch one row per city
instead of one per reading. Max, sum and count are decomposable, so this is exact.
The join to the capital list is a size-checked broadcast (``join_lookup``) or an
explicit sort-merge join where the job exists to show the shuffle form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.cleaning import (
    clean_name, fixed2, is_valid_reading, mean_of_parts, mean_parts, merged_parts, trim_white_space,
)
from loomstat.operators.joins import checked_broadcast, join_lookup
from loomstat.plans import sql_text as S
from loomstat.plans.climate import valid_readings
from loomstat.sources import tables
from loomstat.sources.sinks import write_key_values, write_lines, write_table, write_tsv


# ---------------------------------------------------------------- name cleaning

def clean_capital_names(capitals: DataFrame) -> DataFrame:
    """Each capital line with cleaned names and lower-cased matching keys."""
    return capitals.select(
        "line_no",
        clean_name("country").alias("country"),
        clean_name("capital").alias("capital"),
    ).select(
        "line_no", "country", "capital",
        F.lower("country").alias("country_key"), F.lower("capital").alias("capital_key"),
    )


CLEAN_CAPITAL_NAMES_SQL = f"""
SELECT line_no, country, capital, lower(country) AS country_key, lower(capital) AS capital_key
FROM (SELECT line_no, {S.clean_name('country')} AS country, {S.clean_name('capital')} AS capital
      FROM capitals)
"""


def clean_capital_names_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = clean_capital_names(tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def capital_lookup(capitals: DataFrame) -> DataFrame:
    """One capital key per country key; the line with the largest line_no wins."""
    return (
        clean_capital_names(capitals)
        .groupBy("country_key")
        .agg(F.max_by("capital_key", "line_no").alias("capital_key"))
    )


CAPITAL_LOOKUP_SQL = f"""
SELECT country_key, arg_max(capital_key, line_no) AS capital_key
FROM ({CLEAN_CAPITAL_NAMES_SQL}) GROUP BY country_key
"""


def capital_lookup_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_lookup(tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def _city_max(readings: DataFrame) -> DataFrame:
    """Largest valid reading per raw (country, city): the pre-aggregation of the max joins."""
    return valid_readings(readings).groupBy("country", "city").agg(F.max("avg_temperature").alias("t"))


def _city_sums(readings: DataFrame) -> DataFrame:
    """Parts of the mean of valid readings per raw (country, city).

    Means derived from these are order-independent: the same double whatever the
    partitioning, and equal to a mean taken over the raw readings directly.
    """
    return valid_readings(readings).groupBy("country", "city").agg(*mean_parts())


# ---------------------------------------------------------------- capital_max_broadcast

def capital_max_broadcast(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Highest reading in each country's capital, names as spelled in the readings.

    The lookup keeps one capital per country (the later line). A reading counts when its
    cleaned, lower-cased (country, city) is in the lookup; its cleaned names, case kept,
    form the output key, so case variants are separate rows.
    """
    lookup = checked_broadcast(capital_lookup(capitals))
    cities = _city_max(readings).select(
        clean_name("country").alias("country"), clean_name("city").alias("city"), "t")
    matched = cities.join(
        lookup,
        (F.lower(cities["country"]) == lookup["country_key"]) & (F.lower(cities["city"]) == lookup["capital_key"]),
        "left_semi",
    )
    return matched.groupBy("country", "city").agg(F.max("t").alias("max_temp"))


CAPITAL_MAX_BROADCAST_SQL = f"""
WITH lk AS ({CAPITAL_LOOKUP_SQL}),
r AS (SELECT {S.clean_name('country')} AS country, {S.clean_name('city')} AS city, avg_temperature
      FROM readings WHERE {S.valid()})
SELECT country, city, max(avg_temperature) AS max_temp FROM r
WHERE EXISTS (SELECT 1 FROM lk WHERE lk.country_key = lower(r.country) AND lk.capital_key = lower(r.city))
GROUP BY country, city
"""


def capital_max_broadcast_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_max_broadcast(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_key_values(df, out, sort_by=["country", "city"])
    return df


# ---------------------------------------------------------------- capital_max_shuffle

def _capital_keys(capitals: DataFrame) -> DataFrame:
    """One row per (country_key, capital_key) with the byte-smallest cleaned name pair."""
    return (
        clean_capital_names(capitals)
        .groupBy("country_key", "capital_key")
        .agg(F.min(F.struct("country", "capital")).alias("names"))
        .select("country_key", "capital_key", "names.country", "names.capital")
    )


def _reading_key_max(readings: DataFrame) -> DataFrame:
    """Largest valid reading per cleaned, lower-cased (country, city) key."""
    cities = _city_max(readings)
    return cities.groupBy(
        F.lower(clean_name("country")).alias("country_key"), F.lower(clean_name("city")).alias("capital_key")
    ).agg(F.max("t").alias("max_temp"))


def capital_max_shuffle(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Highest reading of every listed capital, names as spelled in the capital list.

    Both sides are reduced to one row per key before joining, so repeated capital lines
    cannot multiply results; the join itself is a sort-merge join, the form that scales
    to a dimension of any size.
    """
    keys = _capital_keys(capitals)
    maxima = _reading_key_max(readings)
    joined = join_lookup(maxima, keys, ["country_key", "capital_key"], "inner", strategy="merge")
    return joined.select("country", "capital", "max_temp")


CAPITAL_MAX_SHUFFLE_SQL = f"""
WITH c AS ({CLEAN_CAPITAL_NAMES_SQL}),
ck AS (SELECT country_key, capital_key, country, capital,
              row_number() OVER (PARTITION BY country_key, capital_key ORDER BY country, capital) AS rn
       FROM c),
r AS (SELECT lower({S.clean_name('country')}) AS country_key, lower({S.clean_name('city')}) AS capital_key,
             max(avg_temperature) AS max_temp
      FROM readings WHERE {S.valid()} GROUP BY 1, 2)
SELECT ck.country, ck.capital, r.max_temp FROM ck
JOIN r ON ck.country_key = r.country_key AND ck.capital_key = r.capital_key
WHERE ck.rn = 1
"""


def capital_max_shuffle_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_max_shuffle(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_key_values(df, out, sort_by=["country", "capital"])
    return df


# ---------------------------------------------------------------- capitals_without_readings

def capitals_without_readings(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Capital lines whose cleaned key matches no valid reading (gaps in lookup or data)."""
    keyed = capitals.select(
        "line_no", "country", "capital",
        F.lower(clean_name("country")).alias("country_key"), F.lower(clean_name("capital")).alias("capital_key"),
    )
    seen = _reading_key_max(readings).select("country_key", "capital_key")
    return keyed.join(seen, ["country_key", "capital_key"], "left_anti").select("line_no", "country", "capital")


CAPITALS_WITHOUT_READINGS_SQL = f"""
SELECT line_no, country, capital FROM capitals c
WHERE NOT EXISTS (
  SELECT 1 FROM readings r WHERE {S.valid('r.avg_temperature')}
    AND lower({S.clean_name('r.country')}) = lower({S.clean_name('c.country')})
    AND lower({S.clean_name('r.city')}) = lower({S.clean_name('c.capital')}))
"""


def capitals_without_readings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capitals_without_readings(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- capital_yearly_avg

def capital_yearly_avg(readings: DataFrame, capitals: DataFrame, match_country: bool = False) -> DataFrame:
    """Mean per (listed country, year) over readings whose city bears a capital's name.

    Names are trimmed of White_Space and compared case-sensitively. Without
    ``match_country`` the reading's own country is ignored, so a namesake city abroad
    counts for the capital's country; every (reading, capital line) pair counts once.
    Readings are first narrowed to capital names (size-checked broadcast semi-join), then
    summed per (city, year) so the many-to-many join sees one row per city and year.
    The mean is order-independent and printed with two decimals; rows are sorted.
    """
    caps = capitals.select(trim_white_space("capital").alias("city"), trim_white_space("country").alias("cap_country"))
    keys = ["city", "cap_country"] if match_country else ["city"]
    r = readings.where(is_valid_reading("avg_temperature") & F.col("year").isNotNull()).select(
        trim_white_space("city").alias("city"), trim_white_space("country").alias("cap_country"),
        "year", "avg_temperature")
    names = checked_broadcast(caps.select(*keys).distinct())
    sums = (
        r.join(names, keys, "left_semi")
        .groupBy(*keys, "year").agg(*mean_parts())
    )
    pairs = join_lookup(sums, caps, keys, "inner", strategy="broadcast")
    return (
        pairs.groupBy(F.col("cap_country").alias("country"), "year")
        .agg(*merged_parts())
        .orderBy("country", "year")
        .select("country", "year", fixed2(mean_of_parts()).alias("avg_temp"))
    )


def _capital_yearly_sql(match_country: bool) -> str:
    extra = f" AND {S.ws_trim('r.country')} = {S.ws_trim('c.country')}" if match_country else ""
    return f"""
SELECT {S.ws_trim('c.country')} AS country, r.year,
       printf('%.2f', {S.exact_mean('r.avg_temperature')}) AS avg_temp
FROM readings r JOIN capitals c ON {S.ws_trim('r.city')} = {S.ws_trim('c.capital')}{extra}
WHERE {S.valid('r.avg_temperature')} AND r.year IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


CAPITAL_YEARLY_AVG_SQL = _capital_yearly_sql(False)
CAPITAL_YEARLY_AVG_BY_COUNTRY_SQL = _capital_yearly_sql(True)


def capital_yearly_avg_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_yearly_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_lines(df, out)
    return df


def capital_yearly_avg_by_country_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """As capital_yearly_avg, but a reading must also lie in the capital's own country."""
    df = capital_yearly_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir), match_country=True)
    if out:
        write_lines(df, out)
    return df


# ---------------------------------------------------------------- capital_avg family

def capital_avg(readings: DataFrame, capitals: DataFrame, strategy: str = "merge",
                since_year: int | None = None) -> DataFrame:
    """Mean per capital, matching city and country exactly as stored.

    Repeated capital lines are reduced to distinct (capital, country) pairs so they do not
    change the mean. ``strategy='merge'`` joins by shuffling both (pre-aggregated) sides;
    ``'broadcast'`` ships the size-checked capital list to every task. ``since_year``
    keeps readings whose year is known and at least that value.
    """
    r = readings
    if since_year is not None:
        r = r.where(F.col("year").isNotNull() & (F.col("year") >= F.lit(since_year)))
    sums = _city_sums(r)
    caps = capitals.select(F.col("capital").alias("city"), "country").distinct()
    joined = join_lookup(sums, caps, ["city", "country"], "inner", strategy=strategy)
    return joined.select(F.col("city").alias("capital"), "country", mean_of_parts().alias("avg_temp"))


def _capital_avg_sql(since: str = "") -> str:
    return f"""
SELECT c.capital, c.country, {S.exact_mean('r.avg_temperature')} AS avg_temp
FROM readings r JOIN (SELECT DISTINCT capital, country FROM capitals) c
  ON r.city = c.capital AND r.country = c.country
WHERE {S.valid('r.avg_temperature')}{since}
GROUP BY c.capital, c.country
"""


CAPITAL_AVG_SQL = _capital_avg_sql()
CAPITAL_AVG_SINCE_SQL = _capital_avg_sql(" AND r.year IS NOT NULL AND r.year >= 2012")
CAPITAL_AVG_SENTENCE_SQL = f"""
SELECT capital || ' is the capital of ' || country || ' and its average temperature is '
       || printf('%.2f', avg_temp) AS final_output
FROM ({CAPITAL_AVG_SINCE_SQL})
"""


def capital_avg_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir), "merge")
    if out:
        write_tsv(df, out)
    return df


def capital_avg_broadcast_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean per capital with the size-checked capital list broadcast to every task."""
    df = capital_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir), "broadcast")
    if out:
        write_tsv(df, out)
    return df


def capital_avg_since_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          year: int = 2012) -> DataFrame:
    """Mean per capital over readings from ``year`` onward (year known and at least ``year``)."""
    df = capital_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir), "broadcast",
                     since_year=year)
    if out:
        write_tsv(df, out)
    return df


def capital_avg_sentence(capital_means: DataFrame) -> DataFrame:
    """'<capital> is the capital of <country> and its average temperature is <x.xx>'."""
    return capital_means.select(
        F.concat(F.col("capital"), F.lit(" is the capital of "), F.col("country"),
                 F.lit(" and its average temperature is "), fixed2("avg_temp")).alias("final_output"))


def capital_avg_sentence_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             year: int = 2012) -> DataFrame:
    df = capital_avg_sentence(capital_avg_since_job(spark, data_dir, year=year))
    if out:
        write_tsv(df, out)
    return df


# ---------------------------------------------------------------- capital_readings

def capital_readings(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Every (valid reading, capital line) pair matched exactly on city and country."""
    caps = checked_broadcast(capitals.select("line_no", "capital", F.col("country").alias("cap_country")))
    r = valid_readings(readings)
    joined = r.join(caps, (r["city"] == caps["capital"]) & (r["country"] == caps["cap_country"]), "inner")
    return joined.select("line_no", "capital", F.col("cap_country").alias("country"), "year", "month", "day",
                         "avg_temperature", "received_at")


CAPITAL_READINGS_SQL = f"""
SELECT c.line_no, c.capital, c.country, r.year, r.month, r.day, r.avg_temperature, r.received_at
FROM readings r JOIN capitals c ON r.city = c.capital AND r.country = c.country
WHERE {S.valid('r.avg_temperature')}
"""


def capital_readings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_readings(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- capital_vs_country_avg

def capital_vs_country_avg(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Each capital's mean next to its whole country's mean, from one pre-aggregation."""
    sums = _city_sums(readings)
    country = sums.groupBy("country").agg(*merged_parts()).select("country", mean_of_parts().alias("country_avg"))
    caps = checked_broadcast(capitals.select(F.col("capital").alias("city"), "country").distinct())
    cap = sums.join(caps, ["city", "country"], "inner") \
        .select(F.col("city").alias("capital"), "country", mean_of_parts().alias("capital_avg"))
    return cap.join(country, "country").select(
        "capital", "country", "capital_avg", "country_avg",
        (F.col("capital_avg") - F.col("country_avg")).alias("diff"))


CAPITAL_VS_COUNTRY_AVG_SQL = f"""
WITH ca AS ({CAPITAL_AVG_SQL}),
co AS (SELECT country, {S.exact_mean('avg_temperature')} AS country_avg FROM readings WHERE {S.valid()} GROUP BY country)
SELECT ca.capital, ca.country, ca.avg_temp AS capital_avg, co.country_avg, ca.avg_temp - co.country_avg AS diff
FROM ca JOIN co ON ca.country = co.country
"""


def capital_vs_country_avg_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_vs_country_avg(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- capital_month_climatology

def capital_month_climatology(readings: DataFrame, capitals: DataFrame) -> DataFrame:
    """Long-term mean, extremes and count of valid readings per capital and calendar month.

    Capitals match exactly as stored (as in capital_avg); readings are reduced per
    (country, city, month) before the size-checked broadcast join to the capital list.
    """
    per_month = valid_readings(readings).groupBy("country", "city", "month").agg(
        *mean_parts(),
        F.min("avg_temperature").alias("min_temp"), F.max("avg_temperature").alias("max_temp"))
    caps = capitals.select(F.col("capital").alias("city"), "country").distinct()
    joined = join_lookup(per_month, caps, ["city", "country"], "inner", strategy="broadcast")
    return joined.select(F.col("city").alias("capital"), "country", "month",
                         mean_of_parts().alias("avg_temp"), "min_temp", "max_temp", F.col("c").alias("n"))


CAPITAL_MONTH_CLIMATOLOGY_SQL = f"""
SELECT c.capital, c.country, r.month, {S.exact_mean('r.avg_temperature')} AS avg_temp,
       min(r.avg_temperature) AS min_temp, max(r.avg_temperature) AS max_temp, count(*) AS n
FROM readings r JOIN (SELECT DISTINCT capital, country FROM capitals) c
  ON r.city = c.capital AND r.country = c.country
WHERE {S.valid('r.avg_temperature')}
GROUP BY c.capital, c.country, r.month
"""


def capital_month_climatology_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = capital_month_climatology(tables.readings(spark, data_dir), tables.capitals(spark, data_dir))
    if out:
        write_table(df, out)
    return df
