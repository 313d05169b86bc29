"""Grouped statistics over daily city temperature readings.

Every job filters to valid readings first (not null, not NaN, above -90; see
``loomstat.functions.is_valid_reading``) so the filter sits next to the scan, then groups.
Means, minima and maxima are decomposable, so Spark aggregates partially inside each
task and a hot country or region is reduced to one partial row per task before the
shuffle. Names are compared as stored unless a job says it trims or ignores case.

Each job has a pure form taking DataFrames and a ``*_job`` form taking
``(spark, data_dir, out=None, ...)`` that reads the stored tables and, given ``out``,
writes the result in the job's output format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.cleaning import (
    exact_mean, fixed2, is_missing_reading, is_valid_reading, mean_of_parts, mean_parts, pad_month,
    trim_control, trim_white_space,
)
from loomstat.operators.aggregates import ties_for_max_per_group, top_k
from loomstat.plans import sql_text as S
from loomstat.sources import tables
from loomstat.sources.sinks import write_key_values, write_lines, write_table, write_tsv


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a usable temperature."""
    return readings.where(is_valid_reading("avg_temperature"))


# ---------------------------------------------------------------- clean_readings

def clean_readings(readings: DataFrame) -> DataFrame:
    """Valid readings with a known year and names trimmed of White_Space.

    This is the shared input of the statistics jobs; write it once with
    ``clean_readings_job(..., out=...)`` or ``cache()`` it when several jobs follow.
    """
    return readings.where(is_valid_reading("avg_temperature") & F.col("year").isNotNull()).select(
        trim_white_space("region").alias("region"),
        trim_white_space("country").alias("country"),
        trim_white_space("state").alias("state"),
        trim_white_space("city").alias("city"),
        "month", "day", "year", "avg_temperature", "received_at",
    )


CLEAN_READINGS_SQL = f"""
SELECT {S.ws_trim('region')} AS region, {S.ws_trim('country')} AS country,
       {S.ws_trim('state')} AS state, {S.ws_trim('city')} AS city,
       month, day, year, avg_temperature, received_at
FROM readings WHERE {S.valid()} AND year IS NOT NULL
"""


def clean_readings_job(spark: SparkSession, data_dir: str, out: str | None = None,
                       partition_by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Valid readings with trimmed names; with ``out`` they are stored for reuse.

    The stored table is partitioned by ``partition_by`` (region by default: few values, so
    few folders) and sorted by country, city and year inside each file, so later jobs that
    filter a region read only its folder and country filters skip Parquet row groups.
    Rows are gathered by partition value and country so each task writes few files, and
    Spark splits a country that is too large for one task. An
    empty partition value is stored as Spark's default partition and read back as null;
    region and country are never null in the readings, so the reader restores ''.
    """
    df = clean_readings(tables.readings(spark, data_dir))
    if out:
        keys = list(partition_by)
        laid_out = df.hint("rebalance", *[F.col(c) for c in dict.fromkeys([*keys, "country"])]) if keys else df
        write_table(laid_out, out, partition_by=keys or None, sort_within=[*keys, "country", "city", "year"])
        stored = spark.read.parquet(out)
        restore = {k: F.coalesce(F.col(k), F.lit("")) for k in keys if k in ("region", "country")}
        return stored.select(*[restore.get(c, F.col(c)).alias(c) for c in df.columns])
    return df


# ---------------------------------------------------------------- region_min_max

def region_min_max(readings: DataFrame) -> DataFrame:
    """Lowest and highest valid reading per region (region trimmed of White_Space, case kept)."""
    return (
        valid_readings(readings)
        .groupBy(trim_white_space("region").alias("region"))
        .agg(F.min("avg_temperature").alias("min_temp"), F.max("avg_temperature").alias("max_temp"))
    )


REGION_MIN_MAX_SQL = f"""
SELECT {S.ws_trim('region')} AS region, min(avg_temperature) AS min_temp, max(avg_temperature) AS max_temp
FROM readings WHERE {S.valid()} GROUP BY 1
"""


def region_min_max_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = region_min_max(tables.readings(spark, data_dir))
    if out:
        write_lines(df, out)
    return df


# ---------------------------------------------------------------- region_yearly_trend

def region_yearly_trend(readings: DataFrame, region: str = "Europe") -> DataFrame:
    """Mean per year for one region (trimmed, case-sensitive match), ordered by year, null first."""
    return (
        valid_readings(readings)
        .where(trim_white_space("region") == F.lit(region))
        .groupBy("year")
        .agg(exact_mean("avg_temperature").alias("avg_temp"))
        .orderBy(F.col("year").asc_nulls_first())
    )


REGION_YEARLY_TREND_SQL = f"""
SELECT year, {S.exact_mean('avg_temperature')} AS avg_temp FROM readings
WHERE {S.valid()} AND {S.ws_trim('region')} = 'Europe'
GROUP BY year ORDER BY year NULLS FIRST
"""


def region_yearly_trend_job(spark: SparkSession, data_dir: str, out: str | None = None,
                            region: str = "Europe") -> DataFrame:
    df = region_yearly_trend(tables.readings(spark, data_dir), region)
    if out:
        write_lines(df, out)
    return df


# ---------------------------------------------------------------- top_cities_by_avg

def top_cities_by_avg(readings: DataFrame, country: str = "US", k: int = 10) -> DataFrame:
    """The k cities of one country with the highest mean, the mean printed to two decimals.

    Cities are grouped by their trimmed name, so namesakes in different states merge.
    Ranking uses the unrounded (order-independent) mean, ties by city ascending.
    """
    means = (
        valid_readings(readings)
        .where(trim_white_space("country") == F.lit(country))
        .groupBy(trim_white_space("city").alias("city"))
        .agg(exact_mean("avg_temperature").alias("mean"))
    )
    return top_k(means, [F.col("mean").desc(), F.col("city").asc()], k).select(
        "city", fixed2("mean").alias("avg_temp"))


TOP_CITIES_BY_AVG_SQL = f"""
SELECT city, printf('%.2f', mean) AS avg_temp FROM (
  SELECT {S.ws_trim('city')} AS city, {S.exact_mean('avg_temperature')} AS mean
  FROM readings WHERE {S.valid()} AND {S.ws_trim('country')} = 'Nordavia' GROUP BY 1)
ORDER BY mean DESC, city LIMIT 10
"""


def top_cities_by_avg_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          country: str = "Nordavia", k: int = 10) -> DataFrame:
    """Bound to 'Nordavia' by default, a country of the bundled tables; pass your own."""
    df = top_cities_by_avg(tables.readings(spark, data_dir), country, k)
    if out:
        write_lines(df, out)
    return df


# ---------------------------------------------------------------- region_avg

def region_avg(readings: DataFrame) -> DataFrame:
    """Mean per region exactly as stored ('Asia', 'ASIA' and 'Asia ' are three rows)."""
    return valid_readings(readings).groupBy("region").agg(exact_mean("avg_temperature").alias("avg_temp"))


REGION_AVG_SQL = f"""
SELECT region, {S.exact_mean('avg_temperature')} AS avg_temp FROM readings WHERE {S.valid()} GROUP BY region
"""


def region_avg_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = region_avg(tables.readings(spark, data_dir))
    if out:
        write_tsv(df, out)
    return df


# ---------------------------------------------------------------- region_yearly_avg

def region_yearly_avg(readings: DataFrame, region: str = "Africa") -> DataFrame:
    """Mean per year for one region matched exactly as stored; row order is free."""
    return (
        valid_readings(readings).where(F.col("region") == F.lit(region))
        .groupBy("year").agg(exact_mean("avg_temperature").alias("avg_temp"))
    )


REGION_YEARLY_AVG_SQL = f"""
SELECT year, {S.exact_mean('avg_temperature')} AS avg_temp FROM readings
WHERE {S.valid()} AND region = 'Africa' GROUP BY year
"""


def region_yearly_avg_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          region: str = "Africa") -> DataFrame:
    df = region_yearly_avg(tables.readings(spark, data_dir), region)
    if out:
        write_tsv(df, out)
    return df


# ---------------------------------------------------------------- country_city_avg

def country_city_avg(readings: DataFrame, country: str = "Jordan") -> DataFrame:
    """Mean per city (as stored) within one country matched exactly as stored."""
    return (
        valid_readings(readings).where(F.col("country") == F.lit(country))
        .groupBy("city").agg(exact_mean("avg_temperature").alias("avg_temp"))
    )


COUNTRY_CITY_AVG_SQL = f"""
SELECT city, {S.exact_mean('avg_temperature')} AS avg_temp FROM readings
WHERE {S.valid()} AND country = 'Nordavia' GROUP BY city
"""


def country_city_avg_job(spark: SparkSession, data_dir: str, out: str | None = None,
                         country: str = "Nordavia") -> DataFrame:
    """Bound to 'Nordavia' by default, a country of the bundled tables; pass your own."""
    df = country_city_avg(tables.readings(spark, data_dir), country)
    if out:
        write_tsv(df, out)
    return df


# ---------------------------------------------------------------- country_month_avg

def country_month_avg(readings: DataFrame, region: str = "Asia") -> DataFrame:
    """Mean per (country, calendar month) for one region, pooled over years.

    The region matches after removing U+0000-U+0020 at both ends, ignoring case; the
    country is trimmed the same way with case kept; the month is written '01'..'12'.
    """
    return (
        valid_readings(readings)
        .where(F.lower(trim_control("region")) == F.lit(region.lower()))
        .groupBy(trim_control("country").alias("country"), pad_month("month").alias("month"))
        .agg(exact_mean("avg_temperature").alias("avg_temp"))
    )


COUNTRY_MONTH_AVG_SQL = f"""
SELECT {S.ctrl_trim('country')} AS country,
       CASE WHEN length(CAST(month AS VARCHAR)) = 1 THEN '0' || CAST(month AS VARCHAR)
            ELSE CAST(month AS VARCHAR) END AS month,
       {S.exact_mean('avg_temperature')} AS avg_temp
FROM readings WHERE {S.valid()} AND lower({S.ctrl_trim('region')}) = 'asia'
GROUP BY 1, 2
"""


def country_month_avg_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          region: str = "Asia") -> DataFrame:
    df = country_month_avg(tables.readings(spark, data_dir), region)
    if out:
        write_key_values(df, out, sort_by=["country", "month"])
    return df


# ---------------------------------------------------------------- country_year_avg

def country_year_avg(readings: DataFrame) -> DataFrame:
    """Mean and count of valid readings per (country as stored, year); null year is a group."""
    return valid_readings(readings).groupBy("country", "year").agg(
        exact_mean("avg_temperature").alias("avg_temp"), F.count(F.lit(1)).alias("n"))


COUNTRY_YEAR_AVG_SQL = f"""
SELECT country, year, {S.exact_mean('avg_temperature')} AS avg_temp, count(*) AS n
FROM readings WHERE {S.valid()} GROUP BY country, year
"""


def country_year_avg_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = country_year_avg(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- city_month_climatology

def city_month_climatology(readings: DataFrame) -> DataFrame:
    """Long-term mean, extremes and count per (country, city, month), all years pooled."""
    return valid_readings(readings).groupBy("country", "city", "month").agg(
        exact_mean("avg_temperature").alias("avg_temp"),
        F.min("avg_temperature").alias("min_temp"),
        F.max("avg_temperature").alias("max_temp"),
        F.count(F.lit(1)).alias("n"),
    )


CITY_MONTH_CLIMATOLOGY_SQL = f"""
SELECT country, city, month, {S.exact_mean('avg_temperature')} AS avg_temp, min(avg_temperature) AS min_temp,
       max(avg_temperature) AS max_temp, count(*) AS n
FROM readings WHERE {S.valid()} GROUP BY country, city, month
"""


def city_month_climatology_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = city_month_climatology(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- city_extremes

def city_extremes(readings: DataFrame) -> DataFrame:
    """Hottest and coldest valid reading per (country, state, city), each with its earliest date.

    Readings are first reduced to each city's distinct temperatures with their earliest date
    (as the number yyyymmdd), so both steps aggregate by hash and nothing is sorted.
    """
    place = ["country", "state", "city"]
    kept = valid_readings(readings).where(F.col("year").isNotNull())
    number = F.col("year").cast("long") * 10_000 + F.col("month") * 100 + F.col("day")
    days = kept.groupBy(*place, F.col("avg_temperature").alias("t")).agg(F.min(number).alias("d"))
    found = days.groupBy(*place).agg(F.max("t").alias("max_temp"), F.max_by("d", "t").alias("hi"),
                                     F.min("t").alias("min_temp"), F.min_by("d", "t").alias("lo"))

    def as_date(c: str):
        return F.try_to_date(F.format_string("%04d-%02d-%02d", F.floor(F.col(c) / 10_000),
                                             F.floor(F.col(c) / 100) % 100, F.col(c) % 100))

    return found.select(*place, "max_temp", as_date("hi").alias("max_date"), "min_temp", as_date("lo").alias("min_date"))


CITY_EXTREMES_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {S.valid()} AND year IS NOT NULL),
hi AS (SELECT country, state, city, avg_temperature AS max_temp,
              make_date(year, month, day) AS max_date,
              row_number() OVER (PARTITION BY country, state, city
                                 ORDER BY avg_temperature DESC, year, month, day) AS rn FROM v),
lo AS (SELECT country, state, city, avg_temperature AS min_temp,
              make_date(year, month, day) AS min_date,
              row_number() OVER (PARTITION BY country, state, city
                                 ORDER BY avg_temperature, year, month, day) AS rn FROM v)
SELECT hi.country, hi.state, hi.city, max_temp, max_date, min_temp, min_date
FROM hi JOIN lo ON hi.country = lo.country AND hi.city = lo.city
     AND hi.state IS NOT DISTINCT FROM lo.state
WHERE hi.rn = 1 AND lo.rn = 1
"""


def city_extremes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = city_extremes(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- country_hottest_year

def country_hottest_year(readings: DataFrame) -> DataFrame:
    """For each country, the year or years whose mean equals the country's largest yearly mean.

    The yearly means use the order-independent mean so equal means compare equal. The
    window runs over the aggregated (country, year) rows only.
    """
    yearly = (
        valid_readings(readings).where(F.col("year").isNotNull())
        .groupBy("country", "year").agg(exact_mean("avg_temperature").alias("avg_temp"))
    )
    return ties_for_max_per_group(yearly, ["country"], "avg_temp")


COUNTRY_HOTTEST_YEAR_SQL = f"""
WITH y AS (SELECT country, year, {S.exact_mean('avg_temperature')} AS avg_temp
           FROM readings WHERE {S.valid()} AND year IS NOT NULL GROUP BY country, year)
SELECT country, year, avg_temp FROM y
WHERE avg_temp = (SELECT max(avg_temp) FROM y y2 WHERE y2.country = y.country)
"""


def country_hottest_year_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = country_hottest_year(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- year_anomaly

def year_anomaly(readings: DataFrame) -> DataFrame:
    """Yearly mean per country and its difference from the country's long-term reading mean.

    One aggregation yields per-(country, year) sums and counts; the long-term mean is the
    sum of sums over the sum of counts per country, a window over the aggregated rows.
    """
    yearly = (
        valid_readings(readings).where(F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(*mean_parts())
    )
    w = Window.partitionBy("country")
    # The country's parts replace the year's, so that one rule makes both means.
    both = yearly.select("country", "year", mean_of_parts().alias("avg_temp"), F.sum("s").over(w).alias("s"),
                         F.sum("c").over(w).alias("c"), F.max("top").over(w).alias("top"))
    return both.select("country", "year", "avg_temp", (F.col("avg_temp") - mean_of_parts()).alias("anomaly"))


YEAR_ANOMALY_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {S.valid()} AND year IS NOT NULL)
SELECT y.country, y.year, y.avg_temp, y.avg_temp - c.mean AS anomaly
FROM (SELECT country, year, {S.exact_mean('avg_temperature')} AS avg_temp FROM v GROUP BY country, year) y
JOIN (SELECT country, {S.exact_mean('avg_temperature')} AS mean FROM v GROUP BY country) c ON y.country = c.country
"""


def year_anomaly_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = year_anomaly(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- missing_reading_share

def missing_reading_share(readings: DataFrame) -> DataFrame:
    """Rows, missing rows (null, NaN or at most -90) and their share per (country, year)."""
    return (
        readings.groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(is_missing_reading("avg_temperature"), 1)).alias("missing"))
        .withColumn("share", F.col("missing") / F.col("rows"))
    )


MISSING_READING_SHARE_SQL = """
SELECT country, year, count(*) AS rows,
       count(*) FILTER (WHERE avg_temperature IS NULL OR isnan(avg_temperature) OR avg_temperature <= -90) AS missing,
       missing / rows AS share
FROM readings GROUP BY country, year
"""


def missing_reading_share_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = missing_reading_share(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- approx_region_median_temp

def approx_region_median_temp(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median valid reading per trimmed region, with its exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the work is
    partial-aggregated like a sum; its rank error is at most n / ``accuracy`` and the
    returned value is always one of the group's readings.
    """
    return (
        valid_readings(readings)
        .groupBy(trim_white_space("region").alias("region"))
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("avg_temperature", 0.5, accuracy).alias("median_est"))
    )


def approx_region_median_temp_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = approx_region_median_temp(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- country_warming_trend

def country_warming_trend(readings: DataFrame, min_years: int = 2) -> DataFrame:
    """Least-squares slope of each country's yearly mean temperature over the years.

    Yearly means come from one partial aggregation; the regression runs over the
    aggregated (country, year) rows. Countries with fewer than ``min_years`` years of
    valid readings get no row. ``slope`` is in degrees per year.
    """
    yearly = (
        valid_readings(readings).where(F.col("year").isNotNull())
        .groupBy("country", "year").agg(exact_mean("avg_temperature").alias("t"))
    )
    return (
        yearly.groupBy("country")
        .agg(F.regr_slope("t", F.col("year").cast("double")).alias("slope"),
             F.count(F.lit(1)).alias("n_years"),
             F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .where(F.col("n_years") >= min_years)
    )


COUNTRY_WARMING_TREND_SQL = f"""
SELECT country, regr_slope(t, CAST(year AS DOUBLE)) AS slope, count(*) AS n_years,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT country, year, {S.exact_mean('avg_temperature')} AS t FROM readings
      WHERE {S.valid()} AND year IS NOT NULL GROUP BY country, year)
GROUP BY country HAVING count(*) >= 2
"""


def country_warming_trend_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = country_warming_trend(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- city_coverage_gaps

def city_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Per place and year: calendar days with a valid reading and days without one.

    A place is a (country, state, city) as stored. It has a row for every year from its first
    reading to the last year of the table, so a station that stops reporting shows with no
    day reported. Days count once however many rows report them.
    """
    place = ["country", "state", "city"]
    known = readings.where(F.col("year").isNotNull())
    day = F.when(is_valid_reading("avg_temperature"), F.col("month") * 100 + F.col("day"))
    years = known.groupBy(*place, "year").agg(F.count_distinct(day).alias("n"))
    following = F.lead("year").over(Window.partitionBy(*place).orderBy("year")) - 1
    last = known.select(F.max("year")).scalar()
    filled = years.withColumn("until", F.coalesce(following, last)).select(
        *place, F.col("year").alias("seen"), "n", F.explode(F.sequence("year", "until")).alias("year"))
    reported = F.when(F.col("year") == F.col("seen"), F.col("n")).otherwise(F.lit(0).cast("long"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    year_days = F.when(leap, F.lit(366)).otherwise(F.lit(365)).cast("long")
    return filled.select(*place, "year", reported.alias("days_reported"), (year_days - reported).alias("days_missing"))


CITY_COVERAGE_GAPS_SQL = f"""
WITH d AS (SELECT country, state, city, year, count(DISTINCT (month, day)) FILTER (WHERE {S.valid()}) AS n
           FROM readings WHERE year IS NOT NULL GROUP BY ALL),
y AS (SELECT country, state, city, CAST(unnest(range(min(year), (SELECT max(year) FROM d) + 1)) AS INTEGER) AS year
      FROM d GROUP BY country, state, city)
SELECT y.country, y.state, y.city, y.year, coalesce(n, 0) AS days_reported,
       CASE WHEN (y.year % 4 = 0 AND y.year % 100 <> 0) OR y.year % 400 = 0 THEN 366 ELSE 365 END
         - coalesce(n, 0) AS days_missing
FROM y LEFT JOIN d ON y.country = d.country AND y.state IS NOT DISTINCT FROM d.state AND y.city = d.city AND y.year = d.year
"""


def city_coverage_gaps_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = city_coverage_gaps(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df
