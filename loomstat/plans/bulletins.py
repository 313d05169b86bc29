"""Monthly climate bulletins as they stood when published, rebuilt from when each reading arrived.

A reading that arrives late or corrected changes later bulletins, never earlier ones. Every row
is placed at the first bulletin year of its month that could know it; of the rows of a
city-day placed there the latest counts, until a later year brings another. So a reading adds
its value to the long-term sums in the year it becomes known and takes it out in the year it is
replaced, and running sums over the years give the normal of every bulletin. No row is copied
for each bulletin that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.cleaning import is_valid_reading, reading_date, trim_white_space
from loomstat.plans import sql_text as S
from loomstat.plans.quality import MICROS_PER_DAY
from loomstat.sources import tables
from loomstat.sources.sinks import write_table

PLACES = ["region_key", "country_key", "state_key", "city_key"]
LEVELS = {"region": PLACES[:1], "country": PLACES[:2], "city": PLACES}


def _known_to(year: Column) -> Column:
    """Whether a row had arrived when ``year``'s bulletin of its month was published, a month after that month."""
    published = F.add_months(F.make_date(year, F.col("month"), F.lit(1)), 2)
    return F.unix_micros("received_at") < F.unix_date(published) * F.lit(MICROS_PER_DAY)


def _sums(value: str, name: str, sign: int = 1) -> list[Column]:
    """Exact sum, number and number of infinite values, under names that start with ``name``."""
    finite = F.when(F.col(value) < float("inf"), F.col(value)).cast("decimal(28,10)")
    return [(F.coalesce(finite, F.lit(0)) * sign).cast("decimal(28,10)").alias(f"{name}_sum"),
            (F.col(value).isNotNull().cast("long") * sign).alias(f"{name}_n"),
            (F.coalesce(F.col(value) == float("inf"), F.lit(False)).cast("long") * sign).alias(f"{name}_endless")]


def _mean(name: str) -> Column:
    return F.when(F.col(f"{name}_endless") > 0, float("inf")).when(
        F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n"))


def climate_bulletin(readings: DataFrame) -> DataFrame:
    """Mean, normal and anomaly per bulletin month, for every region, country and city with a reading.

    The normal is the mean of the same calendar month in all earlier years, as known at
    publication. Keys that a level does not use are null.
    """
    arrived = F.year("received_at")
    first = F.when(_known_to(arrived - 1), arrived - 1).when(_known_to(arrived), arrived).otherwise(arrived + 1)
    day = ["country_key", "state_key", "city_key", "year", "month", "day"]
    rows = readings.where(reading_date().isNotNull()).select(
        *[F.lower(trim_white_space(c)).alias(f"{c}_key") for c in ("region", "country", "state", "city")],
        "year", "month", "day", "avg_temperature", "received_at", F.greatest("year", first).alias("since"))
    latest = rows.groupBy(*day, "since").agg(F.max(F.struct("received_at", "avg_temperature", "region_key")).alias("row"))
    until = F.lead("since").over(Window.partitionBy(*day).orderBy("since"))
    value = F.col("row.avg_temperature")
    known = latest.select(*day, F.col("row.region_key").alias("region_key"), "since", until.alias("until"),
                          F.when(is_valid_reading(value), value).alias("t")).where("t is not null")

    own = [F.when(F.col("since") == F.col("year"), F.col("t")).alias("own"), F.lit(None).cast("double").alias("past")]
    past = [F.lit(None).cast("double").alias("own"), F.col("t").alias("past")]
    start = F.greatest(F.col("since"), F.col("year") + 1)  # its own year is no part of the normal
    moves = F.inline(F.array_compact(F.array(
        F.struct(F.col("year").alias("at"), F.lit(1).alias("sign"), *own),
        F.when(F.col("until").isNull() | (F.col("until") > start), F.struct(start.alias("at"), F.lit(1).alias("sign"), *past)),
        F.when(F.col("until") > start, F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"), *past)))))
    moved = known.select(*PLACES, "month", moves)
    signed = moved.select(*PLACES, "month", F.col("at").alias("year"), *_sums("own", "own"),
                          *[(c * F.col("sign")).alias(n) for c, n in zip(_sums("past", "past"), ("past_sum", "past_n", "past_endless"))])
    measures = [f"{a}_{b}" for a in ("own", "past") for b in ("sum", "n", "endless")]
    totals = [F.sum(c).cast("decimal(38,10)" if c.endswith("sum") else "long").alias(c) for c in measures]
    cities = signed.groupBy(*PLACES, "month", "year").agg(*totals)

    at = [F.col("month"), F.col("year")]
    sets = [[*map(F.col, keys), *at] for keys in LEVELS.values()]
    unused = F.grouping("country_key") + F.grouping("city_key")
    level = F.when(unused == 2, "region").when(unused == 1, "country").otherwise("city")
    levels = cities.groupingSets(sets, *map(F.col, PLACES), *at).agg(level.alias("level"), *totals)
    years = Window.partitionBy("level", *PLACES, "month").orderBy("year")
    running = levels.select("level", *PLACES, "month", "year", *measures[:3], *[F.sum(c).over(years).alias(c) for c in measures[3:]])
    return running.where("own_n > 0").select(
        "year", "month", "level", *PLACES, F.col("own_n").alias("n"), _mean("own").alias("avg_temp"), _mean("past").alias("normal"),
        (_mean("own") - _mean("past")).alias("anomaly"))


_LEVEL_SQL = " UNION ALL ".join(
    f"SELECT y, m, '{level}' AS level, " + ", ".join(k if k in keys else f"NULL AS {k}" for k in PLACES) + ", year, t FROM known"
    for level, keys in LEVELS.items())

CLIMATE_BULLETIN_SQL = f"""
WITH r AS (SELECT {", ".join(f"lower({S.ws_trim(c)}) AS {c}_key" for c in ("region", "country", "state", "city"))},
                  year, month, day, avg_temperature AS t, received_at FROM readings
           WHERE TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL),
b AS (SELECT DISTINCT year AS y, month AS m FROM r),
known AS (SELECT * FROM (
    SELECT y, m, r.*, row_number() OVER (
      PARTITION BY y, m, country_key, state_key, city_key, year, day
      ORDER BY received_at DESC, CASE WHEN isnan(t) THEN 1 ELSE 0 END DESC, t DESC NULLS LAST, region_key DESC) AS rn
    FROM b JOIN r ON month = m AND year <= y
      AND received_at < make_timestamptz(y + CAST(m > 10 AS INTEGER), (m + 1) % 12 + 1, 1, 0, 0, 0, 'UTC'))
  WHERE rn = 1 AND {S.valid('t')})
SELECT y AS year, m AS month, level, region_key, country_key, state_key, city_key, count(*) FILTER (WHERE year = y) AS n,
       {S.exact_mean('CASE WHEN year = y THEN t END')} AS avg_temp, {S.exact_mean('CASE WHEN year < y THEN t END')} AS normal,
       avg_temp - normal AS anomaly
FROM ({_LEVEL_SQL}) GROUP BY ALL HAVING count(*) FILTER (WHERE year = y) > 0
"""


def climate_bulletin_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = climate_bulletin(tables.readings(spark, data_dir))
    if out:
        write_table(df, out, partition_by=["level"])
    return df
