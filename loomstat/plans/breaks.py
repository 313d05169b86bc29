"""Breaks in a station's record: where it shifts against the rest of its country, as when an instrument is moved."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.cleaning import exact_mean, is_valid_reading, reading_date
from loomstat.plans.places import PLACE
from loomstat.plans.quality import readings_latest
from loomstat.sources import tables
from loomstat.sources.sinks import write_table

LEAST_MONTHS = 12  # on both sides of a break
LEAST_SCORE = 10.0


def relative_anomalies(readings: DataFrame) -> DataFrame:
    """Per station and month, how much warmer it was than usual, less the same of its country's other stations.

    What is usual is the average of the station's means for that calendar month. Months in
    which no other station of the country has readings are left out.
    """
    days = readings_latest(readings).where(is_valid_reading("avg_temperature") & (F.col("avg_temperature") < float("inf")))
    months = days.where(reading_date().isNotNull()).groupBy(*PLACE, "year", "month").agg(exact_mean("avg_temperature").alias("t"))
    usual = F.avg("t").over(Window.partitionBy(*PLACE, "month"))
    anomalies = months.withColumn("anomaly", F.col("t") - usual)
    country = anomalies.groupBy("country_key", "year", "month").agg(F.sum("anomaly").alias("total"), F.count("*").alias("stations"))
    others = (F.col("total") - F.col("anomaly")) / (F.col("stations") - 1)
    return anomalies.join(country, ["country_key", "year", "month"]).where("stations > 1").select(
        *PLACE, F.make_date("year", "month", F.lit(1)).alias("month"), (F.col("anomaly") - others).alias("value"))


def split_points(values: np.ndarray) -> list[int]:
    """Where the parts of a series start, by repeatedly splitting at the clearest shift of the mean."""
    n = len(values)
    if n < 2 * LEAST_MONTHS or np.ptp(values) <= 1e-9:
        return [0]
    sums = np.cumsum((values - values.mean()) / values.std())[:-1]
    k = np.arange(1, n)
    score = (sums**2 / k + sums**2 / (n - k))[LEAST_MONTHS - 1 : n - LEAST_MONTHS]
    best = score.max()
    if best < LEAST_SCORE:
        return [0]
    at = int(np.argmax(score >= best - 1e-9)) + LEAST_MONTHS
    return split_points(values[:at]) + [at + p for p in split_points(values[at:])]


def station_breaks(readings: DataFrame) -> DataFrame:
    """The parts of every station's record, with their level and its shift from the part before.

    A task sees one station's months at a time, never its readings.
    """
    def parts(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("month")
        values = station["value"].to_numpy()
        starts = split_points(values)
        ends = [*starts[1:], len(values)]
        level = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
        shift = [None, *np.diff(level)]
        months = station["month"].to_numpy()
        keys = {c: station[c].iloc[0] for c in PLACE}
        return pd.DataFrame({**keys, "first_month": months[starts], "last_month": months[np.array(ends) - 1],
                             "months": np.array(ends) - starts, "level": level, "shift": pd.Series(shift, dtype=object)})

    return relative_anomalies(readings).groupBy(*PLACE).applyInPandas(
        parts, "country_key string, state_key string, city_key string, first_month date, last_month date, months int, "
               "level double, shift double")


def station_breaks_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = station_breaks(tables.readings(spark, data_dir))
    if out:
        write_table(df, out)
    return df
