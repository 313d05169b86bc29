"""Climate zones: cities grouped by the twelve mean temperatures of their year, with k-means."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.cleaning import exact_mean, is_valid_reading, trim_white_space
from loomstat.plans.places import PLACE
from loomstat.session import shared_dir
from loomstat.sources import tables
from loomstat.sources.sinks import write_table

MONTHS = [f"m{m}" for m in range(1, 13)]


def month_profiles(readings: DataFrame) -> DataFrame:
    """Mean reading per calendar month (m1 to m12) of every city that has finite ones for all twelve."""
    keys = [F.lower(trim_white_space(c)).alias(f"{c}_key") for c in ("country", "state", "city")]
    means = readings.where(is_valid_reading("avg_temperature")).groupBy(*keys, "month").agg(exact_mean("avg_temperature").alias("t"))
    finite = F.when(F.col("t") < float("inf"), F.col("t"))
    wide = means.groupBy(*PLACE).agg(*[F.max(F.when(F.col("month") == m, finite)).alias(f"m{m}") for m in range(1, 13)])
    return wide.dropna(subset=MONTHS)


def _distance(centre: list[float]) -> Column:
    """Euclidean distance of a row's profile to ``centre``."""
    return F.sqrt(reduce(Column.__add__, [F.pow(F.col(m) - F.lit(float(x)), 2) for m, x in zip(MONTHS, centre)]))


def _nearest(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add ``near``, the number (from 0) of the nearest centre, and ``far``, the distance to it."""
    each = F.array(*[F.struct(_distance(c).alias("far"), F.lit(k).alias("near")) for k, c in enumerate(centres)])
    return profiles.withColumn("best", F.array_min(each)).select(*profiles.columns, "best.near", "best.far")


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = assigned.groupBy("near").agg(*[F.avg(m).alias(m) for m in MONTHS]).collect()  # one row per zone
    return {r.near: [r[m] for m in MONTHS] for r in rows}


def zone_centres(profiles: DataFrame, k: int = 7, rounds: int = 100) -> list[list[float]]:
    """The mean profiles of ``k`` zones by k-means, or of as many as there are different profiles.

    Starts with one zone. Every round assigns each city to the nearest centre and averages the
    zones; while there are fewer than ``k`` with cities, the city furthest from its centre starts
    a new one. Ends when no centre moves. Only the zones' means come to the driver.
    """
    centres = [[0.0] * len(MONTHS)]
    for _ in range(rounds):
        assigned = _nearest(profiles, centres)
        moved = list(_means(assigned).values())
        if 0 < len(moved) < k:
            lone = assigned.orderBy(F.desc("far"), *MONTHS).select("far", *MONTHS).first()
            if lone.far > 1e-9:
                moved.append([lone[m] for m in MONTHS])
        still = len(moved) == len(centres) and all(math.dist(a, b) < 1e-9 for a, b in zip(sorted(moved), sorted(centres)))
        centres = moved
        if still or not moved:
            break
    return centres


def climate_zones(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """The zone of every city (from 1) and its distance to the mean profile of the zone's cities."""
    if not centres:
        return profiles.select(*PLACE, F.lit(1).alias("zone"), F.lit(0.0).alias("distance"))
    assigned = _nearest(profiles, centres)
    means = _means(assigned)
    order = {near: zone for zone, near in enumerate(sorted(means, key=lambda n: (sum(means[n]), means[n])), 1)}
    zone, distance = F.lit(None).cast("int"), F.lit(None).cast("double")
    for near, centre in means.items():
        zone = F.when(F.col("near") == near, F.lit(order[near])).otherwise(zone)
        distance = F.when(F.col("near") == near, _distance(centre)).otherwise(distance)
    return assigned.select(*PLACE, zone.alias("zone"), distance.alias("distance"))


def climate_zones_job(spark: SparkSession, data_dir: str, out: str | None = None, k: int = 7) -> DataFrame:
    """Climate zone of every city, 1 the coldest.

    With ``out`` the cities are written there, and each zone's mean profile and number of
    cities beside it under ``<out>_profiles``.
    """
    path = shared_dir(spark, "month-profiles")
    month_profiles(tables.readings(spark, data_dir)).write.parquet(path)  # k-means reads them many times
    profiles = spark.read.parquet(path)
    df = climate_zones(profiles, zone_centres(profiles, k))
    if out:
        write_table(df, out)
        cities = df.withColumn("state_key", F.coalesce("state_key", F.lit(""))).drop("distance")
        named = profiles.withColumn("state_key", F.coalesce("state_key", F.lit(""))).join(cities, PLACE)
        write_table(named.groupBy("zone").agg(F.count("*").alias("cities"), *[F.avg(m).alias(m) for m in MONTHS]),
                    f"{out.rstrip('/')}_profiles")
    return df
