"""Alerts for measuring stations that have fallen silent, raised while readings arrive.

Each micro-batch joins its rows with the last sign of life of every station. A station is
silent once the latest arrival of any station is more than the allowed silence later than its
own, whether or not it ever reports again. Alerts and last signs of life are written as one
table version per batch: a batch that is run again after a stop starts from the version before
it and replaces its own output, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.cleaning import trim_white_space
from loomstat.plans import sql_text as S
from loomstat.plans.places import PLACE
from loomstat.plans.quality import MICROS_PER_DAY
from loomstat.sources import keyed_table
from loomstat.streaming.jobs import read_landing, start


def signs_of_life(readings: DataFrame) -> DataFrame:
    """When each station sent something, whatever it was: the station's keys and received_at."""
    keys = [F.lower(trim_white_space(c)).alias(f"{c}_key") for c in ("country", "state", "city")]
    return readings.where("received_at is not null").select(*keys, "received_at")


def pauses(signs: DataFrame, days: int = 30) -> DataFrame:
    """The signs of life that more than ``days`` pass after, and every station's last one (``last``).

    ``signs`` has the station's keys, received_at and alerted. All other signs are dropped:
    neither alerts nor later batches need them.
    """
    once = signs.groupBy(*PLACE, "received_at").agg(F.max("alerted").alias("alerted"))
    following = F.lead("received_at").over(Window.partitionBy(*PLACE).orderBy("received_at"))
    return once.withColumn("following", following).where(
        F.col("following").isNull() | (F.unix_micros("following") - F.unix_micros("received_at") > days * MICROS_PER_DAY)
    ).select(*PLACE, "received_at", "alerted", F.col("following").isNull().alias("last"))


def stream_silent_stations(spark: SparkSession, landing: str, checkpoint: str, output: str, days: int = 30,
                           max_files: int | None = None, available_now: bool = True):
    """Append an alert to ``output`` for every silence of more than ``days``; see ``read_alerts``.

    Readings must land in the order in which they were received. Returns the query.
    """
    stations = f"{output.rstrip('/')}/stations"

    def alert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        signs = batch.withColumn("alerted", F.lit(False))
        if batch_id:
            signs = signs.unionByName(keyed_table.read_current(session, stations, signs.schema, version=batch_id))
        kept = pauses(signs, days).persist()  # few rows, read three times
        now = kept.agg(F.max("received_at")).first()[0]
        found = kept.coalesce(8)
        until = F.timestamp_micros(F.unix_micros("received_at") + days * MICROS_PER_DAY)
        silent = ~F.col("last") | (until < F.lit(now).cast("timestamp"))
        keyed_table.write_version(session, output, batch_id + 1, found.where(silent & ~F.col("alerted")).select(
            *PLACE, F.col("received_at").alias("last_received_at"), until.alias("alert_at")))
        keyed_table.write_version(session, stations, batch_id + 1, found.where("last").select(
            *PLACE, "received_at", (F.col("alerted") | silent).alias("alerted")))
        kept.unpersist()

    return start(signs_of_life(read_landing(spark, landing, "readings", max_files)), alert, checkpoint, available_now, mode="append")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts so far: the station's keys, last_received_at and alert_at."""
    return keyed_table.read_all(spark, output)


SILENT_STATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT lower({S.ws_trim('country')}) AS country_key, lower({S.ws_trim('state')}) AS state_key,
                  lower({S.ws_trim('city')}) AS city_key, received_at FROM readings),
n AS (SELECT *, coalesce(lead(received_at) OVER (PARTITION BY country_key, state_key, city_key ORDER BY received_at),
                         (SELECT max(received_at) FROM r)) AS following FROM r)
SELECT country_key, state_key, city_key, received_at AS last_received_at, received_at + INTERVAL 30 DAY AS alert_at
FROM n WHERE following > received_at + INTERVAL 30 DAY
"""
