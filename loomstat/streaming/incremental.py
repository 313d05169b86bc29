"""Per-country yearly means kept current by merging arrival batches into a stored table.

Readings are taken in batches by arrival time: batch ``b`` holds the rows with
``origin + b * interval <= received_at < origin + (b + 1) * interval``. Each batch is
reduced to (sum, count) per (country, year) -- a partial aggregation over a pruned
Parquet scan, since rows are stored in arrival order -- and merged into the stored table
by adding sums and counts. Merge ``b`` writes table version ``b + 1`` from version ``b``,
so the version numbers record which batches are merged, a restart resumes after the last
committed version, and re-running a batch rebuilds the same version instead of adding
it twice. Sums are exact decimals, so batch sizes do not change the final means.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.cleaning import is_valid_reading, mean_of_parts, mean_parts, merged_parts
from loomstat.sources import keyed_table

KEYS = ["country", "year"]
META = "_batches.json"
DAY_MICROS = 86_400_000_000


def _read_meta(spark: SparkSession, path: str) -> dict | None:
    fs, _, jvm = keyed_table._fs(spark, path)
    meta = jvm.org.apache.hadoop.fs.Path(path, META)
    if not fs.exists(meta):
        return None
    stream = fs.open(meta)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    fs, _, jvm = keyed_table._fs(spark, path)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path, META), True)
    try:
        out.write(bytearray(json.dumps(meta).encode("utf-8")))
    finally:
        out.close()


def batch_partials(readings: DataFrame) -> DataFrame:
    """Parts of the mean of valid readings per (country, year) in one batch of rows."""
    return readings.where(is_valid_reading("avg_temperature")).groupBy(*KEYS).agg(
        *mean_parts())


def merge_partials(current: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Add a batch's partial sums and counts into the stored ones (null year is a key)."""
    if current is None:
        return partials
    return current.select(*KEYS, "s", "c", "top").unionByName(partials).groupBy(*KEYS).agg(*merged_parts())


def incremental_country_year_avg(spark: SparkSession, readings: DataFrame, table: str,
                                 interval_days: int = 30, max_batches: int | None = None) -> DataFrame:
    """Merge every not-yet-merged arrival batch of ``readings`` into ``table``.

    ``max_batches`` stops after that many new merges (a bounded run); calling again resumes.
    The newest merged window may have been open when it was read, so every call first builds
    it again from the version before it: rows that arrived since then count too.
    Returns the stored means: country, year, avg_temp, n.
    """
    meta = _read_meta(spark, table)
    if meta is None:
        first = readings.agg(F.unix_micros(F.min("received_at"))).first()[0]
        if first is None:
            raise ValueError("no readings to merge")
        meta = {"origin_micros": first - first % DAY_MICROS, "interval_days": interval_days}
        _write_meta(spark, table, meta)
    origin, step = meta["origin_micros"], meta["interval_days"] * DAY_MICROS
    done = keyed_table.committed_versions(spark, table)
    batch = done[-1] - 1 if done else 0
    merged = -1 if done else 0
    since = F.timestamp_micros(F.lit(origin + batch * step))
    last = readings.where(F.col("received_at") >= since).agg(F.unix_micros(F.max("received_at"))).first()[0]
    while last is not None and origin + batch * step <= last:
        if max_batches is not None and merged >= max_batches:
            break
        lo, hi = origin + batch * step, origin + (batch + 1) * step
        rows = readings.where((F.col("received_at") >= F.timestamp_micros(F.lit(lo)))
                              & (F.col("received_at") < F.timestamp_micros(F.lit(hi))))
        current = keyed_table.read_current(spark, table, version=batch) if batch else None
        keyed_table.write_version(spark, table, batch + 1, merge_partials(current, batch_partials(rows)).coalesce(8))
        batch += 1
        merged += 1
    return read_means(spark, table)


def read_means(spark: SparkSession, table: str) -> DataFrame:
    """The stored per-(country, year) means and counts."""
    current = keyed_table.read_current(spark, table)
    return current.select(*KEYS, mean_of_parts().alias("avg_temp"), F.col("c").alias("n"))
