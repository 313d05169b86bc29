"""Streaming versions of the counting and averaging jobs.

Every job reads Parquet files as they land in a folder (``landing``), in arrival order,
``max_files`` files per micro-batch, with the table's declared schema. Running totals
live in Spark's state store inside ``checkpoint``; each micro-batch's changed keys are
written by an idempotent keyed sink (``loomstat.streaming.sinks``). Together they make a
stop and restart -- at any point, any number of times -- neither lose nor double count a
row: the checkpoint records which files each batch consumed and the state after it, and
a replayed batch overwrites its own output.

``available_now=True`` processes everything that has landed and stops (a scheduled
incremental run); ``False`` keeps the query running and returns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomstat.functions.cleaning import exact_mean, is_valid_reading, reading_date, trim_control, trim_white_space
from loomstat.functions.text import space_tokens
from loomstat.operators.joins import checked_broadcast
from loomstat.plans.ingest import classify_lines
from loomstat.plans.records import selected_field
from loomstat.sources.tables import SCHEMAS
from loomstat.streaming.sinks import BatchFolders, KeyedUpdates


def read_landing(spark: SparkSession, landing: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``landing``, typed as ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start(df: DataFrame, sink, checkpoint: str, available_now: bool = True, mode: str = "update") -> StreamingQuery:
    """Run ``df`` into ``sink`` (a foreachBatch target) with progress kept in ``checkpoint``.

    With ``available_now`` everything that has landed is processed and the call returns
    when done; otherwise the query keeps running on a 10-second trigger and is returned.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- stream_word_count

def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running count per space token of a stream of lines (update mode)."""
    return lines.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


def stream_word_count(spark: SparkSession, landing: str, checkpoint: str, output: str,
                      max_files: int | None = None, available_now: bool = True) -> KeyedUpdates:
    """Keep the space-token word count of landing corpus lines current in ``output``."""
    counts = word_count_updates(read_landing(spark, landing, "corpus_lines", max_files))
    sink = KeyedUpdates(output, ["word"])
    start(counts, sink, checkpoint, available_now)
    return sink


# ---------------------------------------------------------------- stream_field_value_count

def stream_field_value_count(spark: SparkSession, landing: str, checkpoint: str, output: str,
                             index: int = 3, sep: str = ",", max_files: int | None = None,
                             available_now: bool = True) -> KeyedUpdates:
    """Keep the per-value line count of one positional record field current in ``output``."""
    lines = read_landing(spark, landing, "record_lines", max_files)
    counts = selected_field(lines, index, sep).groupBy(trim_control("v").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    sink = KeyedUpdates(output, ["value"])
    start(counts, sink, checkpoint, available_now)
    return sink


# ---------------------------------------------------------------- stream_region_min_max

def stream_region_min_max(spark: SparkSession, landing: str, checkpoint: str, output: str,
                          max_files: int | None = None, available_now: bool = True) -> KeyedUpdates:
    """Running lowest and highest valid reading per trimmed region; late rows count too."""
    readings = read_landing(spark, landing, "readings", max_files)
    agg = readings.where(is_valid_reading("avg_temperature")).groupBy(
        trim_white_space("region").alias("region")).agg(
        F.min("avg_temperature").alias("min_temp"), F.max("avg_temperature").alias("max_temp"))
    sink = KeyedUpdates(output, ["region"])
    start(agg, sink, checkpoint, available_now)
    return sink


# ---------------------------------------------------------------- stream_capital_avg

def stream_capital_avg(spark: SparkSession, landing: str, capitals: DataFrame, checkpoint: str, output: str,
                       max_files: int | None = None, available_now: bool = True) -> KeyedUpdates:
    """Running mean per capital: streaming readings joined to the fixed capital list.

    The capital list is a static, size-checked broadcast side of a stream-static join;
    only the running (sum, count) per capital is kept in state.
    """
    readings = read_landing(spark, landing, "readings", max_files).where(is_valid_reading("avg_temperature"))
    caps = checked_broadcast(capitals.select(F.col("capital").alias("city"), "country").distinct())
    matched = readings.join(caps, ["city", "country"], "inner")
    agg = matched.groupBy(F.col("city").alias("capital"), "country").agg(
        exact_mean("avg_temperature").alias("avg_temp"))
    sink = KeyedUpdates(output, ["capital", "country"])
    start(agg, sink, checkpoint, available_now)
    return sink


# ---------------------------------------------------------------- stream_movie_rating_stats

def stream_movie_rating_stats(spark: SparkSession, landing: str, checkpoint: str, output: str,
                              max_files: int | None = None, available_now: bool = True) -> KeyedUpdates:
    """Running rating count and mean per movie."""
    ratings = read_landing(spark, landing, "ratings", max_files)
    agg = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    sink = KeyedUpdates(output, ["movie_id"])
    start(agg, sink, checkpoint, available_now)
    return sink


STREAM_MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
"""


# ---------------------------------------------------------------- stream_observation_ingest

class _IngestSink:
    """Writes a micro-batch's typed readings and quarantined lines under its batch id."""

    def __init__(self, typed: str, quarantine: str):
        self.typed = BatchFolders(typed)
        self.quarantine = BatchFolders(quarantine)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            self.typed(classified.where(F.col("reason") == "loaded").select(
                "line_id", "region", "country", "state", "city", "month", "day", "year", "avg_temperature"), batch_id)
            self.quarantine(classified.where(F.col("reason").isin("short", "bad_number", "missing")).select(
                "line_id", "file_name", "line_no", "value", "reason"), batch_id)
        finally:
            classified.unpersist()


def stream_observation_ingest(spark: SparkSession, landing: str, checkpoint: str, typed: str, quarantine: str,
                              max_files: int | None = None, available_now: bool = True) -> tuple[BatchFolders, BatchFolders]:
    """Parse upload lines as they land; append typed readings and quarantined lines.

    Header and blank lines are skipped silently. Each line lands in exactly one of the two
    outputs exactly once, whatever the batching and however often the job restarts.
    """
    lines = read_landing(spark, landing, "reading_lines", max_files)
    sink = _IngestSink(typed, quarantine)
    start(lines, sink, checkpoint, available_now, mode="append")
    return sink.typed, sink.quarantine


# ---------------------------------------------------------------- stream_daily_region_avg_late

def stream_daily_region_avg_late(spark: SparkSession, landing: str, checkpoint: str, output: str,
                                 allowed_delay: str = "3 days", max_files: int | None = None,
                                 available_now: bool = True) -> KeyedUpdates:
    """Running daily mean per trimmed region, dropping readings that arrive too late.

    A reading is too late when it was received more than ``allowed_delay`` after the start
    (UTC) of its day. That depends on the row alone, not on what else a micro-batch holds, so
    any cut of the stream into batches gives the same result. The state is one row per region
    and calendar day, small enough to keep, so no day is closed and none is missing.
    """
    readings = read_landing(spark, landing, "readings", max_files)
    day = reading_date()
    # UTC midnight of the reading's day as an instant, independent of the session time zone
    start_of_day = F.timestamp_seconds(F.unix_date(day) * F.lit(86400))
    in_time = F.col("received_at") <= start_of_day + F.expr(f"INTERVAL {allowed_delay}")
    daily = readings.where(is_valid_reading("avg_temperature") & F.col("year").isNotNull() & in_time).groupBy(
        trim_white_space("region").alias("region"), day.alias("day")).agg(
        exact_mean("avg_temperature").alias("avg_temp"), F.count(F.lit(1)).alias("n"))
    sink = KeyedUpdates(output, ["region", "day"])
    start(daily, sink, checkpoint, available_now)
    return sink
