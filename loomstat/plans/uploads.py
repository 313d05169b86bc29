"""Merge raw observation uploads into a stored table of readings, and say what each one changed.

The table at ``target`` is kept as numbered versions, one per merge:

* ``target``: one row per city-day with its present reading, the upload line it came from
  and the reading it had before any upload;
* ``target/quarantine``: the lines each merge set aside, with their reason;
* ``target/uploads``: the files each merge took, written last.

A merge that stops before its files are on record is done again from the version before it,
so no upload is lost or counted twice. Because every row remembers its upload line and its
first reading, the table and the report do not depend on how the uploads were cut into merges.
Merges of one table must run one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstat.functions.cleaning import is_valid_reading, trim_white_space
from loomstat.plans import sql_text as S
from loomstat.plans.ingest import LOAD_OBSERVATION_LINES_SQL, load_observation_lines, quarantined_lines
from loomstat.plans.quality import LATEST_KEY, READINGS_LATEST_SQL, readings_latest
from loomstat.session import shared_dir
from loomstat.sources import keyed_table, tables

_NAMES = ["region", "country", "city"]


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the upload files under ``path``: line_id, file_name, line_no, value.

    Line ids rise with the time a file was written, then with the line number, so lines of
    later uploads count as later.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("written"),
        F.monotonically_increasing_id().alias("at"), "value")
    line_no = F.row_number().over(Window.partitionBy("file_name").orderBy("at"))
    return lines.withColumn("line_no", line_no).select(
        (F.unix_seconds("written") * F.lit(1 << 32) + F.col("line_no")).alias("line_id"), "file_name", "line_no", "value")


def upload_files(lines: DataFrame) -> DataFrame:
    """One row per upload file: its name, first line id, number of lines and a checksum of them."""
    return lines.groupBy("file_name").agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines"),
                                          F.bit_xor(F.xxhash64("line_no", "value")).alias("checksum"))


def unmerged_table(readings: DataFrame) -> DataFrame:
    """The latest reading per city-day in the form of the merged table, before any upload."""
    before = F.when(is_valid_reading("avg_temperature"), F.col("avg_temperature"))
    return readings_latest(readings).select("*", F.lit(None).cast("long").alias("line_id"), before.alias("stored_temperature"))


def merge_lines(current: DataFrame, lines: DataFrame) -> DataFrame:
    """``current`` with the readings of upload ``lines``; the latest line of a city-day wins.

    A single aggregation over both: a city-day keeps the reading of its largest line id, and
    the names, arrival time and first reading of its stored row if it has one.
    """
    key = [F.lower(trim_white_space(c)).alias(f"{c}_key") for c in ("country", "state", "city")]
    uploaded = load_observation_lines(lines).select(
        *key, "year", "month", "day", *_NAMES, "avg_temperature", F.lit(None).cast("timestamp").alias("received_at"), "line_id",
        F.lit(None).cast("double").alias("stored_temperature"))
    reading = F.max(F.struct("line_id", "avg_temperature")).alias("reading")
    origin = F.max(F.struct("received_at", "line_id", *_NAMES, "stored_temperature")).alias("origin")
    return current.unionByName(uploaded).groupBy(*LATEST_KEY).agg(reading, origin).select(
        *LATEST_KEY, *[f"origin.{c}" for c in _NAMES], "reading.avg_temperature", "origin.received_at", "reading.line_id",
        "origin.stored_temperature")


def upload_changes(merged: DataFrame) -> DataFrame:
    """What the uploads did to each city-day they name: 'added', 'same' or 'changed'."""
    change = F.when(F.col("stored_temperature").isNull(), "added").when(
        F.col("avg_temperature") == F.col("stored_temperature"), "same").otherwise("changed")
    return merged.where("line_id is not null").select(
        *LATEST_KEY, "line_id", "avg_temperature", "stored_temperature", change.alias("change"))


def merge_uploads(spark: SparkSession, lines: DataFrame, readings: DataFrame, target: str,
                  max_files: int | None = None) -> DataFrame:
    """Merge every upload file of ``lines`` that is not on record at ``target``; returns the merged table.

    The first merge starts from the latest ``readings``. A file whose lines have changed since
    it was merged is merged again. ``max_files`` bounds the files of one merge, earliest first;
    merges follow each other until none is left.
    """
    record, quarantine = f"{target.rstrip('/')}/uploads", f"{target.rstrip('/')}/quarantine"
    files = upload_files(lines)
    while True:
        done = keyed_table.read_all(spark, record)
        new = files if done is None else files.join(done, ["file_name", "lines", "checksum"], "left_anti").select(*files.columns)
        number = max(keyed_table.committed_versions(spark, record), default=0) + 1
        if max_files:
            new = new.orderBy("first_line", "file_name").limit(max_files)
        if number > 1 and new.isEmpty():
            return keyed_table.read_current(spark, target, version=number - 1)
        own = lines.join(new.select("file_name"), "file_name", "left_semi").select(*lines.columns)
        current = keyed_table.read_current(spark, target, version=number - 1) if number > 1 else unmerged_table(readings)
        keyed_table.write_version(spark, quarantine, number, quarantined_lines(own))
        keyed_table.write_version(spark, target, number, merge_lines(current, own).sortWithinPartitions(*LATEST_KEY))
        keyed_table.write_version(spark, record, number, new)


MERGE_UPLOADS_SQL = f"""
WITH lines AS (SELECT lower({S.ws_trim('country')}) AS country_key, lower({S.ws_trim('state')}) AS state_key,
                      lower({S.ws_trim('city')}) AS city_key, year, month, day, line_id, avg_temperature
               FROM ({LOAD_OBSERVATION_LINES_SQL})),
last AS (SELECT * FROM lines
         QUALIFY row_number() OVER (PARTITION BY country_key, state_key, city_key, year, month, day ORDER BY line_id DESC) = 1),
stored AS (SELECT * FROM ({READINGS_LATEST_SQL}) WHERE {S.valid()})
SELECT last.country_key, last.state_key, last.city_key, last.year, last.month, last.day, line_id, last.avg_temperature,
       stored.avg_temperature AS stored_temperature,
       CASE WHEN stored.avg_temperature IS NULL THEN 'added' WHEN stored.avg_temperature = last.avg_temperature THEN 'same'
            ELSE 'changed' END AS change
FROM last LEFT JOIN stored ON last.country_key = stored.country_key AND last.state_key IS NOT DISTINCT FROM stored.state_key
  AND last.city_key = stored.city_key AND last.year = stored.year AND last.month = stored.month AND last.day = stored.day
"""


def merge_uploads_job(spark: SparkSession, data_dir: str, out: str | None = None, uploads: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """What each uploaded city-day added, confirmed or changed in the stored readings.

    Takes the upload files at path ``uploads``, by default the stored upload lines. The
    merged table is kept at ``out`` for later merges, else in a folder of this run.
    """
    lines = read_upload_files(spark, uploads) if uploads else tables.reading_lines(spark, data_dir)
    target = out or shared_dir(spark, "merged-readings")
    return upload_changes(merge_uploads(spark, lines, tables.readings(spark, data_dir), target, max_files))
