"""Typed readers for the stored tables.

Every table is read with an explicit schema, never inferred, so a file whose columns
drift fails at planning time instead of silently changing types. Column pruning and
predicate pushdown reach the Parquet scan because the jobs only ever project and filter
these DataFrames declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

CAPITALS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("capital", T.StringType()),
    T.StructField("code", T.StringType()),
])

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

RECORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "capitals": CAPITALS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capitals")


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_lines")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")
