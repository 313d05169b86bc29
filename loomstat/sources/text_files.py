"""Readers for raw text inputs: prose files, header CSV files and '::'-separated ratings.

These feed the same jobs as the stored tables when the data arrives as files:

* ``read_lines``         one row per line of a file or folder (``value``)
* ``document_lines``     a document column exploded into its lines, with line numbers
* ``read_csv``           a CSV with a header; explicit schema by default, inference on request
* ``read_observations``  the temperature CSV ('Region,Country,...,AvgTemperature')
* ``read_capitals``      the capital list CSV with quoted names and the line number of each row
* ``read_ratings``       'user::movie::rating[::timestamp]' lines; a malformed line fails the job
* ``drop_header``        remove header rows identified by their first field
* ``from_rows``          a small in-memory result as a DataFrame (for saving it with the writers)
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstat.sources.delimited import field, quoted_fields

OBSERVATION_CSV_SCHEMA = T.StructType([
    T.StructField("Region", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("AvgTemperature", T.DoubleType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``value``); a folder reads all its files."""
    return spark.read.text(path)


def document_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document split into lines on '\\r\\n', '\\r' or '\\n': (doc_id, line_no, value)."""
    return docs.select(id_col, F.posexplode(F.split(F.col(text_col), r"\r\n|\r|\n", -1)).alias("p", "value")) \
        .select(id_col, (F.col("p") + 1).cast("int").alias("line_no"), "value")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False,
             **options: str) -> DataFrame:
    """A CSV with a header line. Give ``schema`` (preferred) or set ``infer`` for a sampling pass.

    Quoted fields may hold commas; a doubled quote inside a quoted field is one quote.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Temperature readings from CSV, renamed to the readings table's column names.

    Unparseable numbers become null (and so count as missing readings) instead of failing.
    An empty region, country or city is the empty string; an empty state is null.
    """
    raw = read_csv(spark, path, OBSERVATION_CSV_SCHEMA, mode="PERMISSIVE")
    region, country, city = (F.coalesce(c, F.lit("")).alias(c.lower()) for c in ("Region", "Country", "City"))
    return raw.select(
        region, country, F.col("State").alias("state"), city, F.col("Month").alias("month"), F.col("Day").alias("day"),
        F.col("Year").alias("year"), F.col("AvgTemperature").alias("avg_temperature"))


def read_capitals(spark: SparkSession, path: str) -> DataFrame:
    """The capital list (country, capital[, more]) with ``line_no``, the 1-based file line.

    Line numbers let "the later line wins" rules work after a distributed read: each row
    keeps the line it came from (the header is line 1). Meant for small lookup files: the
    numbering orders each file's rows in one task.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("pos"), "value")
    numbered = lines.withColumn(
        "line_no", F.row_number().over(Window.partitionBy("file").orderBy("pos")).cast("long"))
    parsed = numbered.where(F.col("line_no") > 1).select("line_no", quoted_fields("value").alias("f"))
    return parsed.select("line_no", field(F.col("f"), 0).alias("country"), field(F.col("f"), 1).alias("capital"),
                         field(F.col("f"), 2).alias("code"))


def drop_header(df: DataFrame, first_field: str, marker: str) -> DataFrame:
    """Remove rows whose ``first_field`` equals ``marker`` (a header repeated in every file)."""
    return df.where(F.col(first_field).isNull() | (F.col(first_field) != F.lit(marker)))


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """(user_id int, movie_id int, rating double) from 'user::movie::rating[::timestamp]' lines.

    The timestamp is ignored and may be absent. A line whose first three fields are not
    two 32-bit integers and a number fails the job with an error naming the line.
    """
    fields = F.split(F.col("value"), "\\Q" + sep + "\\E", -1)
    line = spark.read.text(path).select("value", fields.alias("f"))

    def required(i: int, kind: str):
        parsed = field(F.col("f"), i).try_cast(kind)
        return F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("malformed ratings line: "), F.col("value"))))

    return line.select(required(0, "int").alias("user_id"), required(1, "int").alias("movie_id"),
                       required(2, "double").alias("rating"))


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small in-memory result (already computed) as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)
