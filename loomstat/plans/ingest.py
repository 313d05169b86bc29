"""Loading raw observation uploads into typed readings, with a quarantine.

Upload files arrive as text lines ('Region,Country,State,City,Month,Day,Year,AvgTemperature'
then one CSV record per line). Each line is parsed as CSV, every field is trimmed of
White_Space, and the line is classified:

======== =====================================================================
class    meaning
======== =====================================================================
header   first field is 'Region' (dropped silently)
blank    empty or only White_Space (dropped silently)
short    fewer than 8 fields (quarantined)
bad_number  Month, Day or Year not a base-10 integer, or AvgTemperature neither a
         decimal number nor 'NaN' (quarantined)
missing  AvgTemperature is 'NaN' or at most -90 (quarantined)
loaded   a typed reading
======== =====================================================================

Classification is a single projection, so loading is a map-only job that scales with the
number of lines; the typed rows and the quarantine are two filters of one parsed frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.cleaning import MISSING_FLOOR, trim_white_space
from loomstat.functions.text import is_blank
from loomstat.plans import sql_text as S
from loomstat.sources import tables
from loomstat.sources.delimited import field, quoted_fields
from loomstat.sources.sinks import write_table

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

READING_COLUMNS = ["line_id", "region", "country", "state", "city", "month", "day", "year", "avg_temperature"]
CLASSES = ["header", "blank", "short", "bad_number", "missing", "loaded"]


def _int_field(f: Column) -> Column:
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("int"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify every upload line; adds the typed columns and ``reason``."""
    fields = F.transform(quoted_fields("value"), lambda f: trim_white_space(f))
    # The parsed fields come out of a one-row generator: filters on the class (which the
    # callers apply) cannot be pushed beneath it, so the parse runs once per line instead
    # of once per use in the pushed-down predicate.
    parsed = lines.select("*", F.inline(F.array(F.struct(fields.alias("f")))))
    f = F.col("f")
    temp_text = field(f, 7)
    # the typed values come out of a second one-row generator, for the same reason: the
    # class filter and the output columns then share one evaluation of each check
    typed = F.struct(
        _int_field(field(f, 4)).alias("month"), _int_field(field(f, 5)).alias("day"),
        _int_field(field(f, 6)).alias("year"), temp_text.alias("temp_text"),
        F.when(temp_text.rlike(DECIMAL_PATTERN), temp_text.try_cast("double")).alias("temp"))
    parsed = parsed.select("*", F.inline(F.array(typed)))
    month, day, year, temp = F.col("month"), F.col("day"), F.col("year"), F.col("temp")
    temp_text = F.col("temp_text")
    numbers_ok = month.isNotNull() & day.isNotNull() & year.isNotNull() & (temp.isNotNull() | (temp_text == "NaN"))
    reason = (
        F.when(is_blank("value"), "blank")
        .when(field(f, 0) == "Region", "header")
        .when(F.size(f) < 8, "short")
        .when(~numbers_ok, "bad_number")
        .when((temp_text == "NaN") | (temp <= F.lit(MISSING_FLOOR)), "missing")
        .otherwise("loaded")
    )
    state = field(f, 2)
    return parsed.select(
        *lines.columns,
        reason.alias("reason"),
        field(f, 0).alias("region"), field(f, 1).alias("country"),
        F.when(state != "", state).alias("state"), field(f, 3).alias("city"),
        month.alias("month"), day.alias("day"), year.alias("year"),
        F.when(temp_text != "NaN", temp).alias("avg_temperature"),
    )


def load_observation_lines(lines: DataFrame) -> DataFrame:
    """Typed readings from the lines classified 'loaded'."""
    return classify_lines(lines).where(F.col("reason") == "loaded").select(*READING_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside with their reason ('short', 'bad_number' or 'missing')."""
    return classify_lines(lines).where(F.col("reason").isin("short", "bad_number", "missing")).select(
        "line_id", "file_name", "line_no", "value", "reason")


_F = ("list_transform(regexp_extract_all(',' || value, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
      "lambda x: " + S.ws_trim("(CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
                               "THEN replace(x[2:length(x) - 1], '\"\"', '\"') ELSE x END)") + ")")

CLASSIFIED_LINES_SQL = f"""
WITH p AS (SELECT *, {_F} AS f FROM reading_lines),
t AS (SELECT *,
        CASE WHEN regexp_matches(f[5], '{INTEGER_PATTERN}') THEN TRY_CAST(f[5] AS INTEGER) END AS month,
        CASE WHEN regexp_matches(f[6], '{INTEGER_PATTERN}') THEN TRY_CAST(f[6] AS INTEGER) END AS day,
        CASE WHEN regexp_matches(f[7], '{INTEGER_PATTERN}') THEN TRY_CAST(f[7] AS INTEGER) END AS year,
        CASE WHEN regexp_matches(f[8], '{DECIMAL_PATTERN}') THEN TRY_CAST(f[8] AS DOUBLE) END AS temp
      FROM p)
SELECT *, CASE
    WHEN regexp_matches(value, '^[{S.WHITE_SPACE_CLASS}]*$') THEN 'blank'
    WHEN f[1] = 'Region' THEN 'header'
    WHEN len(f) < 8 THEN 'short'
    WHEN month IS NULL OR day IS NULL OR year IS NULL OR (temp IS NULL AND f[8] IS DISTINCT FROM 'NaN')
      THEN 'bad_number'
    WHEN f[8] = 'NaN' OR temp <= -90 THEN 'missing'
    ELSE 'loaded' END AS reason
FROM t
"""

LOAD_OBSERVATION_LINES_SQL = f"""
SELECT line_id, f[1] AS region, f[2] AS country, nullif(f[3], '') AS state, f[4] AS city,
       month, day, year, temp AS avg_temperature
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason = 'loaded'
"""


def load_observation_lines_job(spark: SparkSession, data_dir: str, out: str | None = None,
                               quarantine_out: str | None = None) -> DataFrame:
    """Load the upload lines of ``data_dir``; with ``out`` write typed rows and the quarantine.

    The lines are read with their declared schema, never inferred.
    """
    lines = tables.reading_lines(spark, data_dir)
    df = load_observation_lines(lines)
    if out:
        write_table(df, out)
        write_table(quarantined_lines(lines), quarantine_out or f"{out.rstrip('/')}_quarantine")
    return df


# ---------------------------------------------------------------- upload_file_summary

def upload_file_summary(lines: DataFrame) -> DataFrame:
    """Per upload file: all lines and the number in each class (the six add up to lines)."""
    classified = classify_lines(lines)
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("reason") == c, 1)).alias(f"{c}_lines") for c in CLASSES],
    )


UPLOAD_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS lines,
  {", ".join(f"count(*) FILTER (WHERE reason = '{c}') AS {c}_lines" for c in CLASSES)}
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY file_name
"""


def upload_file_summary_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = upload_file_summary(tables.reading_lines(spark, data_dir))
    if out:
        write_table(df, out)
    return df
