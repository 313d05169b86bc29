"""Frequencies and profiles of raw comma-separated business records.

Lines look like 'id,name,street,state,zip,phone', dirty: quoted commas in names, short
lines, empty or padded fields. Two families coexist on purpose: the plain split (no quote
handling, so a quoted comma shifts later fields) and the quote-aware parse that fixes it.
Counts are partial aggregations, so a hot state costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.functions.cleaning import trim_control, trim_white_space
from loomstat.operators.aggregates import count_by, top_with_ties
from loomstat.plans import sql_text as S
from loomstat.sources import tables
from loomstat.sources.delimited import field, plain_fields, quoted_fields
from loomstat.sources.sinks import write_key_values, write_table

RECORD_COLUMNS = ["id", "name", "street", "state", "zip", "phone"]
RECORD_HEADER = ",".join(RECORD_COLUMNS)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.record_lines(spark, data_dir)


# SQL form of the plain split (trailing empty strings removed).
_PLAIN_FIELDS_SQL = ("CASE WHEN value <> '' AND regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[] "
                     "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")


# ---------------------------------------------------------------- split_record_fields

def split_record_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Positional fields of every line, split without quote handling, untrimmed."""
    return lines.select("line_id", plain_fields("value", sep).alias("fields")).withColumn(
        "n_fields", F.size("fields"))


SPLIT_RECORD_FIELDS_SQL = f"""
SELECT line_id, fields, CAST(len(fields) AS INTEGER) AS n_fields
FROM (SELECT line_id, {_PLAIN_FIELDS_SQL} AS fields FROM record_lines)
"""


def split_record_fields_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = split_record_fields(_records(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- field_value_count

def field_value_count(lines: DataFrame, index: int = 3, sep: str = ",") -> DataFrame:
    """Lines per value of field ``index`` (trimmed of U+0000-U+0020, case kept).

    Lines with at most ``index`` fields are skipped; the header counts like data. The field
    is taken by exploding a slice of at most one element, which selects it and drops short
    lines in one step, so the line is split once.
    """
    return count_by(selected_field(lines, index, sep), [trim_control("v").alias("value")])


def selected_field(lines: DataFrame, index: int, sep: str = ",") -> DataFrame:
    """Column ``v``: field ``index`` of every line that has it (plain split, untrimmed)."""
    return lines.select(F.explode(F.slice(plain_fields("value", sep), index + 1, 1)).alias("v"))


FIELD_VALUE_COUNT_SQL = f"""
SELECT {S.ctrl_trim('f[4]')} AS value, count(*) AS n
FROM (SELECT {_PLAIN_FIELDS_SQL} AS f FROM record_lines) WHERE len(f) > 3 GROUP BY 1
"""


def field_value_count_job(spark: SparkSession, data_dir: str, out: str | None = None,
                          index: int = 3, sep: str = ",") -> DataFrame:
    df = field_value_count(_records(spark, data_dir), index, sep)
    if out:
        write_key_values(df, out, sort_by=["value"])
    return df


def most_frequent_values(lines: DataFrame, index: int = 3, sep: str = ",") -> DataFrame:
    """The field values with the highest line count, all ties kept; empty in, empty out."""
    return top_with_ties(field_value_count(lines, index, sep), "n")


MOST_FREQUENT_VALUES_SQL = f"""
WITH c AS ({FIELD_VALUE_COUNT_SQL}) SELECT value, n FROM c WHERE n = (SELECT max(n) FROM c)
"""


def most_frequent_values_job(spark: SparkSession, data_dir: str, out: str | None = None,
                             index: int = 3, sep: str = ",") -> DataFrame:
    df = most_frequent_values(_records(spark, data_dir), index, sep)
    if out:
        write_key_values(df, out, sort_by=["value"])
    return df


# ---------------------------------------------------------------- quote-aware parsing

def parse_quoted_records(lines: DataFrame) -> DataFrame:
    """Lines parsed as CSV into the six named columns (untrimmed; null when absent).

    The header line (exactly 'id,name,street,state,zip,phone') gives no row.
    """
    parsed = lines.where(F.col("value") != F.lit(RECORD_HEADER)).select(
        "line_id", quoted_fields("value").alias("f"))
    return parsed.select(
        "line_id", F.size("f").alias("n_fields"),
        *[field(F.col("f"), i).alias(name) for i, name in enumerate(RECORD_COLUMNS)])


# SQL form of the quote-aware field parse.
_QUOTED_FIELDS_SQL = (
    "list_transform(regexp_extract_all(',' || value, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
)

PARSE_QUOTED_RECORDS_SQL = f"""
SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS id, f[2] AS name, f[3] AS street,
       f[4] AS state, f[5] AS zip, f[6] AS phone
FROM (SELECT line_id, {_QUOTED_FIELDS_SQL} AS f FROM record_lines WHERE value <> '{RECORD_HEADER}')
"""


def parse_quoted_records_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = parse_quoted_records(_records(spark, data_dir))
    if out:
        write_table(df, out)
    return df


def state_count_quoted(lines: DataFrame) -> DataFrame:
    """Records per state after quote-aware parsing, state trimmed of White_Space.

    The fourth field is taken by exploding a slice of at most one element, which also
    drops lines with fewer than four fields, so each line is parsed once.
    """
    body = lines.where(F.col("value") != F.lit(RECORD_HEADER))
    states = body.select(F.explode(F.slice(quoted_fields("value"), 4, 1)).alias("state"))
    return count_by(states, [trim_white_space("state").alias("state")])


STATE_COUNT_QUOTED_SQL = f"""
SELECT {S.ws_trim('state')} AS state, count(*) AS n FROM ({PARSE_QUOTED_RECORDS_SQL}) WHERE n_fields >= 4 GROUP BY 1
"""


def state_count_quoted_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = state_count_quoted(_records(spark, data_dir))
    if out:
        write_table(df, out)
    return df


# ---------------------------------------------------------------- record_field_profile

def record_field_profile(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Per field position: lines having it, lines where it is empty, distinct trimmed values.

    A row with field_index -1 describes whole lines: all lines, lines with no fields or a
    single empty field, and the number of distinct field counts.
    """
    f = F.col("f")
    n = F.size(f)
    # one entry per field position plus one for the whole line (index -1), exploded together
    # so the profile costs one scan and one shuffle
    line_entry = F.struct(
        F.lit(-1).alias("i"), n.cast("string").alias("v"),
        ((n == 0) | ((n == 1) & (F.get(f, 0) == ""))).alias("empty"))
    field_entries = F.transform(f, lambda x, i: F.struct(
        i.alias("i"), trim_control(x).alias("v"), (trim_control(x) == "").alias("empty")))
    entries = lines.select(plain_fields("value", sep).alias("f")).select(
        F.explode(F.concat(F.array(line_entry), field_entries)).alias("e"))
    # One row without a line keeps the summary row when there are no lines.
    none = lines.sparkSession.range(1).select(F.lit(-1).alias("i"), F.lit(None).cast("string").alias("v"),
                                              F.lit(None).cast("boolean").alias("empty"))
    return entries.select("e.*").unionByName(none).groupBy(F.col("i").alias("field_index")).agg(
        F.count("empty").alias("present"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
        F.count_distinct("v").alias("distinct_values"),
    )


RECORD_FIELD_PROFILE_SQL = f"""
WITH s AS (SELECT {_PLAIN_FIELDS_SQL} AS f FROM record_lines),
e AS (SELECT CAST(i - 1 AS INTEGER) AS field_index, {S.ctrl_trim('f[i]')} AS v
      FROM (SELECT f, unnest(generate_series(1, len(f))) AS i FROM s))
SELECT field_index, count(*) AS present, count(*) FILTER (WHERE v = '') AS empty,
       count(DISTINCT v) AS distinct_values FROM e GROUP BY field_index
UNION ALL
SELECT -1, count(*), count(*) FILTER (WHERE len(f) = 0 OR (len(f) = 1 AND f[1] = '')),
       count(DISTINCT len(f)) FROM s
"""


def record_field_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    df = record_field_profile(_records(spark, data_dir))
    if out:
        write_table(df, out)
    return df
