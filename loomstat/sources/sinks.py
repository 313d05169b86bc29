"""Writers for job results.

* ``write_key_values``  tab-separated text lines in key order; refuses an existing folder
* ``write_lines``       tab-separated (or preformatted) text lines, replacing earlier output
* ``write_tsv``         one headerless tab-separated file, replacing earlier output
* ``write_table``       a Parquet table, optionally partitioned or sorted within files

Text output goes through the text writer, not the CSV writer, so names are written
exactly as they are (the CSV writer would trim, quote and escape them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_joined(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """One text column: the given columns as strings joined by tabs (null as '')."""
    cols = list(cols or df.columns)
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("value")


def write_key_values(df: DataFrame, path: str, sort_by: Sequence[str] | None = None,
                     cols: Sequence[str] | None = None) -> None:
    """Write 'k<TAB>v...' lines sorted by ``sort_by`` (UTF-8 byte order for strings).

    The sort is a range-partitioned global sort, so the part files are in key order and
    no single task sees all rows. Fails if ``path`` already exists.
    """
    ordered = df.orderBy(*(sort_by or []))
    ordered.select(tab_joined(df, cols)).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, cols: Sequence[str] | None = None,
                sort_by: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Write tab-joined text lines, replacing earlier output by default."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.select(tab_joined(df, cols)).write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> None:
    """Write one headerless tab-separated file, replacing earlier output.

    Meant for small results: all rows pass through a single writer task. ``repartition(1)``
    (not ``coalesce(1)``) keeps the work that produces the rows parallel; only the finished
    rows move to the writer.
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.select(tab_joined(df)).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] | None = None) -> None:
    """Write a Parquet table; ``sort_within`` clusters rows by key inside each file."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
