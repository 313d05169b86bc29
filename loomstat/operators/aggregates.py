"""Grouped counts, top-k, all-ties maxima and latest-row-per-key.

Each operator is written so Spark can aggregate partially on the map side before the
shuffle: a hot key (one word, one country holding a third of the rows) is reduced to one
partial row per task before it crosses the network, and no operator gathers a group's
rows into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key, as a 64-bit count (partial + final aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; ties must be broken by ``order`` itself.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps only its
    own k best rows, so at most k rows per task reach the final merge. With ``rank_col`` a
    1-based rank is added over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col:
        # The window sees at most k rows, so its single partition is bounded.
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def top_with_ties(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the global maximum; empty in, empty out.

    The maximum is a scalar subquery (one partial aggregate per task, one value in the
    end), and the filter against it runs on every partition in parallel: no join and no
    single-partition window.
    """
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def ties_for_max_per_group(df: DataFrame, group: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the largest ``col`` of their group, all ties kept.

    Meant for already aggregated inputs (one row per group and sub-key), where a group
    holds few rows.
    """
    w = Window.partitionBy(*group)
    return df.withColumn("__best", F.max(col).over(w)).where(F.col(col) == F.col("__best")).drop("__best")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], task_rows: int = 500_000) -> DataFrame:
    """One row per key: the row that is largest by ``order``, then by the other columns.

    Every task reduces its rows to one per key before the shuffle, so a key that very many
    rows share does not load one task. To do so a task sorts its rows in memory; a larger
    table is therefore first dealt into parts of about ``task_rows`` rows, by key and
    ``order`` so that such a key is spread. The row is ``max(struct(order..., rest...))``: struct
    ordering puts null below any value and NaN above any number, and the remaining columns
    break exact ties deterministically.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    parts = -(-df.count() // task_rows)
    if parts > 1:
        df = df.repartition(parts, *keys, *order)
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__best"))
        .select(*keys, *[F.col(f"__best.{c}").alias(c) for c in list(order) + rest])
    )
