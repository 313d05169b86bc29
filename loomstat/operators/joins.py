"""Joins to lookup tables, with the broadcast decision backed by a size check.

A broadcast join ships the small side to every task and avoids shuffling the large one.
It is only safe when the small side really is small, so ``checked_broadcast`` measures at
most ``max_rows + 1`` rows of it (a bounded, cheap job) and falls back to a shuffle join
when there are more rows or bytes than allowed. Adaptive execution may still turn the fallback into a
broadcast at runtime once it has measured the shuffled sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES`` of values.

    Reads at most ``max_rows + 1`` rows. A value counts as its text form plus 16 bytes.
    """
    size = F.lit(0).cast("long")
    for name in df.columns:
        size += F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) + 16
    rows, total = df.limit(max_rows + 1).select(size.alias("size")).agg(F.count("size"), F.sum("size")).first()
    return rows <= max_rows and (total or 0) <= MAX_BROADCAST_BYTES


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = False) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged.

    With ``materialize`` the side is first written to the shared checkpoint folder (when
    one is configured), so an expensive derived side -- an aggregate over a large table --
    is computed once: the size check then reads the small written result, and the join
    reuses it instead of recomputing the aggregate.
    """
    if materialize and df.sparkSession.sparkContext.getCheckpointDir():
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: Column | Sequence[str],
    how: str = "inner",
    strategy: str = "auto",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table.

    ``strategy`` is ``'broadcast'`` (size-checked broadcast hash join), ``'merge'``
    (shuffle both sides and sort-merge, the form that scales to any lookup size) or
    ``'auto'`` (Spark and adaptive execution decide from statistics).
    """
    if strategy == "broadcast":
        lookup = checked_broadcast(lookup, max_rows)
    elif strategy == "merge":
        lookup = lookup.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return fact.join(lookup, on, how)
