"""Python functions applied to columns, for rules that have no native expression.

These are the slow path: the jobs themselves use native expressions, and these wrappers
exist so a caller can plug in their own rule. Both use Arrow-batched execution, which
moves column batches to the Python worker instead of pickling rows one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_with(df: DataFrame, fn: Callable[..., bool], cols: Sequence[str]) -> DataFrame:
    """Keep rows for which ``fn(*row[cols])`` is true; a null result drops the row."""
    predicate = F.udf(fn, T.BooleanType(), useArrow=True)
    return df.where(F.coalesce(predicate(*[F.col(c) for c in cols]), F.lit(False)))


def map_with(
    df: DataFrame,
    fn: Callable[..., object],
    cols: Sequence[str],
    name: str,
    return_type: T.DataType = T.StringType(),
) -> DataFrame:
    """Add column ``name`` computed as ``fn(*row[cols])``."""
    mapper = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, mapper(*[F.col(c) for c in cols]))
