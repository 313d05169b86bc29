"""Building blocks for the result SQL kept beside the jobs.

The result SQL states what a job returns in plain SQL over the stored tables (views
named after them) and is run by DuckDB in the test suite to check the Spark plans.
"""

from __future__ import annotations

from loomstat.functions.cleaning import WHITE_SPACE_CLASS


def ws_trim(x: str) -> str:
    """SQL: remove White_Space code points from both ends of ``x``."""
    return f"regexp_replace({x}, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g')"


def ctrl_trim(x: str) -> str:
    """SQL: remove U+0000-U+0020 from both ends of ``x``."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def clean_name(x: str) -> str:
    """SQL: the capital-matching name cleaning (null to '', trim, drop quotes and non-ASCII)."""
    return rf"""regexp_replace({ctrl_trim(f"coalesce({x}, '')")}, '[^\x20\x21\x23-\x7E]', '', 'g')"""


def valid(x: str = "avg_temperature") -> str:
    """SQL: a usable reading (not null, not NaN, above -90)."""
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND {x} > -90)"


def exact_mean(x: str) -> str:
    """SQL: order-independent mean (exact decimal sum, one double division)."""
    return f"CAST(sum(CAST({x} AS DECIMAL(28,10))) AS DOUBLE) / count({x})"


def space_tokens(x: str) -> str:
    """SQL: split on U+0020 with trailing empty strings removed."""
    return (f"CASE WHEN {x} <> '' AND rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, ' '), ' ') END")


def letter_tokens(x: str) -> str:
    """SQL: lower-cased maximal runs of a-z."""
    return f"regexp_extract_all(lower({x}), '[a-z]+')"
