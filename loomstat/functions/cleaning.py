"""Column expressions for cleaning names, validating readings and formatting numbers.

All of them are native Catalyst expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, in code point order:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + [0x20, 0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE_CHARS = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)

# The same set as a regular-expression character class body. The syntax is understood by
# both Java regular expressions and RE2, so the result SQL can reuse it.
WHITE_SPACE_CLASS = (
    r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Characters U+0000 to U+0020: what a byte-oriented trim removes from both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x00, 0x21))

# Readings at or below this value are the "missing" sentinel (typically -99).
MISSING_FLOOR = -90.0


def trim_white_space(c: Column | str) -> Column:
    """Remove White_Space code points from both ends; inner text is untouched."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE_CHARS))


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(CONTROL_CHARS))


def clean_name(c: Column | str) -> Column:
    """Name cleaning used for capital matching.

    Null becomes ''; characters U+0000-U+0020 are removed from both ends; then every
    double quote and every character outside printable ASCII (U+0020-U+007E) is deleted.
    Nothing is trimmed again afterwards, so 'São Teluma' becomes 'So Teluma'.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(trim_control(F.coalesce(col, F.lit(""))), r'[^\x20\x21\x23-\x7E]', "")


def name_key(c: Column | str) -> Column:
    """Lower-cased cleaned name: the matching key for capitals and readings."""
    return F.lower(clean_name(c))


def is_valid_reading(c: Column | str = "avg_temperature") -> Column:
    """True for a usable reading: not null, not NaN and strictly above the missing floor."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (col > F.lit(MISSING_FLOOR))


def is_missing_reading(c: Column | str = "avg_temperature") -> Column:
    """True for a null, NaN or sentinel reading (the complement of ``is_valid_reading``)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col) | (col <= F.lit(MISSING_FLOOR))


def reading_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The calendar date of a reading; null when the three numbers name no date of years 1 to 9999."""
    known = F.col(year).between(1, 9999) & F.col(month).between(1, 12)
    first = F.make_date(F.when(known, F.col(year)), F.when(known, F.col(month)), F.lit(1))
    return F.when(F.col(day).between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, F.col(day) - 1))


def pad_month(c: Column | str) -> Column:
    """Month number as text with a leading zero when it has one digit ('1' -> '01')."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(F.length(text) == 1, F.concat(F.lit("0"), text)).otherwise(text)


def fixed2(c: Column | str) -> Column:
    """Format a double with exactly two decimals.

    The result is the two-decimal number nearest the double's exact binary value, exact
    halves to even, so 2.675 gives '2.67' and 0.125 gives '0.12' (``format_string('%.2f')``
    would round those up). No thousands separators are written.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.call_function("format_number", col, F.lit("0.00"))


def mean_parts(c: Column | str = "avg_temperature") -> list[Column]:
    """Aggregates s, c and top (exact sum of finite values, count, maximum), from which ``mean_of_parts`` makes a mean.

    For means of groups that are first reduced to smaller ones. Values are valid readings,
    so the only infinite one is positive.
    """
    col = F.col(c) if isinstance(c, str) else c
    finite = F.when(col < float("inf"), col).cast("decimal(28,10)")
    return [F.coalesce(F.sum(finite), F.lit(0)).cast("decimal(38,10)").alias("s"), F.count(col).alias("c"), F.max(col).alias("top")]


def merged_parts() -> list[Column]:
    """Aggregates that add up the parts of several groups."""
    return [F.sum("s").cast("decimal(38,10)").alias("s"), F.sum("c").alias("c"), F.max("top").alias("top")]


def mean_of_parts() -> Column:
    """The mean of a row's parts: the same double however the readings were grouped; infinite with an infinite reading."""
    return F.when(F.col("top") == float("inf"), F.col("top")).otherwise(F.col("s").cast("double") / F.col("c"))


def exact_mean(c: Column | str, scale: int = 10) -> Column:
    """Mean whose value does not depend on the order rows are summed in.

    The sum is taken over decimals (exact), then divided once in double precision, so
    every partitioning of the input gives the same double: rounding for display, equality
    tests between means and comparisons across engines all stay stable. The temperature
    jobs use it for every mean. A group with an infinite value has the plain mean.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact = F.sum(F.when(F.abs(col) < float("inf"), col).cast(f"decimal(28,{scale})")).cast("double") / F.count(col)
    return F.when(F.max(F.abs(col)) == float("inf"), F.avg(col)).otherwise(exact)
