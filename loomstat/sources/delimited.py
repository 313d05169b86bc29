"""Splitting and parsing of delimited text lines with native expressions.

Two field rules exist:

* ``plain_fields``  split on a separator with no quote handling; empty strings at the end
  of the split are removed (so 'a,b,c,' has three fields, 'a,b,,e' four, an empty line
  one empty field and a line of only separators none);
* ``quoted_fields`` CSV fields: comma separated, a field that begins with a double quote
  runs to its closing quote, a doubled quote inside stands for one quote, and the quotes
  are not part of the value. A record never spans lines.

Both return ``array<string>`` columns evaluated inside whole-stage code generation, so
parsing needs no Python worker and no per-row object allocation beyond the strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match, taken from the line with one comma put in front: a separator
# followed by either a quoted field (doubled quotes inside) or a run of non-commas. Every
# match consumes its separator, so empty fields -- also a leading one -- are never skipped.
# The group gives nothing back once matched, so long fields do not exhaust the stack.
QUOTED_FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on ``sep`` literally, dropping trailing empty strings."""
    line = _col(c)
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return (
        F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def quoted_fields(c: Column | str) -> Column:
    """Parse one CSV line into its field values (quotes removed, '""' read as '"')."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(QUOTED_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        is_quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(is_quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)

    return F.transform(raw, unquote)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0), null when the line has fewer fields."""
    return F.get(fields, index)
