"""Tokenisers and character expressions over lines of text.

Three tokenisers exist because the jobs need three different notions of a word:

* ``space_tokens``  split on U+0020 only, trailing empty strings removed, everything else
  kept (case, punctuation, tabs, accents);
* ``letters_only``  a space token with every non-ASCII-letter deleted (case kept);
* ``letter_tokens`` lower-cased maximal runs of a-z, everything else separates tokens.

All are array-valued Catalyst expressions; callers ``explode`` them and aggregate, and
Spark fuses the explode with the partial aggregation so no per-token rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomstat.functions.cleaning import WHITE_SPACE_CLASS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: Column | str) -> Column:
    """Split a line on single spaces, dropping empty strings at the end of the split.

    An empty line gives one empty token, a non-empty line of only spaces gives none,
    ' a' gives ['', 'a'] and 'a  b' gives ['a', '', 'b'].
    """
    line = _col(c)
    stripped = F.rtrim(line)
    return (
        F.when((line != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def letters_only(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter ("Whale's" -> 'Whales')."""
    return F.regexp_replace(_col(c), "[^A-Za-z]", "")


def letters_only_tokens(c: Column | str) -> Column:
    """The non-empty ``letters_only`` forms of a line's space tokens, in order.

    Deleting non-letters never touches the spaces that separate tokens, so it is done once
    on the whole line before splitting: one regular expression per line instead of one
    per token. Tokens that clean to '' are dropped.
    """
    return F.array_remove(F.split(F.regexp_replace(_col(c), "[^A-Za-z ]", ""), " ", -1), "")


def letter_tokens(c: Column | str) -> Column:
    """Lower-case the line and return every maximal run of the letters a-z."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z]+"), 0)


# Whitespace for character counts: White_Space plus the separators U+001C-U+001F.
CHAR_SPACE_PATTERN = f"[{WHITE_SPACE_CLASS}\\x{{1C}}-\\x{{1F}}]"


def non_space_chars(c: Column | str) -> Column:
    """The code points of a line that are not whitespace, one array element each.

    A character outside the Basic Multilingual Plane (an emoji) stays one element.
    """
    kept = F.regexp_replace(_col(c), CHAR_SPACE_PATTERN, "")
    return F.array_remove(F.split(kept, "", -1), "")


def bigrams(tokens: Column | str) -> Column:
    """Adjacent pairs of an array as structs (w1, w2); empty for fewer than two tokens."""
    arr = _col(tokens)
    n = F.greatest(F.size(arr) - 1, F.lit(0))
    return F.arrays_zip(F.slice(arr, 1, n).alias("w1"), F.slice(arr, 2, n).alias("w2"))


def is_blank(c: Column | str) -> Column:
    """True when a line is empty or made only of White_Space code points."""
    return _col(c).rlike(f"^[{WHITE_SPACE_CLASS}]*$")
