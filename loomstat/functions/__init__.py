"""Column expressions: cleaning, validation, formatting and tokenising."""

from loomstat.functions.cleaning import (
    clean_name, exact_mean, fixed2, is_missing_reading, is_valid_reading, name_key,
    pad_month, trim_control, trim_white_space,
)
from loomstat.functions.text import (
    bigrams, is_blank, letter_tokens, letters_only, letters_only_tokens, non_space_chars, space_tokens,
)

__all__ = [
    "bigrams", "clean_name", "exact_mean", "fixed2", "is_blank", "is_missing_reading",
    "is_valid_reading", "letter_tokens", "letters_only", "letters_only_tokens", "name_key", "non_space_chars",
    "pad_month", "space_tokens", "trim_control", "trim_white_space",
]
