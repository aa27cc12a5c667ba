"""Column encoders that turn raw review strings into categorical features.

All encoders are built from Spark's own expressions, so they run inside
whole-stage code generation and never throw on dirty input under ANSI mode:
junk parses to NULL and each encoder says what NULL becomes.

Two encodings exist side by side:

* the training encoding (``clean_star_rating``, ``flag_helpful_votes``,
  ``flag_yes``, ``bucket_word_count``, ``label_helpful_ratio``), which is
  lenient: ``'4.5'`` reads as 4 and junk becomes 0 or false;
* the alternative, strict encoding (``encode_rating``, ``encode_helpful``,
  ``encode_yes_no``, ``bucket_char_length``) used on raw landing lines, where
  only plain integers parse and an unparsable count stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient integer: optional sign, digits, optionally '.' and more digits.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# Strict integer: optional sign then digits only.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number: optional fraction and exponent, white space around it ignored.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

WORD_LONG_ABOVE = 99
WORD_MEDIUM_ABOVE = 4
CHAR_SHORT_BELOW = 4
CHAR_MEDIUM_BELOW = 101
HELPFUL_FLAG_ABOVE = 2
HELPFUL_YES_ABOVE = 4
HELPFUL_RATIO = 0.75


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Integer part of a lenient integer string; NULL for junk or out of int range."""
    digits = F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def strict_int(c: Column | str, data_type: str = "int") -> Column:
    """The value of a strict integer string; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INT_PATTERN), c.try_cast(data_type))


def lenient_number(c: Column | str) -> Column:
    """A decimal number with surrounding white space ignored; NULL for junk, ``NaN`` and ``Infinity``."""
    number = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.when(number != "", number.try_cast("double"))


def clean_star_rating(c: Column | str) -> Column:
    """Positive rating as an int; missing, junk, zero and negative give 0."""
    n = lenient_int(c)
    return F.when(n > 0, n).otherwise(F.lit(0))


def flag_helpful_votes(c: Column | str, above: int = HELPFUL_FLAG_ABOVE) -> Column:
    """True when the vote count reads as an integer above ``above``."""
    return F.coalesce(lenient_int(c) > above, F.lit(False))


def flag_yes(c: Column | str) -> Column:
    """True only for exactly ``'Y'``."""
    return _col(c).eqNullSafe(F.lit("Y"))


def word_count(c: Column | str) -> Column:
    """Number of pieces when split at each single space, empty pieces counted."""
    return F.size(F.split(_col(c), " ", -1))


def bucket_word_count(
    c: Column | str, long_above: int = WORD_LONG_ABOVE, medium_above: int = WORD_MEDIUM_ABOVE
) -> Column:
    """'Long' above ``long_above`` pieces, 'Medium' above ``medium_above``, else 'Short'."""
    n = word_count(c)
    return F.when(n > long_above, F.lit("Long")).when(n > medium_above, F.lit("Medium")).otherwise(F.lit("Short"))


def label_helpful_ratio(helpful: Column | str, total: Column | str, ratio: float = HELPFUL_RATIO) -> Column:
    """True when helpful / total >= ``ratio``; zero, missing or junk counts give false."""
    share = F.try_divide(lenient_number(helpful), lenient_number(total))
    return F.coalesce(share >= F.lit(ratio), F.lit(False))


def encode_rating(c: Column | str) -> Column:
    """Strict integer rating, no range check; NULL when not a plain integer."""
    return strict_int(c)


def encode_helpful(c: Column | str, above: int = HELPFUL_YES_ABOVE) -> Column:
    """'Yes' above ``above`` helpful votes, 'No' at most, NULL when unparsable."""
    n = strict_int(c)
    return F.when(n > above, F.lit("Yes")).when(n <= above, F.lit("No"))


def encode_yes_no(c: Column | str) -> Column:
    """'Yes' for exactly 'Y', otherwise 'No' (NULL included)."""
    return F.when(flag_yes(c), F.lit("Yes")).otherwise(F.lit("No"))


def bucket_char_length(
    c: Column | str, short_below: int = CHAR_SHORT_BELOW, medium_below: int = CHAR_MEDIUM_BELOW
) -> Column:
    """Bucket by length in code points: 'Short', 'Medium' or 'Long'; NULL is 'Short'."""
    n = F.char_length(_col(c))
    return F.when(n >= medium_below, F.lit("Long")).when(n >= short_below, F.lit("Medium")).otherwise(F.lit("Short"))
