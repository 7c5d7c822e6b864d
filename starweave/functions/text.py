"""Text expressions shared by rules, loads and reports.

All comparisons the loads make on text ignore case and trailing blanks, the
way the source databases compared them.  Spark compares exactly, so keys are
normalised explicitly before they are matched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country spellings that rule 4 rewrites, compared lower-cased without trailing
# blanks, and the canonical value each group becomes.
USA_ALIASES = ("us", "united states")
UK_ALIASES = ("united kingdom", "britain")
CANONICAL_USA = "USA"
CANONICAL_UK = "UK"

# First letters that mark a product name for upper-casing under rule 12.
NAME_PREFIX_LETTERS = ("A", "a", "F", "f", "M", "m")


def folded(c: Column | str) -> Column:
    """Lower-case without trailing blanks: the form used to compare free text."""
    return F.lower(F.rtrim(_col(c)))


def code_key(c: Column | str) -> Column:
    """Upper-case without trailing blanks: the form used to compare customer codes."""
    return F.upper(F.rtrim(_col(c)))


def trimmed_length(c: Column | str) -> Column:
    """Characters in a value, trailing blanks not counted; NULL stays NULL."""
    return F.char_length(F.rtrim(_col(c)))


def country_alias_target(c: Column | str) -> Column:
    """USA or UK when the value is one of the rule 4 aliases, else NULL."""
    f = folded(c)
    return F.when(f.isin(*USA_ALIASES), F.lit(CANONICAL_USA)).when(f.isin(*UK_ALIASES), F.lit(CANONICAL_UK))


def standardized_country(c: Column | str) -> Column:
    """The value with rule 4 aliases rewritten; every other value, NULL included, unchanged."""
    return F.coalesce(country_alias_target(c), _col(c))


def has_name_prefix(c: Column | str) -> Column:
    """True when a name begins with A, F or M in either case (no trimming); NULL for NULL."""
    return F.substring(_col(c), 1, 1).isin(*NAME_PREFIX_LETTERS)


def full_upper(c: Column | str) -> Column:
    """Upper-case with the full Unicode mapping (for example, sharp s becomes SS)."""
    return F.upper(_col(c))


def postal_shape(c: Column | str) -> Column:
    """The shape of a code: trailing blanks dropped, digits as 9, letters of any script as A."""
    no_digits = F.regexp_replace(F.rtrim(_col(c)), r"\p{Nd}", "9")
    return F.regexp_replace(no_digits, r"\p{L}", "A")


def phone_digits(c: Column | str) -> Column:
    """Only the digits of a phone number."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
