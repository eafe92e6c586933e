"""Text cleaning expressions shared by every rule and builder.

Trimming strips the space character (U+0020) only, as the source system did:
tabs and no-break spaces survive a trim and are only folded by
``collapse_whitespace``.  Keys that must match ignoring case and accents use
Spark's ICU collation ``UNICODE_CI_AI`` so joins, grouping and window
partitions hash and compare them collation-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICU collation that ignores case and accents; trailing characters still count.
CI_AI = "UNICODE_CI_AI"

# Any run of Unicode white space (tab, newline, no-break space, ...).
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only."""
    return F.trim(col_of(c))


def is_blank(c: Column | str) -> Column:
    """NULL or empty after trimming spaces; never NULL itself."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    """Trim spaces, then fold every white-space run into one space.

    The trim comes first, so a leading tab becomes a leading space.
    """
    return F.regexp_replace(F.trim(col_of(c)), WHITE_SPACE_RUN, " ")


def ci(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(col_of(c), CI_AI)


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; anchored with \\z, not $."""
    return col_of(c).rlike("^(?:" + pattern + r")\z")
