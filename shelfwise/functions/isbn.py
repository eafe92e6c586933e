"""ISBN-10 validation as a JVM-side column expression.

A value is a valid ISBN-10 when it is nine ASCII digits followed by a digit or
``X`` and the sum of its ten values (``X`` counts 10) weighted 10 down to 1 is
divisible by 11.  Digit values come from code points, so no cast can fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of, full_match, is_blank

ISBN10_SHAPE = r"[0-9]{9}[0-9X]"


def normalized_identifier(c: Column | str) -> Column:
    """Identifier trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col_of(c)))


def is_valid_isbn10(c: Column | str) -> Column:
    """True for a valid ISBN-10 after trim and upper-case; False (never NULL) otherwise."""
    v = normalized_identifier(c)
    # Looked at only where the shape fits, so the first nine are digits.
    digits = sum((F.ascii(F.substring(F.trim(col_of(c)), i, 1)) * F.lit(11 - i) for i in range(1, 10)), F.lit(-48 * 54))
    last = F.when(v.endswith("X"), F.lit(10)).otherwise(F.ascii(F.substring(v, 10, 1)) - F.lit(48))
    return F.coalesce(F.when(full_match(v, ISBN10_SHAPE), ((digits + last) % 11) == 0), F.lit(False))


def identifier_issue(c: Column | str) -> Column:
    """missing_identifier, unsupported_asin, invalid_isbn10, or NULL when valid."""
    v = normalized_identifier(c)
    return (
        F.when(is_blank(c), F.lit("missing_identifier"))
        .when(v.startswith("B0"), F.lit("unsupported_asin"))
        .when(~is_valid_isbn10(c), F.lit("invalid_isbn10"))
    )
