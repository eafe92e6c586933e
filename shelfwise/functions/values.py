"""Guarded parsing of raw score, date, count and year text.

Every check tests the text's shape before reading a value, and reads values
only through bounded forms (at most four digits, or string comparison of digit
strings), so arbitrarily long digit strings are judged without overflow and
never abort a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_of, full_match, is_blank

# A whole plain number; its group holds the last integer digit, which only zeros may precede, and three places.
SHORT_SCORE = r"\A0*([0-9](?:\.[0-9]{1,3}|\z))[0-9]*\z"
DATE_SHAPE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DIGITS = r"[0-9]+"
# Largest value of an unsigned 32-bit counter.
MAX_COUNTER = "4294967295"


def _strip_leading_zeros(c: Column) -> Column:
    return F.ltrim(c, F.lit("0"))


def score_value(c: Column | str) -> Column:
    """The trimmed score as decimal(4,3), cut after three places, when it has the
    plain-number shape and an integer part below 10; NULL otherwise."""
    return F.regexp_extract(F.trim(col_of(c)), SHORT_SCORE, 1).try_cast("decimal(4,3)")


def is_valid_score(c: Column | str, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Plain number whose value rounded half-up to 2 places lies in [lo, hi]."""
    v = F.round(score_value(c), 2)
    return F.coalesce(v.between(F.lit(lo), F.lit(hi)), F.lit(False))


def typed_score(c: Column | str) -> Column:
    """The score text rounded half-up to one place, straight from the text."""
    return F.round(score_value(c), 1).cast("decimal(2,1)")


def is_valid_review_date(c: Column | str) -> Column:
    """Blank is fine; otherwise the untrimmed text must be a real YYYY-MM-DD date in
    years 1000 to 9999."""
    c = col_of(c)
    d = F.when(full_match(c, DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    return is_blank(c) | F.coalesce(F.year(d) >= 1000, F.lit(False))


def typed_review_date(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c) & full_match(c, DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def counter_value(c: Column | str) -> Column:
    """The count as bigint when it is all digits, ten at most after leading zeros; NULL otherwise."""
    c = col_of(c)
    return F.when(full_match(c, "0*[0-9]{1,10}"), c.try_cast("bigint"))


def helpfulness_is_invalid(yes: Column | str, total: Column | str) -> Column:
    """Malformed, over 2^32-1, or more helpful votes than total votes."""
    bad = lambda c: ~is_blank(c) & F.coalesce(counter_value(c) > int(MAX_COUNTER), F.lit(True))
    return bad(yes) | bad(total) | F.coalesce(counter_value(yes) > counter_value(total), F.lit(False))


def typed_count(c: Column | str) -> Column:
    """The count as bigint; NULL when blank or not all digits."""
    c = col_of(c)
    return F.when(full_match(c, DIGITS) & (F.length(_strip_leading_zeros(c)) <= 18), (c).try_cast("bigint"))


def year_shape(allow_dot_zero: bool) -> str:
    return r"[0-9]{4}(?:\.0+)?" if allow_dot_zero else r"[0-9]{4}"


def published_year_value(c: Column | str, allow_dot_zero: bool, as_of_year: int) -> Column:
    """The year as int when well formed and within 1450 to as_of_year + 1."""
    c = col_of(c)
    y = F.when(full_match(c, year_shape(allow_dot_zero)), (F.substring(c, 1, 4)).try_cast("int"))
    return F.when(y.between(1450, as_of_year + 1), y)


def published_year_is_invalid(c: Column | str, allow_dot_zero: bool, as_of_year: int) -> Column:
    """Nonblank and not a plausible, well-formed year."""
    return ~is_blank(c) & published_year_value(c, allow_dot_zero, as_of_year).isNull()


def mean_2dp(sum_tenths: Column, n: Column) -> Column:
    """Exact mean of one-decimal scores, rounded half-up to 2 places.

    ``sum_tenths`` is the sum of score * 10 as an integer, so the rounding is done
    once, in exact integer arithmetic: floor((20 * s + n) / (2 * n)) hundredths.
    """
    a = sum_tenths.cast("bigint") * 20 + n
    b = n.cast("bigint") * 2
    q = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("decimal(20,0)")
    return F.when(n > 0, (q / F.lit(100)).cast("decimal(4,2)"))


def score_tenths(c: Column | str) -> Column:
    """A decimal(2,1) score as an integer number of tenths."""
    return (col_of(c) * 10).cast("bigint")
