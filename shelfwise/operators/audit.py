"""Row rules: validate staged rows into ledger issues in one projection.

Each rule is a predicate over one staged row that yields a reason code and a
disposition: ``reject_record`` keeps the row out of the model, ``null_field``
keeps the row but nulls the offending field.  All rules of a source are
evaluated in a single pass as boolean flag columns, so the staging table is
scanned once however many rules there are, and the accepted rows and the ledger
rows are both plain projections of that pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import is_valid_isbn10, normalized_identifier
from shelfwise.functions.text import is_blank, trim_spaces
from shelfwise.functions.values import (
    helpfulness_is_invalid,
    is_valid_review_date,
    is_valid_score,
    published_year_is_invalid,
)
from shelfwise.sources.schemas import NULL_FIELD, REJECT

# Human wording stored with each ledger row.
REASON_DETAILS = {
    "missing_identifier": "identifier is blank",
    "unsupported_asin": "identifier is an Amazon ASIN, not an ISBN-10",
    "invalid_isbn10": "identifier is not a valid ISBN-10",
    "invalid_user_id": "reviewer id is blank or longer than 50 characters",
    "invalid_score": "score is not a plain number between 1 and 5",
    "invalid_review_date": "review date is not a real YYYY-MM-DD date",
    "invalid_helpfulness": "helpful votes are malformed, too large or exceed the total; both counts nulled",
    "invalid_published_year": "publication year is malformed or implausible; year nulled",
    "missing_title": "title is blank, so the row cannot be linked to a book",
    "unmatched_title": "title matches no rated book",
    "ambiguous_title_mapping": "title matches more than one ISBN-10",
    "duplicate_user_book_rating": "a later rating by the same reader for the same book wins",
    "missing_book_title": "the resolved book has no title",
    "title_too_long": "the resolved book title is longer than 500 characters",
}

MAX_USER_ID_LENGTH = 50


@dataclass(frozen=True)
class Rule:
    reason_code: str
    disposition: str
    fails: Column  # True when the row breaks the rule; never NULL


def identifier_rules(col: str = "identifier_raw") -> list[Rule]:
    # Each says only what it needs: the JVM doesn't compile a generated method that is too long.
    asin = normalized_identifier(col).startswith("B0")
    return [
        Rule("missing_identifier", REJECT, is_blank(col)),
        Rule("unsupported_asin", REJECT, ~is_blank(col) & asin),
        Rule("invalid_isbn10", REJECT, ~is_blank(col) & ~asin & ~is_valid_isbn10(col)),
    ]


def user_id_rule(col: str = "user_id_raw", max_len: int = MAX_USER_ID_LENGTH) -> Rule:
    return Rule("invalid_user_id", REJECT, is_blank(col) | (F.char_length(trim_spaces(col)) > max_len))


def score_rule(col: str = "score_raw") -> Rule:
    return Rule("invalid_score", REJECT, ~is_valid_score(col))


def review_date_rule(col: str = "review_time_raw") -> Rule:
    return Rule("invalid_review_date", REJECT, ~is_valid_review_date(col))


def helpfulness_rule(yes: str = "helpful_yes_raw", total: str = "helpful_total_raw") -> Rule:
    return Rule("invalid_helpfulness", NULL_FIELD, helpfulness_is_invalid(yes, total))


def published_year_rule(col: str, allow_dot_zero: bool, as_of_year: int) -> Rule:
    return Rule("invalid_published_year", NULL_FIELD, published_year_is_invalid(col, allow_dot_zero, as_of_year))


def missing_title_rule(col: str = "title_raw") -> Rule:
    return Rule("missing_title", REJECT, is_blank(col))


def rating_rules() -> list[Rule]:
    return identifier_rules() + [user_id_rule(), score_rule(), review_date_rule(), helpfulness_rule()]


def bx_rules(as_of_year: int) -> list[Rule]:
    return identifier_rules() + [published_year_rule("published_year_raw", True, as_of_year)]


def amazon_rules(as_of_year: int) -> list[Rule]:
    return [missing_title_rule(), published_year_rule("published_year_raw", False, as_of_year)]


FLAG_PREFIX = "_f_"
DISPOSITIONS = {
    "invalid_helpfulness": NULL_FIELD,
    "invalid_published_year": NULL_FIELD,
}


def disposition_of(code: str) -> str:
    return DISPOSITIONS.get(code, REJECT)


def flag_column(code: str) -> str:
    return FLAG_PREFIX + code


def flag_codes(df: DataFrame) -> list[str]:
    return [c[len(FLAG_PREFIX):] for c in df.columns if c.startswith(FLAG_PREFIX)]


def with_issues(stg: DataFrame, rules: list[Rule]) -> DataFrame:
    """The staged rows plus one boolean flag column per rule.

    Flags are plain columns rather than an array filtered by a lambda: higher-order
    functions fall out of whole-stage code generation, and plain boolean columns
    keep the whole rule set in one generated projection with common
    subexpressions (the trimmed identifier, the extracted digits) computed once.
    """
    return stg.select("*", *[r.fails.alias(flag_column(r.reason_code)) for r in rules])


def has_reject(df: DataFrame) -> Column:
    flags = [F.col(flag_column(c)) for c in flag_codes(df) if disposition_of(c) == REJECT]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def has_reason(code: str) -> Column:
    return F.col(flag_column(code))


def accepted(flagged: DataFrame) -> DataFrame:
    """Rows without any reject_record issue; null_field issues survive."""
    return flagged.where(~has_reject(flagged))


def rejected(flagged: DataFrame) -> DataFrame:
    return flagged.where(has_reject(flagged))


def issue_rows(flagged: DataFrame, id_column: str) -> DataFrame:
    """(source_record_id, ingestion_run_id, reason_code, disposition), one row per issue."""
    tagged = [
        F.when(
            F.col(flag_column(c)),
            F.struct(F.lit(c).alias("reason_code"), F.lit(disposition_of(c)).alias("disposition")),
        )
        for c in flag_codes(flagged)
    ]
    return (
        flagged.select(F.col(id_column).alias("source_record_id"), "ingestion_run_id", F.explode(F.array(*tagged)).alias("i"))
        .where(F.col("i").isNotNull())
        .select("source_record_id", "ingestion_run_id", "i.reason_code", "i.disposition")
    )


def rule_rows(stg: DataFrame, id_column: str, rules: list[Rule]) -> DataFrame:
    """Audit of a single rule family: one row per failing row and rule."""
    return issue_rows(with_issues(stg, rules), id_column).drop("ingestion_run_id")


def with_detail(issues: DataFrame) -> DataFrame:
    """Attach the stored human wording for each reason code."""
    detail = F.create_map(*[x for kv in REASON_DETAILS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return issues.withColumn("reason_detail", detail[F.col("reason_code")])
