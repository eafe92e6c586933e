"""Typing of accepted staged rows: trim, null blanks, cast through guarded forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import normalized_identifier
from shelfwise.functions.text import clean_text, is_blank, trim_spaces
from shelfwise.functions.values import published_year_value, typed_count, typed_review_date, typed_score
from shelfwise.operators.audit import has_reason

TYPED_RATING_COLUMNS = [
    "staging_rating_id",
    "isbn10",
    "title",
    "source_user_id",
    "score",
    "review_time",
    "review_summary",
    "helpful_yes",
    "helpful_total",
]


def type_ratings(accepted_ratings: DataFrame) -> DataFrame:
    """Typed rating rows; both helpful counts are NULL when the row has an
    ``invalid_helpfulness`` issue, otherwise each is NULL only when blank."""
    helpful_bad = has_reason("invalid_helpfulness")
    return accepted_ratings.select(
        "staging_rating_id",
        "ingestion_run_id",
        normalized_identifier("identifier_raw").alias("isbn10"),
        clean_text("title_raw").alias("title"),
        trim_spaces("user_id_raw").alias("source_user_id"),
        typed_score("score_raw").alias("score"),
        typed_review_date("review_time_raw").alias("review_time"),
        clean_text("review_summary_raw").alias("review_summary"),
        F.when(~helpful_bad, typed_count("helpful_yes_raw")).alias("helpful_yes"),
        F.when(~helpful_bad, typed_count("helpful_total_raw")).alias("helpful_total"),
    )


def _nonblank_count(cols: list[str]):
    return sum((F.when(is_blank(c), 0).otherwise(1) for c in cols), F.lit(0))


def type_bx_books(accepted_bx: DataFrame, as_of_year: int) -> DataFrame:
    """Typed ISBN-keyed metadata with its completeness over title, author,
    publisher and genre (year and language do not count)."""
    return accepted_bx.select(
        normalized_identifier("identifier_raw").alias("isbn10"),
        "staging_bx_book_id",
        clean_text("title_raw").alias("title"),
        clean_text("author_raw").alias("author_text"),
        clean_text("publisher_raw").alias("publisher_name"),
        clean_text("genre_raw").alias("genre_text"),
        published_year_value("published_year_raw", True, as_of_year).alias("published_year"),
        F.lower(clean_text("language_raw")).alias("language_code"),
        _nonblank_count(["title_raw", "author_raw", "publisher_raw", "genre_raw"]).alias("completeness"),
    )


def type_amazon_books(linked_amazon: DataFrame, as_of_year: int) -> DataFrame:
    """Typed title-keyed metadata of linked rows with its completeness over
    description, author, publisher and genre (title and year do not count)."""
    return linked_amazon.select(
        "isbn10",
        "staging_amazon_book_id",
        clean_text("title_raw").alias("title"),
        clean_text("description_raw").alias("description"),
        clean_text("author_raw").alias("author_text"),
        clean_text("publisher_raw").alias("publisher_name"),
        clean_text("genre_raw").alias("genre_text"),
        published_year_value("published_year_raw", False, as_of_year).alias("published_year"),
        _nonblank_count(["description_raw", "author_raw", "publisher_raw", "genre_raw"]).alias("completeness"),
    )
