"""Merge the three sources into one candidate book per rated ISBN, then gate it.

All inputs here are book-sized (one row per ISBN), except the winners, which are
first reduced to their distinct ISBNs by a partial aggregate.  The title gate
joins the book-sized ineligible set back to the winners; AQE broadcasts that
side at run time when it is small and falls back to a sort-merge join when not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_blank
from shelfwise.sources.schemas import REJECT

MAX_TITLE_LENGTH = 500

RESOLVED_COLUMNS = [
    "isbn10",
    "title",
    "description",
    "author_text",
    "publisher_name",
    "genre_text",
    "published_year",
    "language_code",
    "metadata_source",
]


def resolve_books(winners: DataFrame, modal: DataFrame, amazon: DataFrame, bx: DataFrame) -> DataFrame:
    """One record per rated ISBN; the first non-NULL source wins per field.

    title: modal ratings title, Amazon, BX.  description: Amazon.  author and
    publisher: Amazon, BX.  genre and year: BX, Amazon.  language: BX.
    ``metadata_source`` tells which catalogs matched, not which fields won.
    """
    rated = winners.select("isbn10").distinct()
    a = amazon.select(
        "isbn10",
        F.lit(True).alias("a_hit"),
        F.col("title").alias("a_title"),
        F.col("description").alias("a_description"),
        F.col("author_text").alias("a_author"),
        F.col("publisher_name").alias("a_publisher"),
        F.col("genre_text").alias("a_genre"),
        F.col("published_year").alias("a_year"),
    )
    b = bx.select(
        "isbn10",
        F.lit(True).alias("b_hit"),
        F.col("title").alias("b_title"),
        F.col("author_text").alias("b_author"),
        F.col("publisher_name").alias("b_publisher"),
        F.col("genre_text").alias("b_genre"),
        F.col("published_year").alias("b_year"),
        F.col("language_code").alias("b_language"),
    )
    m = modal.select("isbn10", F.col("title").alias("m_title"))
    j = rated.join(m, "isbn10", "left").join(a, "isbn10", "left").join(b, "isbn10", "left")
    a_hit, b_hit = F.col("a_hit").isNotNull(), F.col("b_hit").isNotNull()
    source = (
        F.when(a_hit & b_hit, F.lit("combined"))
        .when(a_hit, F.lit("amazon_metadata"))
        .when(b_hit, F.lit("bx_metadata"))
        .otherwise(F.lit("ratings"))
    )
    return j.select(
        "isbn10",
        F.coalesce("m_title", "a_title", "b_title").alias("title"),
        F.col("a_description").alias("description"),
        F.coalesce("a_author", "b_author").alias("author_text"),
        F.coalesce("a_publisher", "b_publisher").alias("publisher_name"),
        F.coalesce("b_genre", "a_genre").alias("genre_text"),
        F.coalesce("b_year", "a_year").alias("published_year"),
        F.col("b_language").alias("language_code"),
        source.alias("metadata_source"),
    )


def title_problem(title: str = "title", max_len: int = MAX_TITLE_LENGTH):
    """missing_book_title, title_too_long, or NULL for an eligible title."""
    return F.when(is_blank(title), F.lit("missing_book_title")).when(
        F.char_length(F.col(title)) > max_len, F.lit("title_too_long")
    )


def eligible_books(resolved: DataFrame) -> DataFrame:
    return resolved.where(title_problem().isNull())


def title_gate_issues(resolved: DataFrame, winners: DataFrame) -> DataFrame:
    """(source_record_id, isbn10, reason_code, disposition) for every winning
    rating of a book whose resolved title is blank or too long."""
    bad = resolved.select("isbn10", title_problem().alias("reason_code")).where(F.col("reason_code").isNotNull())
    return winners.select("staging_rating_id", "ingestion_run_id", "isbn10").join(bad, "isbn10").select(
        F.col("staging_rating_id").alias("source_record_id"),
        "ingestion_run_id",
        "isbn10",
        "reason_code",
        F.lit(REJECT).alias("disposition"),
    )
