"""Builders of the normalized model: tokens, dimensions and bridges.

Dimension keys (authors, genres, publishers, readers) are unique ignoring case
and accents.  Each builder first reduces to distinct binary values with a hash
aggregate, then groups those by the collated key, so the collation-aware sort
only ever sees dimension-sized input.  Each group is labelled with its binary
smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.taxonomy import canonical_genre
from shelfwise.functions.text import ci, collapse_whitespace, is_blank
from shelfwise.operators.dedupe import different

MAX_AUTHOR_LENGTH = 500
MAX_GENRE_LENGTH = 255
MAX_PUBLISHER_LENGTH = 500


def _pieces(books: DataFrame, column: str) -> DataFrame:
    """(isbn10, piece) for every comma-separated piece of ``column``."""
    return books.where(F.col(column).isNotNull()).select(
        "isbn10", F.explode(F.split(F.col(column), ",", -1)).alias("piece")
    )


def author_tokens(eligible: DataFrame) -> DataFrame:
    """(isbn10, author_name, author_key): one row per book and author key.

    Splits on every comma, so ``Doe, Jane`` is two authors."""
    p = _pieces(eligible, "author_text").where(~is_blank("piece"))
    p = p.select("isbn10", collapse_whitespace("piece").alias("name")).where(
        F.char_length("name") <= MAX_AUTHOR_LENGTH
    )
    g = different(p).groupBy("isbn10", ci(F.lower("name")).alias("_k")).agg(F.min("name").alias("author_name"))
    return g.select("isbn10", "author_name", F.lower("author_name").alias("author_key"))


def genre_tokens(eligible: DataFrame) -> DataFrame:
    """(isbn10, genre_name): lower-case labels, one row per book and label."""
    p = _pieces(eligible, "genre_text").where(~is_blank("piece"))
    p = p.select("isbn10", F.lower(collapse_whitespace("piece")).alias("genre_name")).where(
        F.char_length("genre_name") <= MAX_GENRE_LENGTH
    )
    g = different(p).groupBy("isbn10", ci("genre_name").alias("_k")).agg(F.min("genre_name").alias("genre_name"))
    return g.select("isbn10", "genre_name")


def core_genres(tokens: DataFrame) -> DataFrame:
    """(genre_name, canonical_genre): every distinct label and its class."""
    labels = different(tokens.select("genre_name"))
    g = labels.groupBy(ci("genre_name").alias("_k")).agg(F.min("genre_name").alias("genre_name"))
    return g.select("genre_name", canonical_genre("genre_name").alias("canonical_genre"))


def _publisher_names(eligible: DataFrame) -> DataFrame:
    return (
        eligible.where(~is_blank("publisher_name"))
        .select("isbn10", collapse_whitespace("publisher_name").alias("name"))
        .where(~is_blank("name") & (F.char_length("name") <= MAX_PUBLISHER_LENGTH))
    )


def core_publishers(eligible: DataFrame) -> DataFrame:
    """(publisher_key, publisher_name); names are never split on commas."""
    names = different(_publisher_names(eligible).select("name"))
    g = names.groupBy(ci(F.lower("name")).alias("_k")).agg(F.min("name").alias("publisher_name"))
    return g.select(F.lower("publisher_name").alias("publisher_key"), "publisher_name")


def core_books(eligible: DataFrame, publishers: DataFrame) -> DataFrame:
    """One row per eligible ISBN with its publisher key (NULL on a miss)."""
    names = _publisher_names(eligible).select("isbn10", ci(F.lower("name")).alias("_k"))
    keys = publishers.select(ci("publisher_key").alias("_k"), "publisher_key")
    book_keys = names.join(keys, "_k").select("isbn10", "publisher_key")
    return eligible.join(book_keys, "isbn10", "left").select(
        "isbn10",
        "title",
        "description",
        "published_year",
        F.substring("language_code", 1, 10).alias("language_code"),
        "metadata_source",
        "publisher_key",
    )


def kept_winners(winners: DataFrame, books: DataFrame) -> DataFrame:
    """Winning ratings of books in the model."""
    return winners.join(books.select("isbn10"), "isbn10", "left_semi")


def core_readers(kept: DataFrame) -> DataFrame:
    """(source_user_id): one row per reader, ignoring case and accents."""
    spellings = different(kept.select("source_user_id"))
    return spellings.groupBy(ci("source_user_id").alias("_k")).agg(F.min("source_user_id").alias("source_user_id")).drop("_k")


def core_ratings(kept: DataFrame, readers: DataFrame) -> DataFrame:
    """The fact table: each kept rating under its reader's canonical spelling.

    Only the different spellings are compared ignoring case and accents, which is slow."""
    r = readers.select(ci("source_user_id").alias("_k"), F.col("source_user_id").alias("_reader"))
    spellings = kept.select("source_user_id").distinct().withColumn("_k", ci("source_user_id")).join(r, "_k").drop("_k")
    return kept.join(spellings, "source_user_id").select(
        "isbn10",
        F.col("_reader").alias("source_user_id"),
        "score",
        "review_time",
        "review_summary",
        "helpful_yes",
        "helpful_total",
        F.col("staging_rating_id").alias("source_staging_rating_id"),
    )


def core_authors(tokens: DataFrame) -> DataFrame:
    """(author_key, author_name) per author key over all books."""
    names = different(tokens.select("author_name"))
    g = names.groupBy(ci(F.lower("author_name")).alias("_k")).agg(F.min("author_name").alias("author_name"))
    return g.select(F.lower("author_name").alias("author_key"), "author_name")


def core_book_authors(tokens: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    t = tokens.join(books.select("isbn10"), "isbn10", "left_semi").select("isbn10", ci("author_key").alias("_k"))
    a = authors.select(ci("author_key").alias("_k"), "author_key")
    return t.join(a, "_k").select("isbn10", "author_key").distinct()


def core_book_genres(tokens: DataFrame, books: DataFrame, genres: DataFrame) -> DataFrame:
    t = tokens.join(books.select("isbn10"), "isbn10", "left_semi").select("isbn10", ci("genre_name").alias("_k"))
    g = genres.select(ci("genre_name").alias("_k"), "genre_name")
    return t.join(g, "_k").select("isbn10", "genre_name").distinct()
