"""Serving views and rating summaries over the published model.

Summaries aggregate the rating fact table first (a partial aggregate per map
task, so the bestseller's rows collapse before the shuffle) and only then join
the small per-key results to the dimensions.  Averages are exact: scores are
summed as integer tenths and rounded half-up once (``mean_2dp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.values import mean_2dp, score_tenths

METADATA_SOURCES = ("combined", "amazon_metadata", "bx_metadata", "ratings")


def book_canonical_genres(books: DataFrame, book_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """(isbn10, title, canonical_genre), one row per book and class."""
    classes = book_genres.join(genres, "genre_name").select("isbn10", "canonical_genre").distinct()
    return classes.join(books.select("isbn10", "title"), "isbn10").select("isbn10", "title", "canonical_genre")


def rating_sums(ratings: DataFrame, key: str = "isbn10") -> DataFrame:
    """(key, n, tenths): rating count and score sum per key."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score_tenths("score")).alias("tenths")
    )


def book_rating_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every book with its rating count and exact 2-place average (0 and NULL when unrated)."""
    s = rating_sums(ratings)
    return books.select("isbn10", "title").join(s, "isbn10", "left").select(
        "isbn10",
        "title",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rating_count"),
        mean_2dp(F.col("tenths"), F.col("n")).alias("average_score"),
    )


def _group_stats(members: DataFrame, group_cols: list[str], ratings: DataFrame) -> DataFrame:
    """Books, ratings and exact average per group of a (group..., isbn10) membership."""
    per_book = rating_sums(ratings)
    m = members.select(*group_cols, "isbn10").distinct().join(per_book, "isbn10", "left")
    return m.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("books"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("tenths").alias("_tenths"),
    ).withColumn("average_score", mean_2dp(F.col("_tenths"), F.col("ratings"))).drop("_tenths")


def genre_rating_stats(canonical: DataFrame, ratings: DataFrame) -> DataFrame:
    return _group_stats(canonical, ["canonical_genre"], ratings)


def publisher_rating_stats(books: DataFrame, publishers: DataFrame, ratings: DataFrame) -> DataFrame:
    members = books.where(F.col("publisher_key").isNotNull()).select("publisher_key", "isbn10")
    stats = _group_stats(members, ["publisher_key"], ratings)
    return stats.join(publishers, "publisher_key").select(
        "publisher_key", "publisher_name", "books", "ratings", "average_score"
    )


def author_rating_stats(authors: DataFrame, book_authors: DataFrame, ratings: DataFrame) -> DataFrame:
    stats = _group_stats(book_authors, ["author_key"], ratings)
    return authors.join(stats, "author_key", "left").select(
        "author_key",
        "author_name",
        F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        "average_score",
    )


def reader_rating_profile(readers: DataFrame, ratings: DataFrame, positive: float = 4.0) -> DataFrame:
    """Per reader: ratings, positive ratings, exact average and active period."""
    per_reader = ratings.groupBy("source_user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_if(F.col("score") >= F.lit(positive)).alias("positive_count"),
        F.sum(score_tenths("score")).alias("_tenths"),
        F.min("review_time").alias("first_review"),
        F.max("review_time").alias("last_review"),
    )
    return readers.join(per_reader, "source_user_id", "left").select(
        "source_user_id",
        F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count"),
        F.coalesce("positive_count", F.lit(0)).cast("bigint").alias("positive_count"),
        mean_2dp(F.col("_tenths"), F.col("rating_count")).alias("average_score"),
        "first_review",
        "last_review",
    )


def metadata_source_mix(books: DataFrame) -> DataFrame:
    """Exactly four rows, zeros included: core books per metadata source."""
    spark = books.sparkSession
    values = spark.createDataFrame([(v,) for v in METADATA_SOURCES], "metadata_source string")
    counts = books.groupBy("metadata_source").agg(F.count(F.lit(1)).alias("books"))
    return values.join(F.broadcast(counts), "metadata_source", "left").select(
        "metadata_source", F.coalesce("books", F.lit(0)).cast("bigint").alias("books")
    )
