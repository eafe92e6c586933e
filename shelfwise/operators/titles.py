"""Title operators: the title-to-ISBN map, title linking and modal titles.

Titles are trimmed and compared ignoring case and accents; inner spacing,
punctuation and suffixes still make a different title.  All joins and groupings
here are on collated keys, which Spark hashes collation-aware.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.isbn import is_valid_isbn10, normalized_identifier
from shelfwise.functions.text import ci, is_blank, trim_spaces
from shelfwise.operators.dedupe import different


def title_identifier_map(staged_ratings: DataFrame) -> DataFrame:
    """(title_key, isbn10, identifier_count) per title group of the run.

    Every staged row with a valid ISBN-10 and a nonblank title counts, including
    rows rejected for their score, user, date or as duplicates.
    """
    rows = staged_ratings.where(is_valid_isbn10("identifier_raw") & ~is_blank("title_raw")).select(
        trim_spaces("title_raw").alias("title"), normalized_identifier("identifier_raw").alias("isbn10")
    )
    # Reduce to distinct binary (title, isbn) first: the collated grouping below
    # sorts, and this map-side reduction keeps that sort at catalog size.
    return different(rows).groupBy(ci("title").alias("_k")).agg(
        F.min("title").alias("title_key"),
        F.min("isbn10").alias("isbn10"),
        F.count_distinct("isbn10").alias("identifier_count"),
    ).drop("_k")


def link_amazon_titles(staged_amazon: DataFrame, title_map: DataFrame) -> DataFrame:
    """Staged Amazon rows with a nonblank title and their link outcome:
    ``linked`` (isbn10 set), ``ambiguous_title_mapping`` or ``unmatched_title``."""
    amazon = staged_amazon.where(~is_blank("title_raw")).withColumn("_k", ci(trim_spaces("title_raw")))
    entries = title_map.select(ci("title_key").alias("_k"), F.col("isbn10").alias("_isbn"), "identifier_count")
    joined = amazon.join(entries, "_k", "left")
    outcome = (
        F.when(F.col("identifier_count").isNull(), F.lit("unmatched_title"))
        .when(F.col("identifier_count") == 1, F.lit("linked"))
        .otherwise(F.lit("ambiguous_title_mapping"))
    )
    return joined.withColumn("outcome", outcome).withColumn(
        "isbn10", F.when(F.col("outcome") == "linked", F.col("_isbn"))
    ).drop("_k", "_isbn", "identifier_count")


def title_counts(winners: DataFrame) -> DataFrame:
    """(isbn10, title, n): rows per title group of each ISBN; shown spelling is the
    binary smallest.  Aggregating first keeps the bestseller's rows out of the
    ranking window below."""
    return (
        winners.where(F.col("title").isNotNull())
        .groupBy("isbn10", ci("title").alias("_k"))
        .agg(F.min("title").alias("title"), F.count(F.lit(1)).alias("n"))
        .drop("_k")
    )


def modal_titles(counts: DataFrame) -> DataFrame:
    """(isbn10, title): the most frequent title; ties go to the first in
    case- and accent-insensitive order."""
    w = Window.partitionBy("isbn10").orderBy(F.col("n").desc(), ci("title").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("isbn10", "title")


def title_conflicts(counts: DataFrame) -> DataFrame:
    """ISBNs whose deduplicated ratings carry two or more distinct titles."""
    return (
        counts.groupBy("isbn10")
        .agg(
            F.count(F.lit(1)).alias("distinct_titles"),
            F.sum("n").alias("titled_ratings"),
            F.max("n").alias("_modal"),
        )
        .where(F.col("distinct_titles") >= 2)
        .select(
            "isbn10",
            "distinct_titles",
            F.col("titled_ratings").cast("bigint").alias("titled_ratings"),
            (F.col("_modal") / F.col("titled_ratings")).cast("double").alias("modal_share"),
        )
    )
