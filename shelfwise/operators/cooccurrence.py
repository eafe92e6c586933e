"""Co-occurrence: which books a seed book's fans also rated highly.

The single-seed query is two semi-joins and one aggregate: positive ratings of
the seed give the seed readers; positive ratings by those readers of other
books are counted per book.  No pair of ratings is ever formed, so a seed with
tens of thousands of readers costs one pass over the positive ratings; the
seed-reader set is broadcast by AQE when small and shuffled when not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.values import mean_2dp, score_tenths


def positive_ratings(ratings: DataFrame, positive: float = 4.0) -> DataFrame:
    return ratings.where(F.col("score") >= F.lit(Decimal(str(positive))).cast(ratings.schema["score"].dataType)).select("isbn10", "source_user_id", "score")


def seed_frame(ratings: DataFrame, seed: str | DataFrame) -> DataFrame:
    """A one-row (isbn10) frame for a seed given as text or as a frame."""
    if isinstance(seed, DataFrame):
        return seed.select("isbn10")
    return ratings.sparkSession.createDataFrame([(seed,)], "isbn10 string")


def cooccurrence_scores(
    ratings: DataFrame, seed: str | DataFrame, positive: float = 4.0, min_shared: int = 5
) -> DataFrame:
    """(isbn10, shared_positive_readers, average_candidate_score) for one seed.

    ``seed`` is an ISBN or a one-row frame of it (broadcast: its size is one row).
    An unknown seed, or one without positive readers, gives no rows."""
    pos = positive_ratings(ratings, positive)
    s = F.broadcast(seed_frame(ratings, seed))
    seed_readers = pos.join(s, "isbn10", "left_semi").select("source_user_id").distinct()
    shared = pos.join(s, "isbn10", "left_anti").join(seed_readers, "source_user_id", "left_semi")
    # (isbn10, source_user_id) is the key of the rating table, so counting rows
    # counts distinct readers: one partial aggregate, no extra distinct shuffle.
    return (
        shared.groupBy("isbn10")
        .agg(F.count(F.lit(1)).alias("shared_positive_readers"), F.sum(score_tenths("score")).alias("_t"))
        .where(F.col("shared_positive_readers") >= F.lit(min_shared))
        .select(
            "isbn10",
            "shared_positive_readers",
            mean_2dp(F.col("_t"), F.col("shared_positive_readers")).alias("average_candidate_score"),
        )
    )


def rank_candidates(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` by shared readers desc, rounded average desc, isbn10 asc, with
    position.  The limit runs first (a top-k per map task, then a merge), so the
    numbering window sees at most ``k`` rows."""
    order = [F.col("shared_positive_readers").desc(), F.col("average_candidate_score").desc(), F.col("isbn10").asc()]
    top = scores.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def canonical_genre_lists(canonical: DataFrame) -> DataFrame:
    """(isbn10, canonical_genres): distinct classes sorted and joined by ', '."""
    return canonical.groupBy("isbn10").agg(
        F.array_join(F.array_sort(F.collect_set("canonical_genre")), ", ").alias("canonical_genres")
    )


def top_cooccurring_books(
    ratings: DataFrame,
    books: DataFrame,
    canonical: DataFrame,
    seed: str | DataFrame,
    positive: float = 4.0,
    min_shared: int = 5,
    k: int = 10,
) -> DataFrame:
    top = rank_candidates(cooccurrence_scores(ratings, seed, positive, min_shared), k)
    genres = canonical.join(top.select("isbn10"), "isbn10", "left_semi")
    return (
        top.join(books.select("isbn10", "title"), "isbn10", "left")
        .join(canonical_genre_lists(genres), "isbn10", "left")
        .select("position", "isbn10", "title", "shared_positive_readers", "average_candidate_score", "canonical_genres")
        .orderBy("position")
    )


def most_rated_book(ratings: DataFrame, positive: float = 4.0) -> DataFrame:
    """(isbn10) of the book with the most positive ratings, smallest ISBN on ties:
    the most skewed seed, used as the default."""
    return (
        positive_ratings(ratings, positive)
        .groupBy("isbn10")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("isbn10").asc())
        .limit(1)
        .select("isbn10")
    )
