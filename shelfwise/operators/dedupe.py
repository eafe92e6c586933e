"""Keep-one-per-key operators: rating deduplication and best metadata rows.

Both are top-1-per-group rankings.  Catalyst turns ``row_number() == 1`` into a
``WindowGroupLimit`` that also runs before the shuffle, so each map task already
drops most losers of the metadata rankings.  Rating groups are (book, reader)
pairs, which stay small even for the bestseller and the heaviest reviewer, so
the hash partitioning on both keys spreads skewed books and readers alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import ci

RANK = "_rank"


def different(rows: DataFrame) -> DataFrame:
    """The different rows, to be grouped ignoring case and accents.

    Spark leaves ``distinct()`` out where repeats don't change the groups' results.  Every row
    would then be sorted by the slow comparison, so here the rows are counted too."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_times")).where("_times > 0").drop("_times")


def one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a single spelling in ``column`` of values that are equal ignoring case and accents.

    Only the different values are compared that way, which is slow."""
    groups = different(rows.select(F.col(column).alias("_spelling"))).groupBy(ci("_spelling").alias("_k")).agg(F.collect_list("_spelling").alias("_all"))
    respelled = groups.where(F.size("_all") > 1).select(F.explode("_all").alias(column), F.array_min("_all").alias("_one"))
    return rows.join(respelled, column, "left").withColumn(column, F.coalesce("_one", column)).drop("_one")


def rank_ratings(typed: DataFrame) -> DataFrame:
    """Typed ratings with their rank inside (isbn10, reader): 1 is the winner.

    Readers compare ignoring case and accents.  The latest review date wins, any
    date beating NULL, then the highest staging row id.
    """
    w = Window.partitionBy("isbn10", ci("source_user_id")).orderBy(
        F.col("review_time").desc_nulls_last(), F.col("staging_rating_id").desc()
    )
    return typed.withColumn(RANK, F.row_number().over(w))


def split_ranked(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winners, losers) of a ranked frame; the rank column is dropped."""
    return ranked.where(F.col(RANK) == 1).drop(RANK), ranked.where(F.col(RANK) > 1).drop(RANK)


def best_row_per_key(df: DataFrame, key: str, id_column: str, score: str = "completeness") -> DataFrame:
    """The row with the highest ``score`` per key, then the highest row id."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(id_column).desc())
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK, score)
