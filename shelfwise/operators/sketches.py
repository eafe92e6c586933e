"""Approximate aggregates per canonical genre: distinct readers and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are mergeable sketches: each map task builds a
partial sketch per genre and only the sketches cross the shuffle, so memory per
genre stays constant however many ratings it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (error well under 5%).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _genre_ratings(canonical: DataFrame, ratings: DataFrame) -> DataFrame:
    return ratings.select("isbn10", "source_user_id", "score").join(canonical.select("isbn10", "canonical_genre"), "isbn10")


def approx_distinct_readers(canonical: DataFrame, ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return _genre_ratings(canonical, ratings).groupBy("canonical_genre").agg(
        F.approx_count_distinct("source_user_id", rsd).cast("double").alias("approx_readers")
    )


def approx_score_quantiles(canonical: DataFrame, ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        _genre_ratings(canonical, ratings)
        .groupBy("canonical_genre")
        .agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q"))
        .select(
            "canonical_genre",
            F.col("ratings").cast("bigint"),
            F.col("_q")[0].cast("decimal(2,1)").alias("median_score"),
            F.col("_q")[1].cast("decimal(2,1)").alias("p90_score"),
        )
    )
