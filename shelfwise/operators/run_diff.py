"""Difference of two ratings runs at the level of kept (winning) ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import ci
from shelfwise.operators import audit, cleaning


def ratings_run_diff(staged_two_runs: DataFrame, old_run: int, new_run: int) -> DataFrame:
    """(isbn10, source_user_id, change, old_score, new_score) for every reader-book
    pair added, removed or rescored from ``old_run`` to ``new_run``.

    Both runs are validated and deduplicated in one pass: the rows are
    partitioned once by (isbn10, reader), which serves the per-run ranking and
    the final per-pair aggregate without a second shuffle."""
    flagged = audit.with_issues(staged_two_runs, audit.rating_rules())
    typed = cleaning.type_ratings(audit.accepted(flagged)).withColumn("_k", ci("source_user_id"))
    typed = typed.repartition("isbn10", "_k")
    w = Window.partitionBy("ingestion_run_id", "isbn10", "_k").orderBy(
        F.col("review_time").desc_nulls_last(), F.col("staging_rating_id").desc()
    )
    winners = typed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    pairs = winners.groupBy("isbn10", "_k").agg(
        F.min("source_user_id").alias("source_user_id"),
        F.max(F.when(F.col("ingestion_run_id") == F.lit(old_run), F.col("score"))).alias("old_score"),
        F.max(F.when(F.col("ingestion_run_id") == F.lit(new_run), F.col("score"))).alias("new_score"),
        F.max((F.col("ingestion_run_id") == F.lit(old_run)).cast("int")).alias("_in_old"),
        F.max((F.col("ingestion_run_id") == F.lit(new_run)).cast("int")).alias("_in_new"),
    )
    change = (
        F.when((F.col("_in_old") == 1) & (F.col("_in_new") == 0), F.lit("removed"))
        .when((F.col("_in_old") == 0) & (F.col("_in_new") == 1), F.lit("added"))
        .when(F.col("old_score") != F.col("new_score"), F.lit("changed"))
    )
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "isbn10", "source_user_id", "change", "old_score", "new_score"
    )
