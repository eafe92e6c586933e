"""Quarantine: set aside rejected raw rows, byte for byte, with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import RATINGS, REJECT


def quarantine_ratings(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged rating rows with at least one reject_record issue in the ledger.

    ``reasons`` holds the row's distinct codes of any disposition, sorted.  The
    per-record reason lists are reduced by a partial aggregate before the join,
    so only one small row per rejected record crosses the shuffle."""
    mine = ledger.where(F.col("source_table") == F.lit(RATINGS.ledger_table))
    per_record = mine.groupBy(F.col("source_record_id").alias(RATINGS.id_column)).agg(
        F.array_sort(F.collect_set("reason_code")).alias("reasons"),
        F.max((F.col("disposition") == F.lit(REJECT)).cast("int")).alias("_rejected"),
    ).where(F.col("_rejected") == 1)
    return staged.join(per_record, RATINGS.id_column).select(RATINGS.id_column, *RATINGS.fields, "reasons")
