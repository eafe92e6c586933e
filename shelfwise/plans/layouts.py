"""Serving layouts of the rating table: one copy clustered by book, one by reader.

Each copy is range-partitioned on its lead key and sorted within files by that
key and score, so Parquet min/max statistics let a lookup by book (or reader)
skip every file and row group that cannot hold it, and a score filter skips
most of the rest.  The other key ends the range key, so ranges can be cut within a
bestseller's most common score and its rows fill several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_rating_layouts(ratings: DataFrame, out_root: str, partitions: int | None = None) -> dict[str, str]:
    spark = ratings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = {"by_book": out_root.rstrip("/") + "/ratings_by_book", "by_reader": out_root.rstrip("/") + "/ratings_by_reader"}
    (
        ratings.repartitionByRange(n, "isbn10", "score", "source_user_id")
        .sortWithinPartitions("isbn10", "score")
        .write.mode("overwrite")
        .parquet(paths["by_book"])
    )
    (
        ratings.repartitionByRange(n, "source_user_id", "score", "isbn10")
        .sortWithinPartitions("source_user_id", "score")
        .write.mode("overwrite")
        .parquet(paths["by_reader"])
    )
    return paths
