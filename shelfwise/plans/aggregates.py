"""Per-book rating aggregates as a stored table that follows the published model.

Layout under a store folder: ``versions/<n>/aggregates`` and ``versions/<n>/changes`` hold one
update each, and ``switches`` gets a row once both are written.  Readers use the version of the
latest switch, so an update that stops midway leaves the previous aggregates readable.  One
writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.serving import book_rating_stats
from shelfwise.plans.refresh import Warehouse
from shelfwise.sources.run_log import _exists

AGGREGATES = "isbn10 string, title string, rating_count bigint, average_score decimal(4,2)"
SWITCHES = "number bigint, version string, refresh_id bigint"


def aggregate_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per book whose aggregates differ between two tables of them."""
    a = old.select("isbn10", F.struct("title", "rating_count", "average_score").alias("old"))
    b = new.select("isbn10", F.struct("title", "rating_count", "average_score").alias("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    return a.join(b, "isbn10", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "isbn10", change.alias("change"),
        F.col("old.rating_count").alias("old_rating_count"), F.col("old.average_score").alias("old_average_score"),
        F.col("new.rating_count").alias("rating_count"), F.col("new.average_score").alias("average_score"),
    )


class AggregateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self):
        path = f"{self.root}/switches"
        if not _exists(self.spark, path):
            return None
        return self.spark.read.schema(SWITCHES).parquet(path).orderBy(F.col("number").desc()).first()

    def aggregates(self) -> DataFrame:
        """The current aggregates; empty before the first update."""
        latest = self._latest()
        if latest is None:
            return self.spark.createDataFrame([], AGGREGATES)
        return self.spark.read.schema(AGGREGATES).parquet(f"{self.root}/versions/{latest['version']}/aggregates")

    def update(self, warehouse: Warehouse, refresh_id: int | None = None) -> DataFrame:
        """Bring the table to a published snapshot, by default the latest, and return what changed.

        Repeating an update returns no rows and leaves the stored version as it is."""
        refresh_id = warehouse.latest_succeeded() if refresh_id is None else refresh_id
        core = warehouse.core(refresh_id)
        latest = self._latest()
        version = uuid.uuid4().hex
        folder = f"{self.root}/versions/{version}"
        book_rating_stats(core["core_books"], core["core_ratings"]).write.parquet(f"{folder}/aggregates")
        aggregate_changes(self.aggregates(), self.spark.read.schema(AGGREGATES).parquet(f"{folder}/aggregates")).write.parquet(f"{folder}/changes")
        changes = self.spark.read.parquet(f"{folder}/changes")
        if latest is None or not changes.isEmpty():
            number = 1 if latest is None else latest["number"] + 1
            self.spark.createDataFrame([(number, version, refresh_id)], SWITCHES).coalesce(1).write.mode("append").parquet(f"{self.root}/switches")
        return changes
