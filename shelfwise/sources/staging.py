"""Reading the staging layer: the run log and the three staged sources.

A staging root holds ``load_runs`` and one table per source, each either a
single Parquet file (``<name>.parquet``) or a directory partitioned by
``ingestion_run_id``.  Readers filter by run id first so Parquet statistics and
partition pruning skip other runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.run_log import _exists, latest_events
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS, SourceSpec


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """``<root>/<name>.parquet`` if it exists on the root's file system, else ``<root>/<name>``.
    A table whose loads were all empty has no file and needs its schema."""
    path = f"{root.rstrip('/')}/{name}"
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}.parquet" if _exists(spark, f"{path}.parquet") else path)


@dataclass
class Staging:
    """The staging tables under one root folder."""

    spark: SparkSession
    root: str

    def load_runs(self) -> DataFrame:
        """One row per run; a log of load events is reduced to each run's latest."""
        return latest_events(read_table(self.spark, self.root, "load_runs"))

    def staged(self, spec: SourceSpec, run_id: int | None = None) -> DataFrame:
        df = read_table(self.spark, self.root, spec.table, spec.staged_schema()).select(*spec.staged_schema().fieldNames())
        if run_id is not None:
            df = df.where(F.col("ingestion_run_id") == F.lit(run_id))
        return df

    def ratings(self, run_id: int | None = None) -> DataFrame:
        return self.staged(RATINGS, run_id)

    def amazon_books(self, run_id: int | None = None) -> DataFrame:
        return self.staged(AMAZON_BOOKS, run_id)

    def bx_books(self, run_id: int | None = None) -> DataFrame:
        return self.staged(BX_BOOKS, run_id)
