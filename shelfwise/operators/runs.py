"""Run selection: which staging run of each source a refresh reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS

REQUIRED_SOURCES = (RATINGS.source_name, AMAZON_BOOKS.source_name, BX_BOOKS.source_name)


class RunSelectionError(ValueError):
    """A required run is missing, not loaded, or of another source."""


@dataclass(frozen=True)
class SelectedRuns:
    ratings: int
    amazon: int
    bx: int

    def as_dict(self) -> dict[str, int]:
        return {
            RATINGS.source_name: self.ratings,
            AMAZON_BOOKS.source_name: self.amazon,
            BX_BOOKS.source_name: self.bx,
        }

    def ids(self) -> list[int]:
        return [self.ratings, self.amazon, self.bx]


def latest_loaded_runs(load_runs: DataFrame) -> DataFrame:
    """(source_name, ingestion_run_id): the newest ``loaded`` run of each source.

    Runs still ``loading`` or ``failed`` never count, however new.
    """
    return (
        load_runs.where(F.col("status") == F.lit("loaded"))
        .where(F.col("source_name").isin(*REQUIRED_SOURCES))
        .groupBy("source_name")
        .agg(F.max("ingestion_run_id").alias("ingestion_run_id"))
    )


def previous_runs(load_runs: DataFrame) -> SelectedRuns:
    """Of each source the loaded run before the newest one, or the newest if it is the only one."""
    loaded = load_runs.where((F.col("status") == F.lit("loaded")) & F.col("source_name").isin(*REQUIRED_SOURCES))
    newest = loaded.groupBy("source_name").agg(F.max("ingestion_run_id").alias("newest"))
    older = F.max(F.when(F.col("ingestion_run_id") < F.col("newest"), F.col("ingestion_run_id")))
    found = {r["source_name"]: r["run"] for r in loaded.join(newest, "source_name").groupBy("source_name", "newest").agg(F.coalesce(older, "newest").alias("run")).collect()}
    return select_runs(load_runs, SelectedRuns(*(found.get(s) for s in REQUIRED_SOURCES)) if len(found) == len(REQUIRED_SOURCES) else None)


def select_runs(load_runs: DataFrame, explicit: SelectedRuns | None = None) -> SelectedRuns:
    """Resolve the three run ids on the driver (the run log has one row per load).

    With ``explicit`` ids, each must exist, be loaded and belong to its source.
    """
    if explicit is None:
        found = {r["source_name"]: r["ingestion_run_id"] for r in latest_loaded_runs(load_runs).collect()}
        missing = [s for s in REQUIRED_SOURCES if s not in found]
        if missing:
            raise RunSelectionError("no loaded run for source(s): " + ", ".join(missing))
        return SelectedRuns(found[RATINGS.source_name], found[AMAZON_BOOKS.source_name], found[BX_BOOKS.source_name])
    wanted = explicit.as_dict()
    rows = {
        r["ingestion_run_id"]: r
        for r in load_runs.where(F.col("ingestion_run_id").isin(*wanted.values()))
        .select("ingestion_run_id", "source_name", "status")
        .collect()
    }
    for source, run_id in wanted.items():
        row = rows.get(run_id)
        if row is None:
            raise RunSelectionError(f"run {run_id} for {source} does not exist")
        if row["source_name"] != source:
            raise RunSelectionError(f"run {run_id} belongs to {row['source_name']}, not {source}")
        if row["status"] != "loaded":
            raise RunSelectionError(f"run {run_id} for {source} is {row['status']}, not loaded")
    return explicit
