"""Files in, published model out: three loads and one refresh as a single unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.runs import SelectedRuns
from shelfwise.plans.curation import DEFAULT_AS_OF_YEAR
from shelfwise.plans.refresh import Warehouse, refresh_core
from shelfwise.sources.csv_stage import stage_csv
from shelfwise.sources.run_log import RunLog
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS

SOURCES = {spec.source_name: spec for spec in (RATINGS, AMAZON_BOOKS, BX_BOOKS)}


def load_and_refresh(spark: SparkSession, files: dict[str, str], staging_root: str, warehouse_root: str, as_of_year: int = DEFAULT_AS_OF_YEAR, earlier_runs: DataFrame | None = None) -> DataFrame:
    """(source_name, ingestion_run_id, status, rows_loaded, rows_rejected), one row per source.

    ``files`` names the CSV file or folder of each of the three sources.  Each becomes a new
    run in the load log ``<staging_root>/load_runs``, whose ids are above those of
    ``earlier_runs`` too.  The refresh reads exactly these runs, whatever else is staged.  If a
    load fails, its run is logged as failed, the error is raised and no refresh starts; if the
    refresh fails, that is raised.  Either way the published model stays as it was."""
    if set(files) != set(SOURCES):
        raise ValueError(f"files are needed for exactly these sources: {sorted(SOURCES)}")
    log = RunLog(spark, f"{staging_root}/load_runs", seed=earlier_runs)
    runs = {source: stage_csv(spark, spec, files[source], f"{staging_root}/{spec.table}", log)[0] for source, spec in SOURCES.items()}
    chosen = SelectedRuns(*(runs[source] for source in SOURCES))
    outcome = refresh_core(spark, staging_root, warehouse_root, runs=chosen, as_of_year=as_of_year).first()
    if outcome["status"] != "succeeded":
        raise RuntimeError(f"the files are loaded as runs {chosen.ids()}, but the refresh failed: {outcome['error_message']}")
    rejected = Warehouse(spark, warehouse_root).run_rejections().select("ingestion_run_id", "rows_rejected")
    loaded = log.events().where("status = 'loaded'").select("source_name", "ingestion_run_id", "status", "rows_loaded")
    return loaded.where(loaded["ingestion_run_id"].isin(chosen.ids())).join(rejected, "ingestion_run_id").select("source_name", "ingestion_run_id", "status", "rows_loaded", "rows_rejected")
