"""The load-run log: one row per attempt to load one source file.

The log is append-only Parquet: every state change of a run (``loading``, then
``loaded`` or ``failed``) is a new event row, and the current state of a run is
its latest event.  ``current_runs`` turns the events back into one row per run
with the columns of ``load_runs``.  A load that stops midway keeps its
``loading`` event and is never read as loaded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.schemas import LOAD_RUNS_SCHEMA

EVENT_SCHEMA = T.StructType(
    list(LOAD_RUNS_SCHEMA.fields)
    + [T.StructField("rows_loaded", T.LongType(), True), T.StructField("event_seq", T.IntegerType(), False)]
)


ROWS_PER_RUN = 1 << 44


def first_row_id(run_id: int) -> int:
    """Where the row ids of a run begin.  Runs have separate ranges, so loads and streams can
    go on side by side without ever giving an id twice."""
    return run_id * ROWS_PER_RUN


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_events(events: DataFrame) -> DataFrame:
    """One row per run with the columns of ``load_runs``, from an event log or such a table."""
    if "event_seq" not in events.columns:
        return events
    latest = events.groupBy("ingestion_run_id").agg(F.max("event_seq").alias("event_seq"))
    return events.join(latest, ["ingestion_run_id", "event_seq"]).select(*LOAD_RUNS_SCHEMA.fieldNames())


class RunLog:
    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        """``path`` holds the event log; ``seed`` is an existing ``load_runs``
        table whose runs count as already logged (their ids are never reused)."""
        self.spark = spark
        self.path = path
        self.seed = seed

    def events(self) -> DataFrame:
        if _exists(self.spark, self.path):
            return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], EVENT_SCHEMA)

    def current_runs(self) -> DataFrame:
        logged = latest_events(self.events())
        if self.seed is not None:
            logged = self.seed.select(*LOAD_RUNS_SCHEMA.fieldNames()).join(
                logged.select("ingestion_run_id"), "ingestion_run_id", "left_anti"
            ).unionByName(logged)
        return logged

    def next_run_id(self) -> int:
        m = self.current_runs().agg(F.max("ingestion_run_id").alias("m")).first()["m"]
        return int(m or 0) + 1

    def _append(self, row: dict) -> None:
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def open_run(self, source_name: str, source_file: str, source_sha256: str | None = None) -> tuple[int, _dt.datetime]:
        run_id = self.next_run_id()
        started = _dt.datetime.now()
        self._append(
            {
                "ingestion_run_id": run_id,
                "source_name": source_name,
                "source_file": source_file,
                "source_sha256": source_sha256,
                "started_at": started,
                "finished_at": None,
                "status": "loading",
                "error_message": None,
                "rows_loaded": None,
                "event_seq": 0,
            }
        )
        return run_id, started

    def close_run(self, run_id: int, source_name: str, source_file: str, started: _dt.datetime, status: str,
                  rows_loaded: int | None = None, error_message: str | None = None) -> None:
        self._append(
            {
                "ingestion_run_id": run_id,
                "source_name": source_name,
                "source_file": source_file,
                "source_sha256": None,
                "started_at": started,
                "finished_at": _dt.datetime.now(),
                "status": status,
                "error_message": None if error_message is None else error_message[:1000],
                "rows_loaded": rows_loaded,
                "event_seq": 1,
            }
        )
