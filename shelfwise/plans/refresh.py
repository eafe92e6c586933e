"""Publishing a refresh: staging runs in, one new model snapshot out.

Storage layout under a warehouse folder (all plain Parquet):

- ``refresh_log/``: append-only events, one row per state change of a refresh
  (``running``, then ``succeeded`` or ``failed``).  The latest event per
  refresh is its state.
- ``snapshots/<refresh_id>/<table>/``: the eight model tables of one refresh,
  and ``rejection_ledger/`` partitioned by ``ingestion_run_id``.
- ``snapshots/<refresh_id>/_work/``: shared intermediate stages written once
  and read back, which cuts lineage so a lost executor recomputes one stage,
  not the whole refresh.
- ``run_rejections/``: rows_rejected of each input run per refresh.

A snapshot becomes visible only when its ``succeeded`` event is appended, after
every table is written and the constraint check passed; until then, and after a
failure or a stop, readers keep seeing the previous snapshot.  One writer at a
time is assumed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import quality
from shelfwise.operators.constraints import constraint_violations, model_spec, run_log_spec
from shelfwise.operators.runs import SelectedRuns, select_runs
from shelfwise.plans.curation import DEFAULT_AS_OF_YEAR, Curation
from shelfwise.sources.schemas import LEDGER_SCHEMA
from shelfwise.sources.staging import Staging

CORE_TABLES = (
    "core_publishers",
    "core_books",
    "core_readers",
    "core_ratings",
    "core_authors",
    "core_book_authors",
    "core_genres",
    "core_book_genres",
)

REFRESH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("refresh_id", T.LongType(), False),
        T.StructField("event_seq", T.IntegerType(), False),
        T.StructField("amazon_rating_run_id", T.LongType(), False),
        T.StructField("amazon_book_run_id", T.LongType(), False),
        T.StructField("bx_book_run_id", T.LongType(), False),
        T.StructField("as_of_year", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("event_time", T.TimestampNTZType(), False),
        T.StructField("books_loaded", T.LongType(), True),
        T.StructField("ratings_loaded", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("amazon_rating_run_id", T.LongType(), True),
        T.StructField("amazon_book_run_id", T.LongType(), True),
        T.StructField("bx_book_run_id", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("books_loaded", T.LongType(), True),
        T.StructField("ratings_loaded", T.LongType(), True),
        T.StructField("ratings_rows_rejected", T.LongType(), True),
        T.StructField("amazon_rows_rejected", T.LongType(), True),
        T.StructField("bx_rows_rejected", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

MAX_ERROR_LENGTH = 1000


class PublishBlocked(RuntimeError):
    """The constraint check found violations; the snapshot is not published."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class Warehouse:
    """The published side: refresh log, snapshots and per-run counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- refresh log ----------------------------------------------------------
    def refresh_events(self) -> DataFrame:
        p = self.path("refresh_log")
        if not _exists(self.spark, p):
            return self.spark.createDataFrame([], REFRESH_LOG_SCHEMA)
        return self.spark.read.schema(REFRESH_LOG_SCHEMA).parquet(p)

    def refreshes(self) -> DataFrame:
        """Current state of every refresh: its latest event."""
        ev = self.refresh_events()
        latest = ev.groupBy("refresh_id").agg(F.max("event_seq").alias("event_seq"))
        return ev.join(latest, ["refresh_id", "event_seq"])

    def next_refresh_id(self) -> int:
        row = self.refresh_events().agg(F.max("refresh_id").alias("m")).first()
        return int(row["m"] or 0) + 1

    def append_event(self, refresh_id: int, seq: int, runs: SelectedRuns, as_of_year: int, status: str, **extra) -> None:
        row = {
            "refresh_id": refresh_id,
            "event_seq": seq,
            "amazon_rating_run_id": runs.ratings,
            "amazon_book_run_id": runs.amazon,
            "bx_book_run_id": runs.bx,
            "as_of_year": as_of_year,
            "status": status,
            "event_time": _dt.datetime.now(),
            "books_loaded": extra.get("books_loaded"),
            "ratings_loaded": extra.get("ratings_loaded"),
            "error_message": extra.get("error_message"),
        }
        self.spark.createDataFrame([row], REFRESH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("refresh_log"))

    def latest_succeeded(self) -> int | None:
        row = self.refreshes().where(F.col("status") == "succeeded").agg(F.max("refresh_id").alias("m")).first()
        return None if row["m"] is None else int(row["m"])

    # -- snapshots ------------------------------------------------------------
    def snapshot_path(self, refresh_id: int, table: str) -> str:
        return self.path("snapshots", str(refresh_id), table)

    def core(self, refresh_id: int | None = None) -> dict[str, DataFrame]:
        """The eight model tables of a snapshot (the latest succeeded by default)."""
        rid = self.latest_succeeded() if refresh_id is None else refresh_id
        if rid is None:
            raise LookupError("no refresh has succeeded yet")
        return {t: self.spark.read.parquet(self.snapshot_path(rid, t)) for t in CORE_TABLES}

    def ledger(self) -> DataFrame:
        """The full ledger: each ingestion run's rows from the latest succeeded
        refresh that used that run, so rows of runs not refreshed again survive."""
        runs = F.explode(F.array("amazon_rating_run_id", "amazon_book_run_id", "bx_book_run_id"))
        done = self.refreshes().where(F.col("status") == "succeeded").select(runs.alias("ingestion_run_id"), "refresh_id")
        latest = done.groupBy("ingestion_run_id").agg(F.max("refresh_id").alias("refresh_id"))
        folders = [self.snapshot_path(r["refresh_id"], "rejection_ledger") for r in latest.select("refresh_id").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        # One scan over all folders; the path tells the refresh and the run.
        part = lambda n: F.regexp_extract(F.col("_metadata.file_path"), r"/snapshots/(\d+)/rejection_ledger/ingestion_run_id=(\d+)/", n).cast("bigint")
        rows = self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)
        rows = rows.withColumns({"refresh_id": part(1), "ingestion_run_id": part(2)})
        return rows.join(latest, ["ingestion_run_id", "refresh_id"], "left_semi").select(*LEDGER_SCHEMA.fieldNames())

    def run_rejections(self) -> DataFrame:
        """rows_rejected of each input run as of its latest succeeded refresh."""
        p = self.path("run_rejections")
        schema = "ingestion_run_id bigint, refresh_id bigint, rows_rejected bigint"
        if not _exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(p)
        ok = self.refreshes().where(F.col("status") == "succeeded").select("refresh_id")
        rows = rows.join(ok, "refresh_id", "left_semi")
        latest = rows.groupBy("ingestion_run_id").agg(F.max("refresh_id").alias("refresh_id"))
        return rows.join(latest, ["ingestion_run_id", "refresh_id"])


class PublishedModel:
    """The latest published snapshot, with the tables of a ``Curation`` as attributes, so that
    every serving and quality job runs on either."""

    def __init__(self, spark: SparkSession, warehouse_root: str, staging_root: str):
        self.warehouse = Warehouse(spark, warehouse_root)
        refresh_id = self.warehouse.latest_succeeded()
        if refresh_id is None:
            raise LookupError("no refresh has succeeded yet")
        self._core = self.warehouse.core(refresh_id)
        event = self.warehouse.refreshes().where(F.col("refresh_id") == refresh_id).first()
        self.runs = SelectedRuns(event["amazon_rating_run_id"], event["amazon_book_run_id"], event["bx_book_run_id"])
        self.staging = Staging(spark, staging_root)

    def __getattr__(self, table: str) -> DataFrame:
        try:
            return self.__dict__["_core"][table]
        except KeyError:
            raise AttributeError(f"a published snapshot has no {table}") from None

    def core_tables(self) -> dict[str, DataFrame]:
        return dict(self._core)

    @property
    def rejection_ledger(self) -> DataFrame:
        return self.warehouse.ledger()


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _failed_row(runs: SelectedRuns, error: BaseException) -> dict:
    return {
        "amazon_rating_run_id": runs.ratings,
        "amazon_book_run_id": runs.amazon,
        "bx_book_run_id": runs.bx,
        "status": "failed",
        "books_loaded": None,
        "ratings_loaded": None,
        "ratings_rows_rejected": None,
        "amazon_rows_rejected": None,
        "bx_rows_rejected": None,
        "error_message": (f"{type(error).__name__}: {error}")[:MAX_ERROR_LENGTH],
    }


def refresh_core(
    spark: SparkSession,
    staging_root: str,
    warehouse_root: str,
    runs: SelectedRuns | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    _fail_before_publish: bool = False,
) -> DataFrame:
    """Rebuild the model and the ledger from the selected staging runs.

    Run selection is verified before anything is written; a bad selection raises
    and leaves no trace.  Any later failure is recorded as ``failed`` with the
    first 1,000 characters of the error, and the previous snapshot stays the
    visible one.  Returns one row describing the refresh.
    """
    staging = Staging(spark, staging_root)
    selected = select_runs(staging.load_runs(), runs)
    wh = Warehouse(spark, warehouse_root)
    refresh_id = wh.next_refresh_id()
    wh.append_event(refresh_id, 0, selected, as_of_year, "running")
    try:
        cur = Curation(spark, staging_root, runs=selected, as_of_year=as_of_year)

        def work(name: str) -> str:
            return wh.snapshot_path(refresh_id, "_work/" + name)

        # Shared stages, written once: the checked ratings feed the ledger and the title map, the
        # ranked ones winners, losers and the model; the resolved books feed every dimension.
        for stage in ("flagged_ratings", "title_identifier_map", "ranked_ratings", "resolved_books", "author_tokens", "genre_tokens"):
            cur.__dict__[stage] = _materialize(getattr(cur, stage), work(stage))
        core: dict[str, DataFrame] = {}
        for table in ("core_publishers", "core_books", "core_genres"):
            core[table] = _materialize(getattr(cur, table), wh.snapshot_path(refresh_id, table))
            cur.__dict__[table] = core[table]
        for table in ("core_readers", "core_ratings", "core_authors", "core_book_authors", "core_book_genres"):
            core[table] = _materialize(getattr(cur, table), wh.snapshot_path(refresh_id, table))
            cur.__dict__[table] = core[table]
        ledger_path = wh.snapshot_path(refresh_id, "rejection_ledger")
        cur.rejection_ledger.write.mode("overwrite").partitionBy("ingestion_run_id").parquet(ledger_path)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)  # without any issue there is no file

        checked = core | {
            "staged_ratings": staging.ratings(), "load_runs": staging.load_runs(),
            "rejection_ledger": ledger, "refresh_log": wh.refresh_events(),
        }
        bad = [r for r in constraint_violations(checked, model_spec() | run_log_spec()).where(F.col("violation_count") > 0).collect()]
        if bad:
            detail = ", ".join(f"{r['table']}.{r['constraint']}={r['violation_count']}" for r in bad)
            raise PublishBlocked("constraint violations: " + detail)
        if _fail_before_publish:
            raise RuntimeError("refresh stopped before publishing")

        counts = {r["ingestion_run_id"]: r["rows_rejected"] for r in quality.rejected_counts(ledger, selected.ids()).collect()}
        books_loaded = core["core_books"].count()
        ratings_loaded = core["core_ratings"].count()
        spark.createDataFrame(
            [(int(run), refresh_id, int(counts.get(run, 0))) for run in selected.ids()],
            "ingestion_run_id bigint, refresh_id bigint, rows_rejected bigint",
        ).coalesce(1).write.mode("append").parquet(wh.path("run_rejections"))
        wh.append_event(
            refresh_id, 1, selected, as_of_year, "succeeded", books_loaded=books_loaded, ratings_loaded=ratings_loaded
        )
        result = {
            "amazon_rating_run_id": selected.ratings,
            "amazon_book_run_id": selected.amazon,
            "bx_book_run_id": selected.bx,
            "status": "succeeded",
            "books_loaded": books_loaded,
            "ratings_loaded": ratings_loaded,
            "ratings_rows_rejected": int(counts.get(selected.ratings, 0)),
            "amazon_rows_rejected": int(counts.get(selected.amazon, 0)),
            "bx_rows_rejected": int(counts.get(selected.bx, 0)),
            "error_message": None,
        }
    except Exception as e:  # recorded, then reported as the refresh's outcome
        result = _failed_row(selected, e)
        wh.append_event(refresh_id, 1, selected, as_of_year, "failed", error_message=result["error_message"])
    return spark.createDataFrame([result], RESULT_SCHEMA)
