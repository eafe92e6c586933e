"""Continuous staging of CSV files as they land in a folder.

A file-source stream with the source's fixed all-string schema picks up new
files; its checkpoint remembers which files were processed, so a restart
neither skips nor repeats one.  Each micro-batch is written with ``foreachBatch``
to its own folder, ``<table>/ingestion_run_id=<run>/batch_id=<batch>``, in
overwrite mode: a batch replayed after a failure rewrites exactly the same
rows, which makes the sink exactly-once.

Row ids are dense per run: a batch starts where the previous batches ended
(their counts are kept in a small per-run ledger next to the table), and inside
a batch each read partition gets its offset from a per-partition count, so ids
rise in line order within a file without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.csv_stage import CSV_OPTIONS
from shelfwise.sources.run_log import RunLog, _exists, first_row_id
from shelfwise.sources.schemas import SourceSpec


def _batch_counts_path(table_path: str, run_id: int) -> str:
    return f"{table_path.rstrip('/')}_batch_counts/ingestion_run_id={run_id}"


def _rows_before(spark: SparkSession, table_path: str, run_id: int, batch_id: int) -> int:
    p = _batch_counts_path(table_path, run_id)
    if not _exists(spark, p):
        return 0
    counts = spark.read.parquet(p).where(F.col("batch_id") < batch_id)
    return int(counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])


def _stage_batch(spec: SourceSpec, table_path: str, run_id: int):
    last = spec.fields[-1]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*[F.col(h).alias(f) for h, f in zip(spec.csv_header, spec.fields)])
        rows = rows.withColumn(last, F.nullif(F.regexp_replace(F.col(last), "\r+\\z", ""), F.lit("")))
        rows = rows.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
        rows = rows.persist()
        per_part = sorted((r["_pid"], r["n"]) for r in rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
        start = first_row_id(run_id) + _rows_before(spark, table_path, run_id, batch_id)
        offsets, acc = [], start
        for pid, n in per_part:
            offsets.append((pid, acc))
            acc += n
        off = spark.createDataFrame(offsets or [(0, start)], "_pid int, _off bigint")
        staged = rows.join(F.broadcast(off), "_pid").select(
            (F.col("_off") + F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)).alias(spec.id_column),
            *spec.fields,
        )
        staged.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/ingestion_run_id={run_id}/batch_id={batch_id}")
        spark.createDataFrame([(batch_id, acc - start)], "batch_id bigint, rows bigint").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{_batch_counts_path(table_path, run_id)}/batch={batch_id}")
        rows.unpersist()

    return handle


def start_staging_stream(
    spark: SparkSession,
    spec: SourceSpec,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    run_id: int,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start staging files of ``landing_dir`` as run ``run_id``."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(spec.csv_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(landing_dir)
    writer = stream.writeStream.foreachBatch(_stage_batch(spec, table_path, run_id)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_stream_rows(spark: SparkSession, spec: SourceSpec, table_path: str, run_id: int) -> DataFrame:
    """The rows a staging stream has committed for ``run_id``."""
    df = spark.read.parquet(table_path).where(F.col("ingestion_run_id") == run_id)
    return df.select(spec.id_column, F.col("ingestion_run_id").cast("bigint"), *spec.fields)


def open_stream_run(run_log: RunLog, spec: SourceSpec, landing_dir: str) -> tuple[int, object]:
    """The run a stream of ``landing_dir`` stages into: its open ``loading`` run
    when restarting, else a new one."""
    open_runs = (
        run_log.current_runs()
        .where((F.col("source_file") == landing_dir) & (F.col("status") == "loading") & (F.col("source_name") == spec.source_name))
        .orderBy(F.col("ingestion_run_id").desc())
        .limit(1)
        .collect()
    )
    if open_runs:
        return int(open_runs[0]["ingestion_run_id"]), open_runs[0]["started_at"]
    return run_log.open_run(spec.source_name, landing_dir)


def close_stream_run(spark: SparkSession, run_log: RunLog, spec: SourceSpec, landing_dir: str, table_path: str, run_id: int, started) -> int:
    """Record the run as loaded with its final row count."""
    n = staged_stream_rows(spark, spec, table_path, run_id).count()
    run_log.close_run(run_id, spec.source_name, landing_dir, started, "loaded", rows_loaded=n)
    return n
