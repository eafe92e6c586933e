"""Loading source CSV files into the staging layer.

The CSV dialect of the sources: UTF-8, comma-separated, one header line,
fields optionally in double quotes with inner quotes doubled, newlines kept
inside quoted fields, ``\\N`` for NULL, CRLF line ends.  Files are read with the
source's fixed all-string schema (never inferred) and ``multiLine`` so quoted
newlines survive; each file is then read by one task, and many files load in
parallel.  Nothing is trimmed or typed.  The last field loses trailing carriage
returns and becomes NULL when empty.

Row ids are unique over all runs, since each run has a range of its own, and rise in file
order: by path, then by line.  Spark deals files to tasks by size, so each
file's lines are counted first; the running total over the files is where a file's
ids begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.sources.run_log import RunLog, first_row_id
from shelfwise.sources.schemas import SourceSpec
from shelfwise.session import work_table

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def read_source_csv(spark: SparkSession, spec: SourceSpec, path: str) -> DataFrame:
    """The raw fields of every data line, renamed to the staged column names."""
    raw = spark.read.options(**CSV_OPTIONS).schema(spec.csv_schema()).csv(path)
    fields = [F.col(h).alias(f) for h, f in zip(spec.csv_header, spec.fields)]
    last = spec.fields[-1]
    df = raw.select(*fields, F.col("_metadata.file_path").alias("_file"))
    return df.withColumn(last, F.nullif(F.regexp_replace(F.col(last), "\r+\\z", ""), F.lit("")))


def numbered(rows: DataFrame, first_id: int, id_column: str) -> DataFrame:
    """``rows`` (with ``_file``) numbered from ``first_id`` on by file and line.

    The lines of a file lie together in one task, in order.  They are stored before they are
    counted, so that a lost executor can't change the numbers."""
    stored = work_table(rows.withColumn("_at", F.monotonically_increasing_id()), "csv-lines")
    files = stored.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_file")) - F.col("_lines")
    starts = files.select("_file", (F.lit(first_id) + before - F.col("_first")).alias("_shift"))
    return stored.join(starts, "_file").withColumn(id_column, F.col("_at") + F.col("_shift")).drop("_at", "_shift", "_file")


def stage_csv(
    spark: SparkSession,
    spec: SourceSpec,
    csv_path: str,
    staging_table_path: str,
    run_log: RunLog,
) -> tuple[int, DataFrame]:
    """Stage one source's CSV files as a new run; returns (run id, staged rows).

    Opens the run as ``loading``, appends the rows to the staging table
    partitioned by run, then closes the run as ``loaded`` with its row count, or
    as ``failed`` with the error.  Other loads and streams may write to the table
    meanwhile."""
    run_id, started = run_log.open_run(spec.source_name, csv_path)
    try:
        rows = read_source_csv(spark, spec, csv_path)
        staged = numbered(rows, first_row_id(run_id), spec.id_column).select(
            spec.id_column,
            F.lit(run_id).cast("bigint").alias("ingestion_run_id"),
            *spec.fields,
        )
        # Streams add batch after batch to the same layout.
        staged.withColumn("batch_id", F.lit(0)).write.mode("append").partitionBy("ingestion_run_id", "batch_id").parquet(staging_table_path)
        written = spark.read.schema(spec.staged_schema()).parquet(staging_table_path).where(F.col("ingestion_run_id") == run_id)
        n = written.count()
        run_log.close_run(run_id, spec.source_name, csv_path, started, "loaded", rows_loaded=n)
        return run_id, written.select(spec.id_column, F.col("ingestion_run_id").cast("bigint"), *spec.fields)
    except Exception as e:
        run_log.close_run(run_id, spec.source_name, csv_path, started, "failed", error_message=f"{type(e).__name__}: {e}")
        raise
