"""Streaming jobs over staged ratings as they arrive.

- ``start_rating_audit``: the per-row rules as a stateless stream into a
  Parquet file sink; the sink's commit log makes every ledger row appear once
  across restarts.
- ``start_latest_ratings``: keeps each reader's current rating per book.  Each
  micro-batch adds a folder with its own winners and never changes an earlier
  one, so a stop at any moment loses nothing: the replayed batch finishes its
  folder or finds it complete.  Readers rank the winners of all batches; the
  rule is a maximum, so late rows with older dates never win.  Per-book counts
  and score sums are kept as changes per batch, which readers add up.
- ``start_monthly_reviews``: a streaming count per calendar month of review
  date, kept without a watermark so no row is ever dropped for lateness; its
  state is one row per month, bounded whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import audit, cleaning, dedupe
from shelfwise.operators.serving import rating_sums
from shelfwise.functions.text import ci
from shelfwise.functions.values import mean_2dp
from shelfwise.sources.run_log import _exists
from shelfwise.sources.schemas import RATINGS


def staged_ratings_stream(spark: SparkSession, source_dir: str, run_id: int, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS.staged_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir).where(F.col("ingestion_run_id") == F.lit(run_id))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_rating_audit(stream: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    rows = audit.issue_rows(audit.with_issues(stream, audit.rating_rules()), RATINGS.id_column).drop("ingestion_run_id")
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.outputMode("append"), available_now).start()


def _winners(ratings: DataFrame) -> DataFrame:
    return dedupe.split_ranked(dedupe.rank_ratings(ratings))[0]


def _write_once(rows: DataFrame, folder: str) -> None:
    """Writes a batch's folder unless an earlier attempt completed it."""
    if not _exists(rows.sparkSession, folder + "/_SUCCESS"):
        rows.write.mode("overwrite").parquet(folder)


def merge_batch(winners_path: str, stats_path: str | None = None):
    """The ``foreachBatch`` function that adds a batch of staged ratings to the tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = cleaning.type_ratings(audit.accepted(audit.with_issues(batch, audit.rating_rules())))
        folder = f"{winners_path}/batch_id={batch_id}"
        _write_once(_winners(typed.select(*cleaning.TYPED_RATING_COLUMNS)), folder)
        if stats_path:
            new = spark.read.parquet(folder)
            keyed = lambda rows: rows.withColumn("_reader", ci("source_user_id"))
            earlier = keyed(spark.read.parquet(winners_path).where(F.col("batch_id") < batch_id))
            met = earlier.join(keyed(new).select("isbn10", "_reader"), ["isbn10", "_reader"], "left_semi").select(*new.columns)
            before = rating_sums(_winners(met)).select("isbn10", (-F.col("n")).alias("n"), (-F.col("tenths")).alias("tenths"))
            change = rating_sums(_winners(met.unionByName(new))).unionByName(before)
            _write_once(change.groupBy("isbn10").agg(F.sum("n").alias("n"), F.sum("tenths").alias("tenths")), f"{stats_path}/batch_id={batch_id}")

    return handle


def start_latest_ratings(
    stream: DataFrame, winners_path: str, checkpoint_dir: str, stats_path: str | None = None, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(merge_batch(winners_path, stats_path)).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_latest_ratings(spark: SparkSession, winners_path: str) -> DataFrame:
    return _winners(spark.read.parquet(winners_path).select(*cleaning.TYPED_RATING_COLUMNS))


def read_book_rating_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    sums = spark.read.parquet(stats_path).groupBy("isbn10").agg(F.sum("n").alias("n"), F.sum("tenths").alias("tenths"))
    return sums.select("isbn10", F.col("n").cast("bigint").alias("rating_count"), mean_2dp(F.col("tenths"), F.col("n")).alias("average_score"))


def start_monthly_reviews(stream: DataFrame, out_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    typed = cleaning.type_ratings(audit.accepted(audit.with_issues(stream, audit.rating_rules())))
    counts = (
        typed.where(F.col("review_time").isNotNull())
        .groupBy(F.trunc("review_time", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("month", F.col("reviews").cast("bigint")).write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()
