"""Quality reports over the published model and the ledger.

Every report returns its rows without raising, zeros included, so a dashboard
can show a clean run as well as a broken one.  Checks are anti-joins and
conditional counts; each report is a handful of partial aggregates unioned into
one small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import is_valid_isbn10
from shelfwise.functions.signature import crc32_signature
from shelfwise.functions.text import is_blank
from shelfwise.sources.schemas import NULL_FIELD, REJECT


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violation_count")).select(
        F.lit(name).alias("check_name"), "violation_count"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    parent_key = parent_key or key
    refs = child.where(F.col(key).isNotNull())
    return refs.join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")


def orphan_report(core: dict[str, DataFrame]) -> DataFrame:
    """Six referential checks; all 0 after a successful refresh."""
    r, b, rd = core["core_ratings"], core["core_books"], core["core_readers"]
    ba, a = core["core_book_authors"], core["core_authors"]
    bg, g = core["core_book_genres"], core["core_genres"]
    return _union(
        [
            _count_row("rating_without_book", _orphans(r, "isbn10", b)),
            _count_row("rating_without_reader", _orphans(r, "source_user_id", rd)),
            _count_row("book_author_without_book", _orphans(ba, "isbn10", b)),
            _count_row("book_author_without_author", _orphans(ba, "author_key", a)),
            _count_row("book_genre_without_book", _orphans(bg, "isbn10", b)),
            _count_row("book_genre_without_genre", _orphans(bg, "genre_name", g)),
        ]
    )


def domain_report(core: dict[str, DataFrame], max_title: int = 500) -> DataFrame:
    """Five domain checks; the duplicate check counts (book, reader) keys."""
    b, r = core["core_books"], core["core_ratings"]
    book_checks = b.agg(
        F.count_if(~is_valid_isbn10("isbn10")).alias("invalid_isbn10"),
        F.count_if(is_blank("title") | (F.char_length("title") > max_title)).alias("missing_or_long_title"),
    )
    rating_checks = r.agg(
        F.count_if(~F.col("score").between(1.0, 5.0)).alias("invalid_rating_score"),
        F.count_if(F.col("helpful_yes") > F.col("helpful_total")).alias("invalid_helpfulness"),
    )
    dupes = r.groupBy("isbn10", "source_user_id").count().where(F.col("count") > 1)

    def pick(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("violation_count"))

    return _union(
        [
            pick(book_checks, "invalid_isbn10"),
            pick(book_checks, "missing_or_long_title"),
            pick(rating_checks, "invalid_rating_score"),
            pick(rating_checks, "invalid_helpfulness"),
            _count_row("duplicate_user_book_rating", dupes),
        ]
    )


def field_coverage(books: DataFrame) -> DataFrame:
    return books.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_books"),
        F.count_if(F.col("publisher_key").isNull()).cast("bigint").alias("books_without_publisher"),
        F.count_if(F.col("description").isNull()).cast("bigint").alias("books_without_description"),
        F.count_if(F.col("published_year").isNull()).cast("bigint").alias("books_without_published_year"),
        F.count_if(F.col("language_code").isNull()).cast("bigint").alias("books_without_language"),
    )


def relationship_coverage(books: DataFrame, book_authors: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Books with no author link or no genre link; bridges are reduced to their
    distinct book keys before the join."""
    with_author = book_authors.select("isbn10").distinct().withColumn("_a", F.lit(True))
    with_genre = book_genres.select("isbn10").distinct().withColumn("_g", F.lit(True))
    j = books.select("isbn10").join(with_author, "isbn10", "left").join(with_genre, "isbn10", "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_books"),
        F.count_if(F.col("_a").isNull()).cast("bigint").alias("books_without_author"),
        F.count_if(F.col("_g").isNull()).cast("bigint").alias("books_without_genre"),
    )


def signature_columns() -> dict:
    """Business columns hashed into each content signature."""
    return {
        "book_signature": ("core_books", ["isbn10", "title", "published_year", "language_code", "metadata_source"]),
        "rating_signature": (
            "core_ratings",
            ["isbn10", "source_user_id", "score", F.date_format("review_time", "yyyy-MM-dd"), "helpful_yes", "helpful_total"],
        ),
        "book_author_signature": ("core_book_authors", ["isbn10", "author_key"]),
        "book_genre_signature": ("core_book_genres", ["isbn10", "genre_name"]),
    }
COUNT_TABLES = {
    "book_count": "core_books",
    "reader_count": "core_readers",
    "rating_count": "core_ratings",
    "book_author_count": "core_book_authors",
    "book_genre_count": "core_book_genres",
}


def table_signatures(core: dict[str, DataFrame]) -> DataFrame:
    """Nine (metric, metric_value) rows: five row counts and four XOR-of-CRC-32
    content signatures, all independent of row order."""
    parts = []
    for metric, table in COUNT_TABLES.items():
        parts.append(
            core[table].agg(F.count(F.lit(1)).cast("bigint").alias("metric_value")).select(
                F.lit(metric).alias("metric"), "metric_value"
            )
        )
    for metric, (table, cols) in signature_columns().items():
        parts.append(core[table].agg(crc32_signature(cols).alias("metric_value")).select(F.lit(metric).alias("metric"), "metric_value"))
    return _union(parts)


def compare_snapshots(first: DataFrame, second: DataFrame) -> DataFrame:
    """(metric, first_run, second_run, matches) of two signature reports."""
    a = first.select("metric", F.col("metric_value").alias("first_run"))
    b = second.select("metric", F.col("metric_value").alias("second_run"))
    return a.join(b, "metric", "full").select(
        "metric", "first_run", "second_run", F.col("first_run").eqNullSafe(F.col("second_run")).alias("matches")
    )


def rejected_counts(ledger: DataFrame, run_ids: list[int]) -> DataFrame:
    """Distinct records with a reject_record issue per selected run, 0 when none."""
    spark = ledger.sparkSession
    runs = spark.createDataFrame([(int(r),) for r in run_ids], "ingestion_run_id bigint")
    counts = (
        ledger.where(F.col("disposition") == F.lit(REJECT))
        .select("ingestion_run_id", "source_table", "source_record_id")
        .distinct()
        .groupBy("ingestion_run_id")
        .agg(F.count(F.lit(1)).alias("rows_rejected"))
    )
    return runs.join(counts, "ingestion_run_id", "left").select(
        "ingestion_run_id", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")
    )


def reconcile(run_id: int, staged: DataFrame, ratings: DataFrame, ledger: DataFrame, id_column: str = "staging_rating_id", ledger_table: str = "stg_amazon_rating") -> DataFrame:
    """Staged minus accepted minus rejected rows of one ratings run; 0 after its refresh."""
    run_rows = staged.where(F.col("ingestion_run_id") == F.lit(run_id)).select(F.col(id_column).alias("_id"))
    accepted_ids = ratings.select(F.col("source_staging_rating_id").alias("_id")).join(run_rows, "_id", "left_semi")
    rejected_ids = (
        ledger.where(
            (F.col("ingestion_run_id") == F.lit(run_id))
            & (F.col("source_table") == F.lit(ledger_table))
            & (F.col("disposition") == F.lit(REJECT))
        )
        .select(F.col("source_record_id").alias("_id"))
        .distinct()
    )
    tagged = (
        run_rows.select(F.lit("staged").alias("_kind"))
        .unionByName(accepted_ids.select(F.lit("accepted").alias("_kind")))
        .unionByName(rejected_ids.select(F.lit("rejected").alias("_kind")))
    )
    counts = tagged.agg(
        F.count_if(F.col("_kind") == "staged").cast("bigint").alias("staged_rows"),
        F.count_if(F.col("_kind") == "accepted").cast("bigint").alias("accepted_rows"),
        F.count_if(F.col("_kind") == "rejected").cast("bigint").alias("rejected_rows"),
    )
    return counts.select(
        F.lit(run_id).cast("bigint").alias("ingestion_run_id"),
        "staged_rows",
        "accepted_rows",
        "rejected_rows",
        (F.col("staged_rows") - F.col("accepted_rows") - F.col("rejected_rows")).alias("unexplained_rows"),
    )


def rejection_profile(ledger: DataFrame, load_runs: DataFrame, run_ids: list[int]) -> DataFrame:
    """Distinct affected records per source, disposition and reason for the runs
    of a refresh, ordered reject_record before null_field, then by count."""
    runs = load_runs.where(F.col("ingestion_run_id").isin(*[int(r) for r in run_ids])).select(
        "ingestion_run_id", "source_name"
    )
    prof = (
        ledger.where(F.col("ingestion_run_id").isin(*[int(r) for r in run_ids]))
        .join(F.broadcast(runs), "ingestion_run_id")
        .groupBy("source_name", "disposition", "reason_code")
        .agg(F.count_distinct("source_table", "source_record_id").cast("bigint").alias("affected_records"))
    )
    disposition_rank = F.when(F.col("disposition") == F.lit(REJECT), 0).when(F.col("disposition") == F.lit(NULL_FIELD), 1).otherwise(2)
    return prof.orderBy(F.col("source_name").asc(), disposition_rank.asc(), F.col("affected_records").desc(), F.col("reason_code").asc())
