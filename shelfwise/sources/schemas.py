"""Fixed schemas of the staging layer and the CSV files that feed it.

Staging keeps every source field as a nullable string so that bad values stay
observable; typing happens in the rules.  CSV files are read with these fixed
all-string schemas and never with schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    """One staged source: its run-log name, staging table, row id and fields."""

    source_name: str
    table: str
    ledger_table: str
    id_column: str
    csv_header: tuple[str, ...]
    fields: tuple[str, ...]

    def csv_schema(self) -> T.StructType:
        return T.StructType([T.StructField(h, T.StringType(), True) for h in self.csv_header])

    def staged_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.id_column, T.LongType(), False), T.StructField("ingestion_run_id", T.LongType(), False)]
            + [T.StructField(f, T.StringType(), True) for f in self.fields]
        )


RATINGS = SourceSpec(
    source_name="amazon_ratings",
    table="staged_ratings",
    ledger_table="stg_amazon_rating",
    id_column="staging_rating_id",
    csv_header=("isbn", "title", "user_id", "score", "review_time", "review_summary", "helpful_yes", "helpful_total"),
    fields=(
        "identifier_raw",
        "title_raw",
        "user_id_raw",
        "score_raw",
        "review_time_raw",
        "review_summary_raw",
        "helpful_yes_raw",
        "helpful_total_raw",
    ),
)

AMAZON_BOOKS = SourceSpec(
    source_name="amazon_books",
    table="staged_amazon_books",
    ledger_table="stg_amazon_book",
    id_column="staging_amazon_book_id",
    csv_header=("title", "description", "author", "publisher", "genre", "published_year"),
    fields=("title_raw", "description_raw", "author_raw", "publisher_raw", "genre_raw", "published_year_raw"),
)

BX_BOOKS = SourceSpec(
    source_name="bx_books",
    table="staged_bx_books",
    ledger_table="stg_bx_book",
    id_column="staging_bx_book_id",
    csv_header=("isbn", "title", "author", "published_year", "publisher", "language", "genre"),
    fields=(
        "identifier_raw",
        "title_raw",
        "author_raw",
        "published_year_raw",
        "publisher_raw",
        "language_raw",
        "genre_raw",
    ),
)

SOURCES = (RATINGS, AMAZON_BOOKS, BX_BOOKS)
SOURCE_BY_NAME = {s.source_name: s for s in SOURCES}

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_run_id", T.LongType(), False),
        T.StructField("source_name", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_sha256", T.StringType(), True),
        T.StructField("started_at", T.TimestampNTZType(), False),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("error_message", T.StringType(), True),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_run_id", T.LongType(), False),
        T.StructField("source_table", T.StringType(), False),
        T.StructField("source_record_id", T.LongType(), False),
        T.StructField("reason_code", T.StringType(), False),
        T.StructField("disposition", T.StringType(), False),
        T.StructField("reason_detail", T.StringType(), True),
    ]
)

REJECT = "reject_record"
NULL_FIELD = "null_field"
