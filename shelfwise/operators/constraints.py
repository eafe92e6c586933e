"""Bulk schema-constraint checks that gate publishing a snapshot.

Parquet enforces no keys or checks, so the model's constraints are declared
here as data and evaluated in bulk: row rules become conditional counts in one
aggregate per table, keys become a grouped count of repeated values, and
references become anti-joins.  A check passes on NULL, and a NULL reference is
not an orphan, as in SQL.  Dimension keys are unique ignoring case and accents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import is_valid_isbn10
from shelfwise.functions.text import ci
from shelfwise.functions.values import MAX_COUNTER
from shelfwise.operators.dedupe import one_spelling


@dataclass
class TableSpec:
    not_null: list[str] = field(default_factory=list)
    keys: list[tuple[str, list[str], bool]] = field(default_factory=list)  # (name, columns, collated)
    checks: list[tuple[str, Column]] = field(default_factory=list)  # (name, passes-or-NULL)
    references: list[tuple[str, str, str, str]] = field(default_factory=list)  # (name, column, table, column)


def _len_at_most(c: str, n: int) -> Column:
    return F.char_length(c) <= n


def model_spec() -> dict[str, TableSpec]:
    """Constraints of the eight model tables."""
    return {
        "core_publishers": TableSpec(
            not_null=["publisher_key", "publisher_name"],
            keys=[("uq_publisher_key", ["publisher_key"], True)],
            checks=[("publisher_key_length", _len_at_most("publisher_key", 500)), ("publisher_name_length", _len_at_most("publisher_name", 500))],
        ),
        "core_authors": TableSpec(
            not_null=["author_key", "author_name"],
            keys=[("uq_author_key", ["author_key"], True)],
            checks=[("author_key_length", _len_at_most("author_key", 500)), ("author_name_length", _len_at_most("author_name", 500))],
        ),
        "core_genres": TableSpec(
            not_null=["genre_name", "canonical_genre"],
            keys=[("uq_genre_name", ["genre_name"], True)],
            checks=[("genre_name_length", _len_at_most("genre_name", 255)), ("canonical_genre_length", _len_at_most("canonical_genre", 100))],
        ),
        "core_books": TableSpec(
            not_null=["isbn10", "title", "metadata_source"],
            keys=[("pk_book_isbn10", ["isbn10"], False)],
            checks=[
                ("isbn10_valid", is_valid_isbn10("isbn10")),
                ("title_length", _len_at_most("title", 500)),
                ("published_year_range", F.col("published_year").between(1450, 2200)),
                ("language_code_length", _len_at_most("language_code", 10)),
                ("metadata_source_enum", F.col("metadata_source").isin("ratings", "amazon_metadata", "bx_metadata", "combined")),
            ],
            references=[("fk_book_publisher", "publisher_key", "core_publishers", "publisher_key")],
        ),
        "core_readers": TableSpec(
            not_null=["source_user_id"],
            keys=[("uq_reader_source_user_id", ["source_user_id"], True)],
            checks=[("source_user_id_length", _len_at_most("source_user_id", 50))],
        ),
        "core_ratings": TableSpec(
            not_null=["isbn10", "source_user_id", "score", "source_staging_rating_id"],
            keys=[
                ("pk_rating_book_reader", ["isbn10", "source_user_id"], True),
                ("uq_rating_staging_row", ["source_staging_rating_id"], False),
            ],
            checks=[
                ("score_range", F.col("score").between(1.0, 5.0)),
                ("helpful_yes_within_total", F.col("helpful_yes") <= F.col("helpful_total")),
                ("helpful_yes_range", F.col("helpful_yes").between(0, int(MAX_COUNTER))),
                ("helpful_total_range", F.col("helpful_total").between(0, int(MAX_COUNTER))),
            ],
            references=[
                ("fk_rating_book", "isbn10", "core_books", "isbn10"),
                ("fk_rating_reader", "source_user_id", "core_readers", "source_user_id"),
                ("fk_rating_staging_row", "source_staging_rating_id", "staged_ratings", "staging_rating_id"),
            ],
        ),
        "core_book_authors": TableSpec(
            not_null=["isbn10", "author_key"],
            keys=[("pk_book_author", ["isbn10", "author_key"], False)],
            references=[
                ("fk_book_author_book", "isbn10", "core_books", "isbn10"),
                ("fk_book_author_author", "author_key", "core_authors", "author_key"),
            ],
        ),
        "core_book_genres": TableSpec(
            not_null=["isbn10", "genre_name"],
            keys=[("pk_book_genre", ["isbn10", "genre_name"], False)],
            references=[
                ("fk_book_genre_book", "isbn10", "core_books", "isbn10"),
                ("fk_book_genre_genre", "genre_name", "core_genres", "genre_name"),
            ],
        ),
    }

def run_log_spec() -> dict[str, TableSpec]:
    """Constraints of the load-run log, the rejection ledger and the refresh log."""
    refresh_runs = ["amazon_rating_run_id", "amazon_book_run_id", "bx_book_run_id"]
    return {
        "load_runs": TableSpec(
            not_null=["ingestion_run_id", "source_name", "source_file", "started_at", "status"],
            keys=[("pk_ingestion_run", ["ingestion_run_id"], False)],
            checks=[
                ("status_enum", F.col("status").isin("loading", "loaded", "failed")),
                ("source_name_length", _len_at_most("source_name", 64)),
                ("source_file_length", _len_at_most("source_file", 255)),
                ("run_error_message_length", _len_at_most("error_message", 1000)),
                ("source_sha256_hex", F.col("source_sha256").rlike(r"^[0-9a-fA-F]{64}\z")),
            ],
        ),
        "rejection_ledger": TableSpec(
            not_null=["ingestion_run_id", "source_table", "source_record_id", "reason_code", "disposition"],
            keys=[("uq_rejected_record_rule", ["ingestion_run_id", "source_table", "source_record_id", "reason_code"], False)],
            checks=[
                ("disposition_enum", F.col("disposition").isin("reject_record", "null_field")),
                ("source_table_length", _len_at_most("source_table", 64)),
                ("reason_code_length", _len_at_most("reason_code", 64)),
                ("reason_detail_length", _len_at_most("reason_detail", 1000)),
            ],
            references=[("fk_rejected_record_run", "ingestion_run_id", "load_runs", "ingestion_run_id")],
        ),
        "refresh_log": TableSpec(
            not_null=["refresh_id", "event_seq", *refresh_runs, "status", "event_time"],
            keys=[("pk_refresh_event", ["refresh_id", "event_seq"], False)],
            checks=[
                ("refresh_status_enum", F.col("status").isin("running", "succeeded", "failed")),
                ("error_message_length", _len_at_most("error_message", 1000)),
            ],
            references=[(f"fk_refresh_{c}", c, "load_runs", "ingestion_run_id") for c in refresh_runs],
        ),
    }


def constraint_violations(tables: dict[str, DataFrame], spec: dict[str, TableSpec] | None = None) -> DataFrame:
    """(table, constraint, kind, violation_count), one row per declared constraint."""
    spec = model_spec() if spec is None else spec
    parts: list[DataFrame] = []
    for name, ts in spec.items():
        if name not in tables:
            continue
        df = tables[name]
        row_rules = [(f"nn_{c}", "not_null", F.col(c).isNull()) for c in ts.not_null]
        row_rules += [(cname, "check", ~F.coalesce(ok, F.lit(True))) for cname, ok in ts.checks]
        if row_rules:
            agg = df.agg(*[F.count_if(bad).cast("bigint").alias(cname) for cname, _, bad in row_rules])
            stack = ", ".join(f"'{cname}', '{kind}', `{cname}`" for cname, kind, _ in row_rules)
            parts.append(
                agg.selectExpr(f"stack({len(row_rules)}, {stack}) as (constraint, kind, violation_count)").select(
                    F.lit(name).alias("table"), "constraint", "kind", "violation_count"
                )
            )
        for cname, cols, collated in ts.keys:
            present = F.lit(True)
            for c in cols:
                present = present & F.col(c).isNotNull()
            keyed = df.where(present)
            if collated and len(cols) > 1:  # in a longer key, values repeat
                keyed = keyed.select(*cols)
                for c in cols:
                    keyed = one_spelling(keyed, c)
                collated = False
            dup = keyed.groupBy(*[ci(c).alias(f"_k{i}") if collated else F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            parts.append(
                dup.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violation_count")).select(
                    F.lit(name).alias("table"), F.lit(cname).alias("constraint"), F.lit("unique").alias("kind"), "violation_count"
                )
            )
        for cname, col, parent, parent_col in ts.references:
            if parent not in tables:
                continue
            refs = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_r"))
            orphans = refs.join(tables[parent].select(F.col(parent_col).alias("_r")), "_r", "left_anti")
            parts.append(
                orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violation_count")).select(
                    F.lit(name).alias("table"), F.lit(cname).alias("constraint"), F.lit("foreign_key").alias("kind"), "violation_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
