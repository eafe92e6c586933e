"""The staging-to-model plan as one lazily composed object.

``Curation`` reads the selected run of each source once and exposes every
intermediate relation of a refresh (issues, typed rows, winners, resolved
books, the eight model tables, the ledger) as a cached DataFrame property.
Nothing runs until an action: each property is a logical plan, and Catalyst
prunes columns and pushes the run-id filter into every Parquet scan.  A refresh
(``plans.refresh``) materializes the shared stages to storage; queries that need
a single table just build its plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audit, cleaning, dedupe, model, resolve, titles
from shelfwise.operators.runs import SelectedRuns, select_runs
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS, REJECT
from shelfwise.sources.staging import Staging

DEFAULT_AS_OF_YEAR = 2026


class Curation:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        runs: SelectedRuns | None = None,
        as_of_year: int = DEFAULT_AS_OF_YEAR,
    ):
        self.spark = spark
        self.staging = Staging(spark, root)
        self._explicit_runs = runs
        self.as_of_year = as_of_year

    # -- inputs -------------------------------------------------------------
    @cached_property
    def runs(self) -> SelectedRuns:
        return select_runs(self.staging.load_runs(), self._explicit_runs)

    @cached_property
    def staged_ratings(self) -> DataFrame:
        return self.staging.ratings(self.runs.ratings)

    @cached_property
    def staged_amazon(self) -> DataFrame:
        return self.staging.amazon_books(self.runs.amazon)

    @cached_property
    def staged_bx(self) -> DataFrame:
        return self.staging.bx_books(self.runs.bx)

    # -- row rules ----------------------------------------------------------
    @cached_property
    def flagged_ratings(self) -> DataFrame:
        return audit.with_issues(self.staged_ratings, audit.rating_rules())

    @cached_property
    def flagged_bx(self) -> DataFrame:
        return audit.with_issues(self.staged_bx, audit.bx_rules(self.as_of_year))

    @cached_property
    def flagged_amazon(self) -> DataFrame:
        return audit.with_issues(self.staged_amazon, audit.amazon_rules(self.as_of_year))

    # -- ratings ------------------------------------------------------------
    @cached_property
    def typed_ratings(self) -> DataFrame:
        return cleaning.type_ratings(audit.accepted(self.flagged_ratings))

    @cached_property
    def ranked_ratings(self) -> DataFrame:
        return dedupe.rank_ratings(self.typed_ratings)

    @cached_property
    def rating_winners(self) -> DataFrame:
        return dedupe.split_ranked(self.ranked_ratings)[0]

    @cached_property
    def duplicate_losers(self) -> DataFrame:
        return dedupe.split_ranked(self.ranked_ratings)[1]

    @cached_property
    def title_counts(self) -> DataFrame:
        return titles.title_counts(self.rating_winners)

    @cached_property
    def modal_titles(self) -> DataFrame:
        return titles.modal_titles(self.title_counts)

    @cached_property
    def title_conflicts(self) -> DataFrame:
        return titles.title_conflicts(self.title_counts)

    # -- metadata -----------------------------------------------------------
    @cached_property
    def title_identifier_map(self) -> DataFrame:
        return titles.title_identifier_map(self.staged_ratings)

    @cached_property
    def amazon_links(self) -> DataFrame:
        """Nonblank-titled Amazon rows of the run with their link outcome."""
        return titles.link_amazon_titles(self.flagged_amazon, self.title_identifier_map)

    @cached_property
    def best_bx(self) -> DataFrame:
        typed = cleaning.type_bx_books(audit.accepted(self.flagged_bx), self.as_of_year)
        return dedupe.best_row_per_key(typed, "isbn10", "staging_bx_book_id")

    @cached_property
    def best_amazon(self) -> DataFrame:
        linked = audit.accepted(self.amazon_links).where(F.col("outcome") == "linked")
        typed = cleaning.type_amazon_books(linked, self.as_of_year)
        return dedupe.best_row_per_key(typed, "isbn10", "staging_amazon_book_id")

    @cached_property
    def resolved_books(self) -> DataFrame:
        return resolve.resolve_books(self.rating_winners, self.modal_titles, self.best_amazon, self.best_bx)

    @cached_property
    def title_gate_issues(self) -> DataFrame:
        return resolve.title_gate_issues(self.resolved_books, self.rating_winners)

    @cached_property
    def eligible_books(self) -> DataFrame:
        return resolve.eligible_books(self.resolved_books)

    # -- model --------------------------------------------------------------
    @cached_property
    def author_tokens(self) -> DataFrame:
        return model.author_tokens(self.eligible_books)

    @cached_property
    def genre_tokens(self) -> DataFrame:
        return model.genre_tokens(self.eligible_books)

    @cached_property
    def core_genres(self) -> DataFrame:
        return model.core_genres(self.genre_tokens)

    @cached_property
    def core_publishers(self) -> DataFrame:
        return model.core_publishers(self.eligible_books)

    @cached_property
    def core_books(self) -> DataFrame:
        return model.core_books(self.eligible_books, self.core_publishers)

    @cached_property
    def kept_winners(self) -> DataFrame:
        return model.kept_winners(self.rating_winners, self.eligible_books)

    @cached_property
    def core_readers(self) -> DataFrame:
        return model.core_readers(self.kept_winners)

    @cached_property
    def core_ratings(self) -> DataFrame:
        return model.core_ratings(self.kept_winners, self.core_readers)

    @cached_property
    def core_authors(self) -> DataFrame:
        return model.core_authors(self.author_tokens)

    @cached_property
    def core_book_authors(self) -> DataFrame:
        return model.core_book_authors(self.author_tokens, self.core_books, self.core_authors)

    @cached_property
    def core_book_genres(self) -> DataFrame:
        return model.core_book_genres(self.genre_tokens, self.core_books, self.core_genres)

    # In the order in which each can be built from those before it.
    STAGES = (
        "flagged_ratings",
        "title_identifier_map",
        "ranked_ratings",
        "resolved_books",
        "author_tokens",
        "genre_tokens",
        "core_publishers",
        "core_books",
        "core_genres",
        "core_readers",
        "core_ratings",
        "core_authors",
        "core_book_authors",
        "core_book_genres",
    )

    def materialize(self, *stages: str) -> "Curation":
        """Write the named stages (all, if none are named), and the two that nearly everything is
        built from, as Parquet work tables in the session's checkpoint folder.

        A job names what it reads more than once; later plans then scan the written table
        (still pruned and filtered at the scan) instead of deriving it again, and a lost
        executor repeats one stage only.  Everything else stays part of the job's own plan."""
        from shelfwise.session import work_table

        wanted = {"ranked_ratings", "resolved_books", *(stages or self.STAGES)}
        if wanted - set(self.STAGES):
            raise ValueError(f"unknown stages: {sorted(wanted - set(self.STAGES))}")
        for name in self.STAGES:
            if name in wanted:
                self.__dict__[name] = work_table(getattr(self, name), name)
        for derived in ("rating_winners", "duplicate_losers", "title_counts", "modal_titles", "title_conflicts",
                        "title_gate_issues", "eligible_books", "kept_winners", "rejection_ledger"):
            self.__dict__.pop(derived, None)
        return self

    def core_tables(self) -> dict[str, DataFrame]:
        return {
            "core_publishers": self.core_publishers,
            "core_books": self.core_books,
            "core_readers": self.core_readers,
            "core_ratings": self.core_ratings,
            "core_authors": self.core_authors,
            "core_book_authors": self.core_book_authors,
            "core_genres": self.core_genres,
            "core_book_genres": self.core_book_genres,
        }

    # -- ledger -------------------------------------------------------------
    @cached_property
    def rejection_ledger(self) -> DataFrame:
        """Every issue of the three selected runs, one row per record and reason."""

        def tagged(df: DataFrame, table: str) -> DataFrame:
            return df.select(
                "ingestion_run_id",
                F.lit(table).alias("source_table"),
                "source_record_id",
                "reason_code",
                "disposition",
            )

        ratings_rules = audit.issue_rows(self.flagged_ratings, RATINGS.id_column)
        bx_rules = audit.issue_rows(self.flagged_bx, BX_BOOKS.id_column)
        amazon_rules = audit.issue_rows(self.flagged_amazon, AMAZON_BOOKS.id_column)
        links = self.amazon_links.where(F.col("outcome") != "linked").select(
            F.col(AMAZON_BOOKS.id_column).alias("source_record_id"),
            "ingestion_run_id",
            F.col("outcome").alias("reason_code"),
            F.lit(REJECT).alias("disposition"),
        )
        duplicates = self.duplicate_losers.select(
            F.col("staging_rating_id").alias("source_record_id"),
            "ingestion_run_id",
            F.lit("duplicate_user_book_rating").alias("reason_code"),
            F.lit(REJECT).alias("disposition"),
        )
        gate = self.title_gate_issues.drop("isbn10")
        parts = [
            tagged(ratings_rules, RATINGS.ledger_table),
            tagged(duplicates, RATINGS.ledger_table),
            tagged(gate, RATINGS.ledger_table),
            tagged(amazon_rules, AMAZON_BOOKS.ledger_table),
            tagged(links, AMAZON_BOOKS.ledger_table),
            tagged(bx_rules, BX_BOOKS.ledger_table),
        ]
        ledger = parts[0]
        for p in parts[1:]:
            ledger = ledger.unionByName(p)
        return audit.with_detail(ledger)
