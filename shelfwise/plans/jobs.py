"""Named jobs: each takes a session and the staging root folder and returns the
DataFrame of one question about the data.

These are the entry points a scheduler or notebook calls.  Each builds its plan
from the staging tables under ``root`` (``load_runs``, ``staged_ratings``,
``staged_amazon_books``, ``staged_bx_books``), selecting the latest loaded run
of each source, so its work grows with the data it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audit
from shelfwise.operators.runs import SelectedRuns
from shelfwise.operators.runs import latest_loaded_runs as _latest_loaded_runs
from shelfwise.plans.curation import Curation
from shelfwise.plans.refresh import PublishedModel
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, RATINGS
from shelfwise.sources.staging import Staging

Model = Curation | PublishedModel


def _curation(spark: SparkSession, root: str, given: Model | None, materialize: bool | tuple[str, ...], warehouse_root: str | None = None) -> Model:
    """Where a job finds the model: in the given one (shared by a caller running several
    jobs), in the latest snapshot of the warehouse, or built from staging.

    Building writes the stages that the job names because it reads them more than once
    (all of them for True, none for False)."""
    if given is not None:
        return given
    if warehouse_root:
        return PublishedModel(spark, warehouse_root, root)
    cur = Curation(spark, root)
    if materialize is False:
        return cur
    return cur.materialize() if materialize is True else cur.materialize("ranked_ratings", *materialize)


def latest_loaded_runs(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    cur = _curation(spark, root, curation, False)
    cur.runs  # fails, naming the source, when a source has no loaded run
    return _latest_loaded_runs(Staging(spark, root).load_runs())


def _rule_job(spark: SparkSession, root: str, spec, rules, curation: Curation | None = None) -> DataFrame:
    cur = _curation(spark, root, curation, False)
    stg = cur.staging.staged(spec, cur.runs.as_dict()[spec.source_name])
    return audit.rule_rows(stg, spec.id_column, rules)


def audit_rating_identifiers(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, RATINGS, audit.identifier_rules(), curation)


def audit_bx_identifiers(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, BX_BOOKS, audit.identifier_rules(), curation)


def audit_user_ids(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, RATINGS, [audit.user_id_rule()], curation)


def audit_scores(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, RATINGS, [audit.score_rule()], curation)


def audit_review_dates(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, RATINGS, [audit.review_date_rule()], curation)


def audit_helpfulness(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, RATINGS, [audit.helpfulness_rule()], curation)


def audit_metadata_titles(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _rule_job(spark, root, AMAZON_BOOKS, [audit.missing_title_rule()], curation)


def audit_published_years(spark: SparkSession, root: str, as_of_year: int = 2026, curation: Curation | None = None) -> DataFrame:
    cur = (curation or Curation(spark, root, as_of_year=as_of_year))
    parts = []
    for spec, dot_zero in ((AMAZON_BOOKS, False), (BX_BOOKS, True)):
        stg = cur.staging.staged(spec, cur.runs.as_dict()[spec.source_name])
        rows = audit.rule_rows(stg, spec.id_column, [audit.published_year_rule("published_year_raw", dot_zero, as_of_year)])
        parts.append(rows.select(F.lit(spec.ledger_table).alias("source_table"), "*"))
    return parts[0].unionByName(parts[1])


def typed_ratings(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    from shelfwise.operators.cleaning import TYPED_RATING_COLUMNS

    return _curation(spark, root, curation, False).typed_ratings.select(*TYPED_RATING_COLUMNS)


def rating_winners(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    from shelfwise.operators.cleaning import TYPED_RATING_COLUMNS

    return _curation(spark, root, curation, False).rating_winners.select(*TYPED_RATING_COLUMNS)


def title_identifier_map(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).title_identifier_map


def link_amazon_titles(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).amazon_links.select("staging_amazon_book_id", "isbn10", "outcome")


def suggest_metadata_links(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    """Books that title-keyed metadata without an exact link probably belongs to, for review."""
    from shelfwise.operators.link_suggestions import suggest_links

    cur = _curation(spark, root, curation, False)
    return suggest_links(cur.amazon_links.where("isbn10 IS NULL"), cur.staged_ratings, cur.best_bx)


def modal_titles(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).modal_titles


def title_conflicts(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).title_conflicts


def best_bx_metadata(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).best_bx


def best_amazon_metadata(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).best_amazon


def resolve_books(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, False).resolved_books


def title_gate_issues(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).title_gate_issues.drop("ingestion_run_id")


def author_tokens(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).author_tokens


def genre_tokens(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).genre_tokens


def core_genres(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_genres


def core_publishers(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_publishers


def core_books(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_books


def core_readers(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_readers


def core_ratings(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_ratings


def core_authors(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_authors


def core_book_authors(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_book_authors


def core_book_genres(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ()).core_book_genres


def rejection_ledger(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    return _curation(spark, root, curation, ("flagged_ratings", "title_identifier_map")).rejection_ledger


# -- serving and analytics ------------------------------------------------------

def book_canonical_genres(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import book_canonical_genres as build

    cur = _curation(spark, root, curation, ("genre_tokens",), warehouse_root)
    return build(cur.core_books, cur.core_book_genres, cur.core_genres)


def _canonical(cur: Model) -> DataFrame:
    from shelfwise.operators.serving import book_canonical_genres as build

    return build(cur.core_books, cur.core_book_genres, cur.core_genres)


def book_rating_stats(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import book_rating_stats as build

    cur = _curation(spark, root, curation, (), warehouse_root)
    return build(cur.core_books, cur.core_ratings)


def genre_rating_stats(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import genre_rating_stats as build

    cur = _curation(spark, root, curation, ("genre_tokens",), warehouse_root)
    return build(_canonical(cur), cur.core_ratings)


def publisher_rating_stats(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import publisher_rating_stats as build

    cur = _curation(spark, root, curation, ("core_publishers",), warehouse_root)
    return build(cur.core_books, cur.core_publishers, cur.core_ratings)


def author_rating_stats(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import author_rating_stats as build

    cur = _curation(spark, root, curation, ("author_tokens",), warehouse_root)
    return build(cur.core_authors, cur.core_book_authors, cur.core_ratings)


def reader_rating_profile(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import reader_rating_profile as build

    cur = _curation(spark, root, curation, ("core_readers",), warehouse_root)
    return build(cur.core_readers, cur.core_ratings)


def metadata_source_mix(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.serving import metadata_source_mix as build

    return build(_curation(spark, root, curation, (), warehouse_root).core_books)


def _default_seed(cur: Model) -> DataFrame:
    from shelfwise.operators.cooccurrence import most_rated_book

    return most_rated_book(cur.core_ratings)


def cooccurrence_scores(spark: SparkSession, root: str, seed: str | None = None, positive: float = 4.0, min_shared: int = 5, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Co-occurrence for ``seed``; by default the book with the most positive
    ratings, the heaviest seed the data holds."""
    from shelfwise.operators.cooccurrence import cooccurrence_scores as build

    cur = _curation(spark, root, curation, ("core_ratings",), warehouse_root)
    return build(cur.core_ratings, seed if seed is not None else _default_seed(cur), positive, min_shared)


def top_cooccurring_books(spark: SparkSession, root: str, seed: str | None = None, positive: float = 4.0, min_shared: int = 5, k: int = 10, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.cooccurrence import top_cooccurring_books as build

    cur = _curation(spark, root, curation, ("core_ratings", "genre_tokens"), warehouse_root)
    return build(
        cur.core_ratings, cur.core_books, _canonical(cur), seed if seed is not None else _default_seed(cur), positive, min_shared, k
    )


def cooccurrence_all_seeds(spark: SparkSession, root: str, positive: float = 4.0, min_shared: int = 5, k: int = 10, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """What ``top_cooccurring_books`` finds, for every book at once."""
    from shelfwise.operators.recommend import cooccurrence_all_seeds as build

    return build(_curation(spark, root, curation, (), warehouse_root).core_ratings, positive, min_shared, k)


def reader_recommendations(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Up to ten unread books for every reader, from those related to the books they liked."""
    from shelfwise.operators.recommend import cooccurrence_all_seeds as relate, reader_recommendations as build
    from shelfwise.session import work_table

    cur = _curation(spark, root, curation, ("core_ratings",), warehouse_root)
    return build(cur.core_ratings, cur.core_books, work_table(relate(cur.core_ratings), "related-books"))


# -- quality --------------------------------------------------------------------

def rejected_counts(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    from shelfwise.operators.quality import rejected_counts as build

    cur = _curation(spark, root, curation, ("flagged_ratings", "title_identifier_map"))
    return build(cur.rejection_ledger, cur.runs.ids())


def reconcile_ratings(spark: SparkSession, root: str, run_id: int | None = None, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import reconcile

    cur = _curation(spark, root, curation, ("flagged_ratings", "title_identifier_map"), warehouse_root)
    rid = cur.runs.ratings if run_id is None else run_id
    return reconcile(rid, cur.staging.ratings(rid), cur.core_ratings, cur.rejection_ledger)


def rejection_profile(spark: SparkSession, root: str, curation: Curation | None = None) -> DataFrame:
    from shelfwise.operators.quality import rejection_profile as build

    cur = _curation(spark, root, curation, ("flagged_ratings", "title_identifier_map"))
    return build(cur.rejection_ledger, cur.staging.load_runs(), cur.runs.ids())


def field_coverage(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import field_coverage as build

    return build(_curation(spark, root, curation, (), warehouse_root).core_books)


def relationship_coverage(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import relationship_coverage as build

    cur = _curation(spark, root, curation, ("author_tokens", "genre_tokens"), warehouse_root)
    return build(cur.core_books, cur.core_book_authors, cur.core_book_genres)


def table_signatures(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import table_signatures as build

    return build(_curation(spark, root, curation, True, warehouse_root).core_tables())


def orphan_report(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import orphan_report as build

    return build(_curation(spark, root, curation, True, warehouse_root).core_tables())


def domain_report(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.quality import domain_report as build

    return build(_curation(spark, root, curation, ("core_ratings",), warehouse_root).core_tables())


def constraint_violations(spark: SparkSession, root: str, curation: Curation | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Every declared constraint of the model and the run tables with its count.  The
    refresh log is that of ``warehouse_root``; without one it is empty."""
    from shelfwise.operators.constraints import constraint_violations as build, model_spec, run_log_spec
    from shelfwise.plans.refresh import REFRESH_LOG_SCHEMA, Warehouse

    cur = _curation(spark, root, curation, True)
    tables = dict(cur.core_tables())
    tables["load_runs"] = cur.staging.load_runs()
    tables["staged_ratings"] = cur.staging.ratings()
    tables["rejection_ledger"] = cur.rejection_ledger
    tables["refresh_log"] = Warehouse(spark, warehouse_root).refresh_events() if warehouse_root else spark.createDataFrame([], REFRESH_LOG_SCHEMA)
    return build(tables, {**model_spec(), **run_log_spec()})


def quarantined_ratings(spark: SparkSession, root: str, out_root: str | None = None, curation: Curation | None = None) -> DataFrame:
    """Raw staged rows of the selected ratings run with a reject_record issue and
    all their reasons, written to their own table and read back."""
    from shelfwise.operators.quarantine import quarantine_ratings
    from shelfwise.session import fresh_work_dir

    cur = _curation(spark, root, curation, ("flagged_ratings", "title_identifier_map"))
    q = quarantine_ratings(cur.staged_ratings, cur.rejection_ledger)
    path = (out_root or fresh_work_dir(spark, "quarantine")) + "/quarantined_ratings"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- publishing ------------------------------------------------------------------

def refresh_core(spark: SparkSession, root: str, warehouse_root: str | None = None, as_of_year: int = 2026, runs: SelectedRuns | None = None) -> DataFrame:
    """Run a full refresh into ``warehouse_root`` (a fresh folder under the
    session's checkpoint directory by default) and return its outcome row.  ``runs``
    names the three runs to read, by default the newest loaded ones."""
    from shelfwise.plans.refresh import refresh_core as run
    from shelfwise.session import fresh_work_dir

    return run(spark, root, warehouse_root or fresh_work_dir(spark, "warehouse"), runs=runs, as_of_year=as_of_year)


def compare_snapshots(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Refresh twice on unchanged staging, the second over the first's published
    snapshot, and compare the nine signatures of the two snapshots."""
    from shelfwise.operators.quality import compare_snapshots as compare, table_signatures
    from shelfwise.plans.refresh import Warehouse, refresh_core as run
    from shelfwise.session import fresh_work_dir

    wh_root = warehouse_root or fresh_work_dir(spark, "warehouse")
    wh = Warehouse(spark, wh_root)
    outcomes = []
    for _ in range(2):
        row = run(spark, root, wh_root).first()
        if row["status"] != "succeeded":
            raise RuntimeError("refresh failed: " + str(row["error_message"]))
        outcomes.append(wh.latest_succeeded())
    first = table_signatures(wh.core(outcomes[0]))
    second = table_signatures(wh.core(outcomes[1]))
    return compare(first, second)


def _two_snapshots(spark: SparkSession, root: str, warehouse_root: str | None, as_of_year: int):
    """The warehouse, with the runs before the newest ones published and then the newest, and
    both refresh ids."""
    from shelfwise.operators.runs import previous_runs
    from shelfwise.plans.refresh import Warehouse, refresh_core as run
    from shelfwise.session import fresh_work_dir

    warehouse = Warehouse(spark, warehouse_root or fresh_work_dir(spark, "warehouse"))
    ids = []
    for runs in (previous_runs(Staging(spark, root).load_runs()), None):
        outcome = run(spark, root, warehouse.root, runs=runs, as_of_year=as_of_year).first()
        if outcome["status"] != "succeeded":
            raise RuntimeError("refresh failed: " + str(outcome["error_message"]))
        ids.append(warehouse.latest_succeeded())
    return warehouse, *ids


def refresh_rating_aggregates(spark: SparkSession, root: str, warehouse_root: str | None = None, as_of_year: int = 2026) -> DataFrame:
    """Store the rating aggregates of the model before the newest loads, refresh the model, bring
    the aggregates up to date and return what changed."""
    from shelfwise.plans.aggregates import AggregateStore

    warehouse, old, new = _two_snapshots(spark, root, warehouse_root, as_of_year)
    store = AggregateStore(spark, warehouse.path("rating_aggregates"))
    store.update(warehouse, old)
    return store.update(warehouse, new)


def catalog_changes(spark: SparkSession, root: str, warehouse_root: str | None = None, as_of_year: int = 2026) -> DataFrame:
    """Books that the newest loads added to the published catalogue, removed from it or changed."""
    from shelfwise.operators.catalog_changes import catalog_changes as compare

    warehouse, old, new = _two_snapshots(spark, root, warehouse_root, as_of_year)
    return compare(warehouse.core(old), warehouse.core(new))


def rating_serving_layouts(spark: SparkSession, root: str, out_root: str | None = None, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Write the book-first and reader-first copies of the ratings and return the
    book-first copy read back."""
    from shelfwise.plans.layouts import write_rating_layouts
    from shelfwise.session import fresh_work_dir

    cur = _curation(spark, root, curation, ("core_ratings",), warehouse_root)
    paths = write_rating_layouts(cur.core_ratings, out_root or fresh_work_dir(spark, "layouts"))
    return spark.read.parquet(paths["by_book"]).select("isbn10", "source_user_id", "score")


def ratings_run_diff(
    spark: SparkSession, root: str, old_run: int | None = None, new_run: int | None = None, curation: Curation | None = None
) -> DataFrame:
    """Reader-book ratings added, removed or rescored between two loaded ratings
    runs: by default the newest other one, and the newest before it.  It reads its own two runs, so a shared
    curation of the selected runs is not used."""
    from shelfwise.operators.run_diff import ratings_run_diff as diff

    staging = Staging(spark, root)
    runs = staging.load_runs().where((F.col("source_name") == RATINGS.source_name) & (F.col("status") == "loaded"))
    loaded = sorted(r["ingestion_run_id"] for r in runs.select("ingestion_run_id").collect())
    if new_run is None:
        new_run = max((r for r in loaded if r != old_run), default=None)
    if old_run is None:
        old_run = max((r for r in loaded if new_run is not None and r < new_run), default=None)
    if old_run not in loaded or new_run not in loaded:
        raise ValueError(f"runs {old_run} and {new_run} are not two loaded ratings runs")
    both = staging.ratings().where(F.col("ingestion_run_id").isin(int(old_run), int(new_run)))
    return diff(both, int(old_run), int(new_run))


def post_refresh_quality_report(
    spark: SparkSession, root: str, warehouse_root: str | None = None, curation: Curation | None = None
) -> DataFrame:
    """The post-refresh quality job as one long table: (report, item, value).

    Orphan checks, domain checks, reconciliation, rejection profile, field and
    relationship coverage, each flattened to named counts; it never raises on
    bad data.  With ``warehouse_root`` it reports on the latest published
    snapshot and its ledger; otherwise on the model built from the latest
    loaded runs."""
    from shelfwise.operators import quality

    staging = Staging(spark, root)
    cur = _curation(spark, root, curation, True, warehouse_root)
    runs, core, ledger = cur.runs, cur.core_tables(), cur.rejection_ledger

    def named(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), F.col("check_name").alias("item"), F.col("violation_count").alias("value"))

    def melt(df: DataFrame, report: str) -> DataFrame:
        cols = [c for c in df.columns if c != "ingestion_run_id"]
        stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in cols)
        return df.selectExpr(f"stack({len(cols)}, {stack}) as (item, value)").select(F.lit(report).alias("report"), "item", "value")

    rec = quality.reconcile(runs.ratings, staging.ratings(runs.ratings), core["core_ratings"], ledger)
    prof = quality.rejection_profile(ledger, staging.load_runs(), runs.ids())
    parts = [
        named(quality.orphan_report(core), "orphans"),
        named(quality.domain_report(core), "domain"),
        melt(rec, "reconciliation"),
        melt(quality.field_coverage(core["core_books"]), "field_coverage"),
        melt(quality.relationship_coverage(core["core_books"], core["core_book_authors"], core["core_book_genres"]), "relationship_coverage"),
        prof.select(
            F.lit("rejection_profile").alias("report"),
            F.concat_ws("/", "source_name", "disposition", "reason_code").alias("item"),
            F.col("affected_records").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- approximate and graph analytics ---------------------------------------------

def approx_distinct_readers(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.sketches import approx_distinct_readers as build

    cur = _curation(spark, root, curation, ("genre_tokens",), warehouse_root)
    return build(_canonical(cur), cur.core_ratings)


def approx_score_quantiles(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.sketches import approx_score_quantiles as build

    cur = _curation(spark, root, curation, ("genre_tokens",), warehouse_root)
    return build(_canonical(cur), cur.core_ratings)


def reader_book_components(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    from shelfwise.operators.graph import reader_book_components as build

    return build(_curation(spark, root, curation, (), warehouse_root).core_ratings)


def rating_score_model(spark: SparkSession, root: str, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Predicted scores of held-out core ratings from reader and book factors."""
    from shelfwise.operators.factorization import predict_held_out_scores

    cur = _curation(spark, root, curation, ("core_ratings",), warehouse_root)
    return predict_held_out_scores(cur.core_ratings)


def similar_books_minhash(spark: SparkSession, root: str, seed: str | None = None, curation: Model | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Near neighbours of a seed book by estimated reader-set Jaccard similarity
    (MinHash, banded); by default the seed is the most-rated book."""
    from shelfwise.operators.similarity import minhash_signatures, similar_books

    cur = _curation(spark, root, curation, ("core_ratings",), warehouse_root)
    if seed is None:
        seed = _default_seed(cur).first()["isbn10"]
    from shelfwise.session import work_table

    signatures = work_table(minhash_signatures(cur.core_ratings), "minhash_signatures")
    return similar_books(signatures, seed)
