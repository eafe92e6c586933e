"""From staging to published snapshots, on the imaginary bookshop."""

import datetime as dt
from collections import Counter

import pytest

from bookshop import CLEAN_RATINGS, CLEAN_TITLES, HARBOUR, LONG, LONGER, MILL, OTHER_TWIN, RATINGS_ROWS, TWIN, write_bookshop
from data_folder import data_dir
from shelfwise.operators import quality
from shelfwise.plans import jobs
from shelfwise.plans.curation import Curation
from shelfwise.plans.refresh import Warehouse, refresh_core
from shelfwise.sources.schemas import LOAD_RUNS_SCHEMA, RATINGS


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bookshop"))
    write_bookshop(spark, root)
    return root


@pytest.fixture(scope="module")
def cur(spark, shop):
    return Curation(spark, shop).materialize()


def test_which_ratings_and_books_are_published(cur):
    ratings = {(r.isbn10, r.source_user_id.lower()): r for r in cur.core_ratings.collect()}
    assert {k: float(r.score) for k, r in ratings.items()} == {
        (MILL, "nora"): 5.0, (MILL, "omar"): 4.5, (MILL, "pia"): 3.0, (HARBOUR, "nora"): 4.5, (HARBOUR, "omar"): 5.0, (HARBOUR, "pia"): 4.0,
        (LONG, "pia"): 4.0, (TWIN, "quin"): 1.0, (OTHER_TWIN, "quin"): 2.0,
    }
    assert ratings[HARBOUR, "omar"].helpful_yes == 3 and ratings[HARBOUR, "pia"].helpful_yes is None
    books = {b.isbn10: b for b in cur.core_books.collect()}
    assert set(books) == {MILL, HARBOUR, LONG, TWIN, OTHER_TWIN}
    assert (books[MILL].metadata_source, books[MILL].published_year, books[MILL].description) == ("combined", 1999, "A mill and its river.")
    assert (books[HARBOUR].title, books[HARBOUR].metadata_source, books[HARBOUR].published_year) == ("Harbour Lights", "bx_metadata", 2010)
    assert books[TWIN].metadata_source == "ratings" and books[TWIN].description is None
    sizes = {name: table.count() for name, table in cur.core_tables().items()}
    assert sizes == {"core_books": 5, "core_readers": 4, "core_ratings": 9, "core_publishers": 1, "core_authors": 3, "core_book_authors": 3, "core_genres": 3, "core_book_genres": 3}


def test_every_issue_is_in_the_ledger(spark, shop, cur):
    found = Counter((r.source_table, r.reason_code) for r in cur.rejection_ledger.collect())
    assert found == {
        ("stg_amazon_rating", "duplicate_user_book_rating"): 2, ("stg_amazon_rating", "invalid_score"): 1, ("stg_amazon_rating", "invalid_user_id"): 1,
        ("stg_amazon_rating", "invalid_helpfulness"): 1, ("stg_amazon_rating", "title_too_long"): 1,
        ("stg_amazon_book", "ambiguous_title_mapping"): 1, ("stg_amazon_book", "unmatched_title"): 1, ("stg_bx_book", "invalid_published_year"): 1,
    }
    row = jobs.reconcile_ratings(spark, shop, curation=cur).first()
    assert (row.staged_rows, row.accepted_rows, row.rejected_rows, row.unexplained_rows) == (14, 9, 5, 0)


def test_serving_views(spark, shop, cur):
    assert {(r.isbn10, r.canonical_genre) for r in jobs.book_canonical_genres(None, None, curation=cur).collect()} == {(MILL, "history"), (MILL, "other"), (HARBOUR, "sci-fi")}
    stats = {r.isbn10: (r.rating_count, str(r.average_score)) for r in jobs.book_rating_stats(None, None, curation=cur).collect()}
    assert stats[MILL] == (3, "4.17") and stats[HARBOUR] == (3, "4.50") and stats[LONG] == (1, "4.00")
    together = jobs.top_cooccurring_books(spark, shop, seed=HARBOUR, min_shared=1, curation=cur).collect()
    assert [(r.isbn10, r.shared_positive_readers, str(r.average_candidate_score)) for r in together] == [(MILL, 2, "4.75"), (LONG, 1, "4.00")]
    gaps = jobs.field_coverage(spark, shop, curation=cur).first()
    assert (gaps.books_without_description, gaps.books_without_published_year, gaps.books_without_publisher, gaps.books_without_language) == (4, 3, 3, 3)


def test_reports_count_faults(spark, cur):
    """A model with links to nowhere and values out of range, made by hand from the sound one."""
    sound = cur.core_tables()
    assert all(r.violation_count == 0 for report in (quality.orphan_report, quality.domain_report) for r in report(sound).collect())
    orphaned = sound | {name: sound[name].where(gone) for name, gone in {"core_books": f"isbn10 != '{MILL}'", "core_readers": "lower(source_user_id) != 'quin'", "core_genres": "genre_name != 'trains'"}.items()}
    counts = {r[0]: r[1] for r in quality.orphan_report(orphaned).collect()}
    assert counts == {"rating_without_book": 3, "rating_without_reader": 2, "book_author_without_book": 2, "book_author_without_author": 0, "book_genre_without_book": 2, "book_genre_without_genre": 1}
    ratings = sound["core_ratings"]
    broken = sound | {
        "core_ratings": ratings.union(ratings.where(f"isbn10 = '{TWIN}'")).selectExpr(*(f"if(isbn10 = '{LONG}', 9.9, score) AS score" if c == "score" else c for c in ratings.columns)),
        "core_books": sound["core_books"].selectExpr(*(f"if(isbn10 = '{LONG}', repeat('x', 501), title) AS title" if c == "title" else c for c in sound["core_books"].columns)),
    }
    counts = {r[0]: r[1] for r in quality.domain_report(broken).collect()}
    assert sorted(counts.values()) == [0, 0, 1, 1, 1] and counts["invalid_rating_score"] == counts["missing_or_long_title"] == 1


def test_a_refresh_repeats_and_a_failed_one_hides_nothing(spark, shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    first = refresh_core(spark, shop, warehouse.root).first()
    assert (first.status, first.books_loaded, first.ratings_loaded) == ("succeeded", 5, 9)
    assert (first.ratings_rows_rejected, first.amazon_rows_rejected, first.bx_rows_rejected) == (5, 2, 0)
    before = warehouse.latest_succeeded()
    assert refresh_core(spark, shop, warehouse.root, _fail_before_publish=True).first().status == "failed"
    assert warehouse.latest_succeeded() == before
    # The same ratings arrive again as run 40: rows of run 21 stay in the ledger.
    again = str(tmp_path / "again")
    start = dt.datetime(2026, 2, 1)
    spark.read.parquet(f"{shop}/load_runs.parquet").union(spark.createDataFrame([(40, RATINGS.source_name, "in/again.csv", None, start, start, "loaded", None)], LOAD_RUNS_SCHEMA)).write.parquet(f"{again}/load_runs")
    rows = spark.createDataFrame([(40_000 + i, 40, *r) for i, r in enumerate(RATINGS_ROWS)], RATINGS.staged_schema())
    spark.read.parquet(f"{shop}/staged_ratings.parquet").union(rows).write.partitionBy("ingestion_run_id").parquet(f"{again}/staged_ratings")
    for table in ("staged_amazon_books", "staged_bx_books"):
        spark.read.parquet(f"{shop}/{table}.parquet").write.parquet(f"{again}/{table}")
    second = jobs.refresh_core(spark, again, warehouse.root).first()
    assert (second.status, second.amazon_rating_run_id) == ("succeeded", 40)
    assert Counter(r.ingestion_run_id for r in warehouse.ledger().collect()) == {21: 6, 22: 2, 23: 1, 40: 6}
    report = {(r.report, r.item): r.value for r in jobs.post_refresh_quality_report(spark, again, warehouse.root).collect()}
    assert report["reconciliation", "unexplained_rows"] == 0 and report["reconciliation", "staged_rows"] == 14


def test_input_without_any_issue(spark, tmp_path):
    root = str(tmp_path / "clean")
    write_bookshop(spark, root, CLEAN_RATINGS, CLEAN_TITLES, [])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    result = refresh_core(spark, root, warehouse.root).first()
    assert (result.status, result.ratings_loaded, result.ratings_rows_rejected) == ("succeeded", 2, 0)
    assert warehouse.ledger().count() == 0
    compared = jobs.compare_snapshots(spark, root, warehouse.root).collect()
    assert len(compared) == 9 and all(r.matches for r in compared)


def test_signatures_do_not_depend_on_partitioning(spark):
    values = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            values.append(sorted(map(tuple, quality.table_signatures(Curation(spark, data_dir("odd")).materialize().core_tables()).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert values[0] == values[1]
