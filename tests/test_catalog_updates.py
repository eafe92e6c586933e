"""Loads, refreshes and what follows from two snapshots, on the imaginary bookshop."""

import datetime as dt
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from bookshop import CLEAN_RATINGS, CLEAN_TITLES, HARBOUR, ISBN_ROWS, LONG, MILL, RATINGS_ROWS, TITLE_ROWS, TWIN, isbn, rating, write_bookshop
from shelfwise.operators.catalog_changes import catalog_changes
from shelfwise.operators.link_suggestions import suggest_links
from shelfwise.plans import aggregates, jobs, loading
from shelfwise.plans.refresh import Warehouse
from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, LOAD_RUNS_SCHEMA, RATINGS
from test_staging_csv import write_csv


def test_three_loads_publish_together_or_not_at_all(spark, tmp_path):
    def files(name, *rows):
        for (source, spec), own in zip(loading.SOURCES.items(), rows):
            write_csv(tmp_path / name / source / "part.csv", spec, own)
        return {source: str(tmp_path / name / source) for source in loading.SOURCES}

    staging, warehouse = str(tmp_path / "staging"), Warehouse(spark, str(tmp_path / "warehouse"))
    first = loading.load_and_refresh(spark, files("first", RATINGS_ROWS, TITLE_ROWS, []), staging, warehouse.root)
    rows = {r.source_name: tuple(r)[1:] for r in first.collect()}
    assert rows == {"amazon_ratings": (1, "loaded", 14, 5), "amazon_books": (2, "loaded", 3, 2), "bx_books": (3, "loaded", 0, 0)}
    published = warehouse.latest_succeeded()
    broken = files("broken", CLEAN_RATINGS, CLEAN_TITLES, ISBN_ROWS)
    (tmp_path / "broken" / "bx_books" / "part.csv").write_text(",".join(BX_BOOKS.csv_header) + '\r\n"1","t","a","2000.0","p","en","g","one field too many"\r\n')
    with pytest.raises(Exception):
        loading.load_and_refresh(spark, broken, staging, warehouse.root)
    assert warehouse.latest_succeeded() == published and warehouse.refresh_events().count() == 2
    assert {r.ingestion_run_id: r.status for r in spark.read.parquet(f"{staging}/load_runs").groupBy("ingestion_run_id").agg(F.max_by("status", "event_seq").alias("status")).collect()} == {1: "loaded", 2: "loaded", 3: "loaded", 4: "loaded", 5: "loaded", 6: "failed"}
    with pytest.raises(ValueError, match="exactly these sources"):
        loading.load_and_refresh(spark, {"amazon_ratings": "x"}, staging, warehouse.root)


@pytest.fixture(scope="module")
def two_loads(spark, tmp_path_factory):
    """The bookshop, and a newer load of its ratings: one book gone, one new, one rated again."""
    first, root = str(tmp_path_factory.mktemp("shop")), str(tmp_path_factory.mktemp("later"))
    write_bookshop(spark, first)
    start = dt.datetime(2026, 2, 1)
    spark.read.parquet(f"{first}/load_runs.parquet").union(spark.createDataFrame([(40, RATINGS.source_name, "in/later.csv", None, start, start, "loaded", None)], LOAD_RUNS_SCHEMA)).write.parquet(f"{root}/load_runs")
    newer = [r for r in RATINGS_ROWS if r[0] != LONG] + [rating(MILL, "The Mill", "new reader", "5.0", "2026-01-01"), rating(isbn(123456789), "Brand New", "pia", "4.0", "2026-01-01")]
    rows = spark.createDataFrame([(40_000 + i, 40, *r) for i, r in enumerate(newer)], RATINGS.staged_schema())
    spark.read.parquet(f"{first}/staged_ratings.parquet").union(rows).write.partitionBy("ingestion_run_id").parquet(f"{root}/staged_ratings")
    for spec in (AMAZON_BOOKS, BX_BOOKS):
        spark.read.parquet(f"{first}/{spec.table}.parquet").write.parquet(f"{root}/{spec.table}")
    return root


def test_stored_aggregates_follow_the_model(spark, two_loads, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    changed = {r.isbn10: tuple(r)[1:] for r in jobs.refresh_rating_aggregates(spark, two_loads, warehouse.root).collect()}
    number = lambda row: tuple(v if v is None or isinstance(v, (str, int)) else float(v) for v in row)
    assert {k: number(v) for k, v in changed.items()} == {MILL: ("updated", 3, 4.17, 4, 4.38), LONG: ("deleted", 1, 4.0, None, None), isbn(123456789): ("inserted", None, None, 1, 4.0)}
    store = aggregates.AggregateStore(spark, warehouse.path("rating_aggregates"))
    before = store.aggregates()
    assert sorted(before.collect()) == sorted(jobs.book_rating_stats(spark, two_loads, warehouse_root=warehouse.root).collect())
    assert store.update(warehouse).count() == 0 and store.aggregates().inputFiles() == before.inputFiles()

    def stopped(*tables):
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(aggregates, "aggregate_changes", stopped)
    with pytest.raises(RuntimeError, match="midway"):
        store.update(warehouse, 1)
    assert store.aggregates().inputFiles() == before.inputFiles()
    # Both snapshots are published now, so the catalogue can be compared too.
    old, new = warehouse.core(1), warehouse.core(2)
    assert {tuple(r) for r in catalog_changes(old, new).collect()} == {(LONG, "removed", None), (isbn(123456789), "added", None)}
    assert {tuple(r) for r in catalog_changes(new, old).collect()} == {(LONG, "added", None), (isbn(123456789), "removed", None)}


def test_changed_fields(spark):
    """Two made-up catalogues that differ in one respect for each book."""
    books = "isbn10 string, title string, description string, published_year int, language_code string, metadata_source string, publisher_key string"

    def core(rows, authors, genres):
        return {"core_books": spark.createDataFrame(rows, books), "core_book_authors": spark.createDataFrame(authors, "isbn10 string, author_key string"), "core_book_genres": spark.createDataFrame(genres, "isbn10 string, genre_name string")}

    same = ("T", None, 2000, "en", "ratings")
    old = core([("1", *same, "café"), ("2", *same, None), ("3", *same, "x"), ("4", *same, None)], [("1", "zoë"), ("2", "a"), ("2", "b"), ("4", "a")], [("1", "art")])
    new = core([("1", *same, "CAFE"), ("2", "t", None, 2001, "en", "ratings", None), ("3", *same, None), ("4", *same, None)], [("1", "zoe"), ("2", "a"), ("4", "a")], [("1", "Art"), ("4", "new")])
    want = {("2", "changed", ("authors", "published_year", "title")), ("3", "changed", ("publisher",)), ("4", "changed", ("genres",))}
    for a, b in ((old, new), (new, old)):
        assert {(r.isbn10, r.change, tuple(r.changed_fields)) for r in catalog_changes(a, b).collect()} == want


def plain_key(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()


def test_suggested_links_equal_brute_force(spark):
    """Made-up titles of few words, so that many are similar and some tie."""
    rng = random.Random(7)
    words = ["the", "The", "café", "CAFE", "river", "Fluß", "éte", "ete", "of", "stone", "42", "漢", "wind", "a", "night"]
    title = lambda: rng.choice([" ", " - "]).join(rng.choice(words) for _ in range(rng.randrange(1, 8)))
    authors = ["Ana Ruiz", "ana ruíz", "Bo Li", "C. Dee", "Bo Li, C. Dee", None, " , "]
    unlinked = [(i, title(), rng.choice(authors)) for i in range(150)] + [(900, "!!", "Bo Li"), (901, None, "Bo Li")]
    books = [isbn(i * 7919 + 13) for i in range(60)]
    rated = [(rng.choice(books), title()) for _ in range(250)] + [("not an isbn", "the river"), (books[0], "  ")]
    by = {b: rng.choice(authors) for b in books[5:]}
    found = suggest_links(
        spark.createDataFrame(unlinked, "staging_amazon_book_id long, title_raw string, author_raw string"),
        spark.createDataFrame(rated, "identifier_raw string, title_raw string"),
        spark.createDataFrame(list(by.items()), "isbn10 string, author_text string"),
    )
    word_set = lambda t: {plain_key(w) for w in re.findall(r"[^\W_]+", t or "")}
    author_set = lambda a: {plain_key(" ".join(p.split())) for p in (a or "").split(",") if p.strip(" ")}
    want = set()
    for row, own, author in unlinked:
        best = {}
        for book, other in rated:
            x, y = word_set(own), word_set(other)
            if book in by and x and y and len(x & y) / len(x | y) >= 0.75 and author_set(author) & author_set(by[book]):
                best[book] = max(best.get(book, 0), len(x & y) / len(x | y))
        if best:
            book = min(best, key=lambda b: (-best[b], b))
            want.add((row, book, best[book], len(best)))
    assert len(want) > 20 and {tuple(r) for r in found.collect()} == want
