"""Operators on small hand-built frames: tie-breaks, constraints, graph and sketches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.operators import cooccurrence, dedupe, model, titles
from shelfwise.operators.constraints import TableSpec, constraint_violations, model_spec, run_log_spec
from shelfwise.operators.graph import reader_book_components
from shelfwise.operators.sketches import approx_distinct_readers, approx_score_quantiles

TYPED = "staging_rating_id long, isbn10 string, title string, source_user_id string, score decimal(2,1), review_time date"


def test_winner_tie_breaks(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, "X", "t", "u1", 4.0, d), (2, "X", "t", "u1", 3.0, d),      # equal dates: higher id wins
        (3, "Y", "t", "u2", 4.0, d), (4, "Y", "t", "u2", 2.0, None),   # a date beats NULL
        (5, "Z", "t", "User-1", 4.0, d), (6, "Z", "t", "user-1", 5.0, d),  # one reader ignoring case
        (7, "Z", "t", "user-1 ", 1.0, d),                              # trailing characters differ
    ]
    df = spark.createDataFrame([(a, b, c, u, __import__("decimal").Decimal(str(s)), t) for a, b, c, u, s, t in rows], TYPED)
    winners, losers = dedupe.split_ranked(dedupe.rank_ratings(df))
    assert sorted(r[0] for r in winners.select("staging_rating_id").collect()) == [2, 3, 6, 7]
    assert sorted(r[0] for r in losers.select("staging_rating_id").collect()) == [1, 4, 5]


def test_titles_and_readers_are_compared_once_per_spelling(spark, capsys):
    staged = spark.createDataFrame([("0306406152", "Über", "ann"), ("0306406152", "uber", "Ann")] * 3, "identifier_raw string, title_raw string, user_id_raw string")
    found = titles.title_identifier_map(staged)
    readers = model.core_readers(staged.withColumnRenamed("user_id_raw", "source_user_id"))
    assert [tuple(r) for r in found.collect()] == [("uber", "0306406152", 1)] and [r[0] for r in readers.collect()] == ["Ann"]
    for rows in (found, readers):
        rows.explain()
        assert " HashAggregate(" in capsys.readouterr().out  # a plain distinct() would be left out


def test_one_spelling(spark):
    rows = spark.createDataFrame([(1, "ann"), (2, "Ann"), (3, "Ánn"), (4, "bo"), (5, "bo"), (6, None)], "id int, reader string")
    assert {r["id"]: r["reader"] for r in dedupe.one_spelling(rows, "reader").collect()} == {1: "Ann", 2: "Ann", 3: "Ann", 4: "bo", 5: "bo", 6: None}


def test_key_of_two_columns_ignores_case(spark, capsys):
    ratings = spark.createDataFrame([("A", "ann"), ("A", "Ánn"), ("B", "ann"), ("A", "bo"), ("A", "bo"), (None, "bo")], "isbn10 string, source_user_id string")
    found = constraint_violations({"t": ratings}, {"t": TableSpec(keys=[("pk", ["isbn10", "source_user_id"], True)])})
    assert [r["violation_count"] for r in found.collect()] == [2]
    found.explain()
    assert " HashAggregate(keys=[isbn10" in capsys.readouterr().out.replace("key=", "keys=")  # not sorted by the slow comparison


def test_author_and_genre_tokens(spark):
    eligible = spark.createDataFrame(
        [("A", "Ann  Lee, ann lee,,Bo", "['Fiction', Drama \u00a0Arts ,Fiction"), ("B", "Doe, Jane", None)],
        "isbn10 string, author_text string, genre_text string",
    )
    authors = {(r["isbn10"], r["author_name"]) for r in model.author_tokens(eligible).collect()}
    assert authors == {("A", "Ann Lee"), ("A", "Bo"), ("B", "Doe"), ("B", "Jane")}
    genres = {(r["isbn10"], r["genre_name"]) for r in model.genre_tokens(eligible).collect()}
    assert genres == {("A", "['fiction'"), ("A", "drama arts"), ("A", "fiction")}


def test_top_k_ties_and_missing_genres(spark):
    seed = "S"
    rows = []
    for i in range(5):
        rows.append((seed, f"r{i}", 5.0))
        for b in range(11):
            rows.append((f"B{b:02d}", f"r{i}", 4.0))
    ratings = spark.createDataFrame(
        [(b, u, __import__("decimal").Decimal(str(s))) for b, u, s in rows], "isbn10 string, source_user_id string, score decimal(2,1)"
    )
    books = spark.createDataFrame([(f"B{b:02d}", f"T{b}") for b in range(11)], "isbn10 string, title string")
    canonical = spark.createDataFrame([("B00", "T0", "fiction"), ("B00", "T0", "drama")], "isbn10 string, title string, canonical_genre string")
    top = cooccurrence.top_cooccurring_books(ratings, books, canonical, seed).collect()
    assert [r["isbn10"] for r in top] == [f"B{b:02d}" for b in range(10)]
    assert [r["position"] for r in top] == list(range(1, 11))
    assert top[0]["canonical_genres"] == "drama, fiction" and top[1]["canonical_genres"] is None


def test_constraint_cases(spark):
    """Each bad row added to a valid model is caught with its kind."""
    books = spark.createDataFrame(
        [("0306406152", "T", 2000, "en", "ratings", None), ("0306406152", None, 1400, "en", "ratings", None)],
        "isbn10 string, title string, published_year int, language_code string, metadata_source string, publisher_key string",
    )
    readers = spark.createDataFrame([("a",), ("A",), (None,)], "source_user_id string")
    ratings = spark.createDataFrame(
        [("0306406152", "a", 0.5, 2, 1, 1), ("0306406152", "a", 5.5, None, None, 2), ("0000000000", "zz", 4.0, None, None, 3)],
        "isbn10 string, source_user_id string, score double, helpful_yes long, helpful_total long, source_staging_rating_id long",
    ).withColumn("score", F.col("score").cast("decimal(2,1)"))
    book_authors = spark.createDataFrame([("0306406152", "nobody")], "isbn10 string, author_key string")
    authors = spark.createDataFrame([("someone", "Someone")], "author_key string, author_name string")
    book_genres = spark.createDataFrame([("0306406152", "nothing")], "isbn10 string, genre_name string")
    genres = spark.createDataFrame([("drama", "other")], "genre_name string, canonical_genre string")
    publishers = spark.createDataFrame([], "publisher_key string, publisher_name string")
    tables = {
        "core_books": books, "core_readers": readers, "core_ratings": ratings, "core_book_authors": book_authors,
        "core_authors": authors, "core_book_genres": book_genres, "core_genres": genres, "core_publishers": publishers,
    }
    got = {(r["table"], r["constraint"]): r["violation_count"] for r in constraint_violations(tables).collect()}
    assert got[("core_readers", "nn_source_user_id")] == 1
    assert got[("core_books", "nn_title")] == 1
    assert got[("core_books", "pk_book_isbn10")] == 1
    assert got[("core_readers", "uq_reader_source_user_id")] == 1
    assert got[("core_ratings", "pk_rating_book_reader")] == 1
    assert got[("core_books", "published_year_range")] == 1
    assert got[("core_ratings", "score_range")] == 2
    assert got[("core_ratings", "helpful_yes_within_total")] == 1
    assert got[("core_ratings", "fk_rating_book")] == 1
    assert got[("core_ratings", "fk_rating_reader")] == 1
    assert got[("core_book_authors", "fk_book_author_author")] == 1
    assert got[("core_book_genres", "fk_book_genre_genre")] == 1
    assert got[("core_books", "fk_book_publisher")] == 0


def test_constraints_of_run_tables(spark):
    runs = spark.createDataFrame([(1,)], "ingestion_run_id long")
    ledger = spark.createDataFrame(
        [(1, "t", 5, "bad", "reject_record", None), (1, "t", 5, "bad", "null_field", None), (9, "t", 6, "bad", "other", None)],
        "ingestion_run_id long, source_table string, source_record_id long, reason_code string, disposition string, reason_detail string",
    )
    log = spark.sql("SELECT 1L refresh_id, 0 event_seq, 1L amazon_rating_run_id, 8L amazon_book_run_id, 1L bx_book_run_id, 'done' status, now() event_time, '' error_message")
    ratings = spark.sql("SELECT 7L source_staging_rating_id")
    staged = spark.sql("SELECT 6L staging_rating_id")
    spec = {k: v for k, v in run_log_spec().items() if k != "load_runs"}
    ratings_spec = model_spec()["core_ratings"]
    ratings_spec.not_null, ratings_spec.checks, ratings_spec.keys = [], [], []
    spec["core_ratings"] = ratings_spec
    tables = {"load_runs": runs, "rejection_ledger": ledger, "refresh_log": log, "core_ratings": ratings, "staged_ratings": staged}
    got = {r["constraint"]: r["violation_count"] for r in constraint_violations(tables, spec).collect() if r["violation_count"]}
    assert got == {
        "uq_rejected_record_rule": 1, "disposition_enum": 1, "fk_rejected_record_run": 1,
        "refresh_status_enum": 1, "fk_refresh_amazon_book_run_id": 1, "fk_rating_staging_row": 1,
    }


def test_width_and_range_limits(spark):
    """One value at each limit passes and one beyond it fails."""
    widths = {"source_name": 64, "source_file": 255, "error_message": 1000}
    rows = [(1, *("x" * n for n in widths.values())), (2, *("x" * (n + 1) for n in widths.values()))]
    runs = spark.createDataFrame(rows, "ingestion_run_id long, source_name string, source_file string, error_message string").selectExpr("*", "now() started_at", "'loaded' status", "'' || repeat('a', 64) source_sha256")
    keys = lambda name: spark.createDataFrame([("k" * 500, "n"), ("j" * 501, "n")], f"{name}_key string, {name}_name string")
    ratings = spark.createDataFrame([(0, 2**32 - 1), (2**32, 2**32)], "helpful_yes long, helpful_total long")
    spec = model_spec()
    spec["core_ratings"].not_null, spec["core_ratings"].keys, spec["core_ratings"].references = [], [], []
    spec["core_ratings"].checks = [c for c in spec["core_ratings"].checks if c[0].startswith("helpful")]
    tables = {"load_runs": runs, "core_publishers": keys("publisher"), "core_authors": keys("author"), "core_ratings": ratings}
    got = {r["constraint"]: r["violation_count"] for r in constraint_violations(tables, spec | run_log_spec()).collect() if r["violation_count"]}
    limits = ["source_name_length", "source_file_length", "run_error_message_length", "publisher_key_length", "author_key_length", "helpful_yes_range", "helpful_total_range"]
    assert got == dict.fromkeys(limits, 1)


def _components_by_hand(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, r in edges:
        parent[find(("b", b))] = find(("r", r))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "b")
        for n in members:
            label[n] = smallest
    return label


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = {(f"B{rnd.randrange(60):03d}", f"u{rnd.randrange(80)}") for _ in range(120)}
    edges |= {("B000", f"u{i}") for i in range(0, 80, 9)}  # a hub book
    edges |= {(f"C{i:03d}", f"chain{i}") for i in range(6)} | {(f"C{i + 1:03d}", f"chain{i}") for i in range(5)}
    ratings = spark.createDataFrame(sorted(edges), "isbn10 string, source_user_id string")
    got = {(r["node_type"][0], r["node"]): r["component"] for r in reader_book_components(ratings).collect()}
    assert got == _components_by_hand(edges)


def test_sketch_bounds(spark):
    rnd = random.Random(3)
    rows = [(f"B{rnd.randrange(50)}", f"u{rnd.randrange(3000)}", __import__("decimal").Decimal(str(rnd.choice([1.0, 2.5, 3.0, 4.0, 4.5, 5.0])))) for _ in range(20000)]
    ratings = spark.createDataFrame(rows, "isbn10 string, source_user_id string, score decimal(2,1)")
    canonical = spark.createDataFrame([(f"B{i}", "t", "even" if i % 2 == 0 else "odd") for i in range(50)], "isbn10 string, title string, canonical_genre string")
    exact = {}
    scores = {}
    for b, u, s in rows:
        g = "even" if int(b[1:]) % 2 == 0 else "odd"
        exact.setdefault(g, set()).add(u)
        scores.setdefault(g, []).append(s)
    for r in approx_distinct_readers(canonical, ratings).collect():
        assert abs(r["approx_readers"] - len(exact[r["canonical_genre"]])) <= 0.05 * len(exact[r["canonical_genre"]])
    for r in approx_score_quantiles(canonical, ratings).collect():
        s = sorted(scores[r["canonical_genre"]])
        n = len(s)
        assert r["ratings"] == n
        for q, v in ((0.5, r["median_score"]), (0.9, r["p90_score"])):
            positions = [i for i, x in enumerate(s) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_minhash_estimates_track_exact_jaccard(spark):
    """Made-up reader sets with known overlaps against brute-force Jaccard."""
    from shelfwise.operators.similarity import minhash_signatures, similar_books

    rnd = random.Random(5)
    base = [f"u{i}" for i in range(200)]
    sets = {"SEED": set(base[:100])}
    for k, keep in enumerate([1.0, 0.9, 0.7, 0.5, 0.2, 0.0]):
        kept = set(rnd.sample(base[:100], int(100 * keep)))
        sets[f"B{k}"] = kept | set(base[100:100 + (100 - len(kept))])
    rows = [(b, u) for b, us in sets.items() for u in us]
    ratings = spark.createDataFrame(rows, "isbn10 string, source_user_id string")
    got = {r["isbn10"]: r["estimated_jaccard"] for r in similar_books(minhash_signatures(ratings), "SEED").collect()}
    exact = {b: len(us & sets["SEED"]) / len(us | sets["SEED"]) for b, us in sets.items() if b != "SEED"}
    for b, j in exact.items():
        if j >= 0.7:
            assert b in got
        if b in got:
            assert abs(got[b] - j) <= 0.2
    assert "B5" not in got
    assert similar_books(minhash_signatures(ratings), "UNKNOWN").count() == 0
