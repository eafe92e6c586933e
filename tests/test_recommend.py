"""Related books and recommendations against plain counting, on made-up ratings with one reader
who rated everything and one book that nearly everybody rated."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.operators.cooccurrence import cooccurrence_scores, rank_candidates
from shelfwise.operators.recommend import candidate_pairs, cooccurrence_all_seeds, reader_recommendations

SCHEMA = "isbn10 string, source_user_id string, score decimal(2,1)"


@pytest.fixture(scope="module")
def ratings():
    rng = random.Random(6)
    rated = {}
    for reader in range(150):
        taste = reader % 5
        for book in [0] + rng.sample([b for b in range(1, 60) if b % 5 == taste or b % 11 == 0], rng.randrange(12)):
            rated[f"b{book:02d}", f"r{reader}"] = Decimal(rng.choice([20, 35, 40, 45, 50])) / 10
    return rated | {(f"b{b:02d}", "everything"): Decimal("4.5") for b in range(60)}


def plain_related(rated, least, k):
    fans = defaultdict(dict)
    for (book, reader), score in rated.items():
        if score >= 4:
            fans[book][reader] = score
    rows = []
    for seed in fans:
        found = []
        for book in fans:
            shared = fans[seed].keys() & fans[book].keys()
            if book != seed and len(shared) >= least:
                total = sum(int(fans[book][r] * 10) for r in shared)
                found.append((-len(shared), -((20 * total + len(shared)) // (2 * len(shared))), book))
        rows += [(seed, i + 1, book, -n, Decimal(-average) / 100) for i, (n, average, book) in enumerate(sorted(found)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("least, k", [(5, 10), (1, 3), (2, 100)])
def test_related_books_of_every_seed(spark, ratings, least, k):
    df = spark.createDataFrame([(*key, score) for key, score in ratings.items()], SCHEMA)
    found = sorted(tuple(r) for r in cooccurrence_all_seeds(df, min_shared=least, k=k).collect())
    assert found == plain_related(ratings, least, k)
    if least == 5:
        single = rank_candidates(cooccurrence_scores(df, "b00")).orderBy("position").collect()
        assert [(r.isbn10, r.shared_positive_readers) for r in single] == [r[2:4] for r in found if r[0] == "b00"]
        # The reader of everything connects no books by himself.
        liked = df.where("score >= 4").select("isbn10", "source_user_id")
        assert candidate_pairs(liked, 5).count() < 60 * 59 / 2 / 2


def test_pairs_counted_in_many_tasks(spark, ratings):
    fans = defaultdict(set)
    for (book, reader), score in ratings.items():
        if score >= 4:
            fans[book].add(reader)
    liked = spark.createDataFrame([(b, r) for b in fans for r in fans[b]], "isbn10 string, source_user_id string")
    pairs = candidate_pairs(liked, 3, pairs_per_task=200)
    assert pairs.rdd.getNumPartitions() > 10
    found = sorted((*sorted((r.a, r.b)), r.shared) for r in pairs.collect())
    assert found == sorted((a, b, len(fans[a] & fans[b])) for a in fans for b in fans if a < b and len(fans[a] & fans[b]) >= 3)


def test_recommendations_are_new_to_the_reader(spark, ratings):
    df = spark.createDataFrame([(*key, score) for key, score in ratings.items()], SCHEMA)
    books = spark.createDataFrame([(f"b{b:02d}", f"Book {b}") for b in range(60)], "isbn10 string, title string")
    related = plain_related(ratings, 5, 10)
    support = defaultdict(int)
    for (book, reader), score in ratings.items():
        for seed, _, other, shared, _ in related:
            if seed == book and score >= 4 and (other, reader) not in ratings:
                support[reader, other] += shared
    want = defaultdict(list)
    for (reader, book), n in sorted(support.items(), key=lambda x: (-x[1], x[0][1])):
        want[reader].append((book, f"Book {int(book[1:])}", n))
    found = defaultdict(list)
    for r in reader_recommendations(df, books, cooccurrence_all_seeds(df)).orderBy("source_user_id", "position").collect():
        assert r.position == len(found[r.source_user_id]) + 1
        found[r.source_user_id].append((r.isbn10, r.title, r.support))
    assert found == {reader: rows[:10] for reader, rows in want.items()} and "everything" not in found


def test_no_ratings(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cooccurrence_all_seeds(empty).count() == 0
