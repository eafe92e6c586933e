"""Staging tables of an imaginary bookshop, each book of which stands for one case.

Everything is invented for the tests; identifiers are computed, so they name no real book.

mill      rated twice by two readers; metadata in both catalogs, one year unreadable
harbour   one reader spelled in capitals; two rival rows in the ISBN-keyed catalog
long      a title of exactly 500 characters
longer    a title of 501 characters, which the model refuses
twins     two books with one title, so title-keyed metadata can't choose
"""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.schemas import AMAZON_BOOKS, BX_BOOKS, LOAD_RUNS_SCHEMA, RATINGS


def isbn(number: int) -> str:
    digits = f"{number:09d}"
    check = -sum((10 - i) * int(d) for i, d in enumerate(digits)) % 11
    return digits + ("X" if check == 10 else str(check))


MILL, HARBOUR, LONG, LONGER, TWIN, OTHER_TWIN = (isbn(770000001 + 13 * i) for i in range(6))


def rating(book, title, reader, score, date, votes=("0", "0")):
    return (book, title, reader, score, date, "", *votes)


RATINGS_ROWS = [
    rating(MILL, "The Mill", "nora", "2.0", "2020-01-01"),
    rating(MILL, "The Mill", "nora", "5.0", "2021-03-01"),
    rating(MILL, "The Mill", "omar", "4.0", "2021-04-01"),
    rating(MILL, "The Mill", "omar", "4.5", "2021-04-01"),
    rating(MILL, "The Mill", "pia", "3.0", "2021-05-01"),
    rating(MILL, "The Mill", "rosa", "5.1", "2021-05-02"),
    rating(MILL, "The Mill", "  ", "4.0", "2021-05-03"),
    rating(HARBOUR, "Harbour Lights", "NORA", "4.5", ""),
    rating(HARBOUR, "Harbour Lights", "omar", "5.0", "2022-02-02", ("3", "4")),
    rating(HARBOUR, "Harbour Lights", "pia", "4.0", "2022-02-03", ("4", "3")),
    rating(LONG, "L" * 500, "pia", "4.0", "2022-03-01"),
    rating(LONGER, "M" * 501, "pia", "4.0", "2022-03-02"),
    rating(TWIN, "Twins", "quin", "1.0", "2022-04-01"),
    rating(OTHER_TWIN, "Twins", "quin", "2.0", "2022-04-02"),
]
CLEAN_RATINGS = [r for r in RATINGS_ROWS if r[0] == HARBOUR and r[2] != "pia"]

TITLE_ROWS = [
    ("THE MILL", "A mill and its river.", "Ada Brook, Ben Crag", "Quarry", "Historical Fiction, Trains", "1999"),
    ("Twins", "Which ones?", "Cy Dune", "Quarry", "Horror", "2001"),
    ("Unread", "", "Cy Dune", "", "", ""),
]
CLEAN_TITLES = [("Harbour Lights", "At sea.", "Cy Dune", "Quarry", "Poetry", "2010")]

ISBN_ROWS = [
    (HARBOUR, "Harbour Lights (paperback)", "", "", "", "en", ""),
    (HARBOUR, "Harbour Lights (paperback)", "Cy Dune", "2010.0", "Quarry", "en", "Science Fiction"),
    (MILL, "The Mill", "Zed Other", "20x5", "", "en", ""),
]

RUNS = {RATINGS: 21, AMAZON_BOOKS: 22, BX_BOOKS: 23}


def write_bookshop(spark, root: str, ratings=RATINGS_ROWS, titles=TITLE_ROWS, isbns=ISBN_ROWS) -> None:
    """Loaded runs 21 to 23, and a newer ratings run that is still loading."""
    start = dt.datetime(2026, 1, 5, 7)
    runs = [(run, spec.source_name, f"in/{spec.source_name}.csv", None, start, start, "loaded", None) for spec, run in RUNS.items()]
    runs.append((30, RATINGS.source_name, "in/next.csv", None, start, None, "loading", None))
    spark.createDataFrame(runs, LOAD_RUNS_SCHEMA).write.parquet(f"{root}/load_runs.parquet")
    for (spec, run), rows in zip(RUNS.items(), (ratings, titles, isbns)):
        staged = [(1000 * run + i, run, *row) for i, row in enumerate(rows)]
        if spec is RATINGS:
            staged.append((30_000, 30, *rating(MILL, "The Mill", "too early", "1.0", "2026-01-05")))
        spark.createDataFrame(staged, spec.staged_schema()).write.parquet(f"{root}/{spec.table}.parquet")
