"""Suggested ISBNs for title-keyed metadata whose exact title links to no single book.

A book qualifies if one of the titles that its ratings carry has nearly the same words and an
author agrees.  Comparing every title with every other isn't needed: two word sets that are
similar enough share one of their few rarest words, and the authors have to agree anyway, so
titles meet on an author and a rare word together.  Neither a prolific author nor a common word
gathers many titles then.  What meets is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.isbn import is_valid_isbn10, normalized_identifier
from shelfwise.functions.text import ci, clean_text, is_blank, trim_spaces
from shelfwise.operators.model import author_tokens
from shelfwise.session import work_table

WORD = r"([\p{L}\p{M}\p{Nd}]+)"


def title_words(title: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(title, F.lit(WORD), F.lit(1)))


def shared_spelling(values: DataFrame, column: str) -> DataFrame:
    """(column, same): for every value, one spelling that stands for all that are equal to it
    ignoring case and accents."""
    groups = values.select(column).distinct().groupBy(ci(column).alias("_k")).agg(F.min(column).alias("same"), F.collect_list(column).alias(column))
    return groups.select(F.explode(column).alias(column), "same")


def with_word_sets(titles: DataFrame, least: float) -> DataFrame:
    """``titles`` (title) with ``words``, comparable between titles, and ``rare``, the rarest of
    them: so many that every title with similarity ``least`` or more shares one."""
    each = titles.select("title", F.explode(title_words(F.col("title"))).alias("word"))
    known = each.join(shared_spelling(each, "word"), "word").select("title", F.col("same").alias("word")).distinct()
    counts = known.groupBy("word").agg(F.count("*").alias("n"))
    sets = known.join(counts, "word").groupBy("title").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("words"))
    # Rounded against the limit first, so that 0.75 * 4 stays 3.
    needed = F.ceil(F.size("words") * F.lit(least) - 1e-9)
    return sets.select("title", "words.word", (F.size("words") - needed + 1).cast("int").alias("n")).select("title", F.col("word").alias("words"), F.slice("word", 1, F.col("n")).alias("rare"))


def suggest_links(unlinked: DataFrame, staged_ratings: DataFrame, best_bx: DataFrame, least: float = 0.75) -> DataFrame:
    """(staging_amazon_book_id, isbn10, title_similarity, candidates), one row per metadata row
    of ``unlinked`` for which a book qualifies: the one with the most similar title, the
    smallest ISBN on ties, and how many qualified."""
    row = "staging_amazon_book_id"
    wanted = unlinked.select(row, trim_spaces("title_raw").alias("title"), clean_text("author_raw").alias("author_text"))
    known = staged_ratings.where(is_valid_isbn10("identifier_raw") & ~is_blank("title_raw")).select(normalized_identifier("identifier_raw").alias("isbn10"), trim_spaces("title_raw").alias("title")).distinct()
    by_row = author_tokens(wanted.select(F.col(row).alias("isbn10"), "author_text")).select(F.col("isbn10").alias(row), "author_key")
    by_book = author_tokens(best_bx.select("isbn10", "author_text")).select("isbn10", "author_key")
    by_row, by_book = (work_table(t, "title-authors") for t in (by_row, by_book))
    names = work_table(shared_spelling(by_row.select("author_key").union(by_book.select("author_key")), "author_key"), "author-spellings")
    wanted, known = (work_table(t.drop("author_text"), "titles") for t in (wanted, known))
    sets = work_table(with_word_sets(wanted.select("title").union(known.select("title")).distinct(), least), "title-words")

    def entries(titles: DataFrame, authors: DataFrame, key: str, words: str) -> DataFrame:
        own = titles.join(authors.join(names, "author_key").select(key, "same").distinct(), key)
        return own.join(sets, "title").select(key, "same", F.col("words").alias(words), F.explode("rare").alias("word"))

    met = entries(wanted, by_row, row, "own").join(entries(known, by_book, "isbn10", "other"), ["same", "word"])
    both = F.size(F.array_intersect("own", "other"))
    similar = met.select(row, "isbn10", (both / (F.size("own") + F.size("other") - both)).alias("title_similarity")).where(F.col("title_similarity") >= least)
    best = similar.groupBy(row, "isbn10").agg(F.max("title_similarity").alias("title_similarity"))
    first = Window.partitionBy(row).orderBy(F.col("title_similarity").desc(), F.col("isbn10"))
    ranked = best.withColumns({"place": F.row_number().over(first), "candidates": F.count("*").over(Window.partitionBy(row))})
    return ranked.where("place = 1").select(row, "isbn10", "title_similarity", "candidates")
