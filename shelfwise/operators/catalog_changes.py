"""What changed in the catalogue between two snapshots of the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import ci

EXACT_FIELDS = ("title", "description", "published_year", "language_code", "metadata_source")


def _changed_links(old: DataFrame, new: DataFrame, key: str, name: str) -> DataFrame:
    """(isbn10, name) of books whose set of ``key`` differs, ignoring case and accents.

    Both tables are counted in one pass: a link that isn't on both sides is a difference."""
    side = lambda df, bit: df.select("isbn10", ci(key).alias("_k"), F.lit(bit).alias("_side"))
    links = side(old, 1).union(side(new, 2)).groupBy("isbn10", "_k").agg(F.bit_or("_side").alias("_side"))
    return links.where("_side != 3").select("isbn10").distinct().withColumn(name, F.lit(True))


def catalog_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """(isbn10, change, changed_fields): one row per book that was added, removed or changed.

    ``changed_fields`` names what differs, in ascending order; it is null for added and removed
    books.  Publisher, authors and genres are compared ignoring case and accents, so another
    spelling of the same name is no change."""
    fields = F.struct(*EXACT_FIELDS, "publisher_key")
    books = old["core_books"].select("isbn10", fields.alias("old")).join(new["core_books"].select("isbn10", fields.alias("new")), "isbn10", "full")
    authors = _changed_links(old["core_book_authors"], new["core_book_authors"], "author_key", "authors")
    genres = _changed_links(old["core_book_genres"], new["core_book_genres"], "genre_name", "genres")
    differs = {f: ~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")) for f in EXACT_FIELDS}
    differs |= {"publisher": ~ci("old.publisher_key").eqNullSafe(ci("new.publisher_key")), "authors": F.col("authors").isNotNull(), "genres": F.col("genres").isNotNull()}
    changed = F.array_compact(F.array(*(F.when(differs[f], F.lit(f)) for f in sorted(differs))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    compared = books.join(authors, "isbn10", "left").join(genres, "isbn10", "left").select("isbn10", change.alias("change"), changed.alias("changed_fields"))
    return compared.where("change != 'changed' OR size(changed_fields) > 0").withColumn("changed_fields", F.when(F.col("change") == "changed", F.col("changed_fields")))
