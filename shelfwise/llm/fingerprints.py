"""Document fingerprints: the smallest shingle hashes of a text.

A shingle is five consecutive words; a text with fewer words is one shingle, one without
words has none.  The ``SIZE`` smallest different hashes are a sample of the shingles that
every text draws alike, so two fingerprints tell how much their texts share, one tells how
many different shingles its text has, and those of parts merge into that of the whole.
A text with up to ``SIZE`` different shingles is known completely, and so are its results.

All functions take and return columns and run without Python workers.  A null text has the
fingerprint of an empty one, and a null fingerprint counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.line_dedup import let
from shelfwise.llm.words import words

SHINGLE = 5
SIZE = 128


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest different hashes of the text's shingles, in ascending order."""
    # Words are hashed once each; a place beyond the last word is null and doesn't count.
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE))))
    all_of = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda w: F.when(F.size(w) > 0, hashes(w)).otherwise(F.array().cast("array<long>")))
    return F.slice(F.sort_array(F.array_distinct(all_of)), 1, size)


def merge_fingerprints(parts: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for all rows with equal values in ``by``: that of their texts together.

    Each task keeps no more than ``size`` hashes of a group before they move, so a group may
    hold any share of the rows.  Shingles that cross from one part to the next are only in it
    if the parts overlap by four words.  Groups whose texts have no words are left out."""
    hashes = parts.select(*by, F.explode(column).alias("_hash"))
    least = Window.partitionBy(*by).orderBy("_hash")
    # Equal hashes share a rank, so repeated ones don't push others out.
    kept = hashes.withColumn("_rank", F.dense_rank().over(least)).where(F.col("_rank") <= size)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_set("_hash")).alias(column))


def shingle_count(fingerprint: Column, size: int = SIZE) -> Column:
    """How many different shingles the text has: exact below ``size``, else estimated from how
    densely the smallest hashes lie."""
    kept = F.size(fingerprint)
    share = (F.element_at(fingerprint, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(fingerprint.isNull(), 0.0).when(kept < size, kept.cast("double")).otherwise((size - 1) / share)


def _shares(a: Column, b: Column, size: int, result) -> Column:
    """``result`` of how many hashes both have, a has and b has, in the range that both know."""
    empty = F.array().cast("array<long>")
    last = lambda f: F.when(F.size(f) >= size, F.element_at(f, -1)).otherwise(F.lit((1 << 63) - 1))
    known = lambda f, limit: F.filter(f, lambda h: h <= limit)
    pair = F.struct(F.coalesce(a, empty).alias("a"), F.coalesce(b, empty).alias("b"))
    cut = lambda p: let(F.least(last(p["a"]), last(p["b"])), lambda limit: F.struct(known(p["a"], limit).alias("a"), known(p["b"], limit).alias("b")))
    return let(let(pair, cut), lambda p: result(F.size(F.array_intersect(p["a"], p["b"])), F.size(p["a"]), F.size(p["b"])))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The share of all different shingles of two texts that both have, from 0 to 1; 1 if
    neither has any."""
    return _shares(a, b, size, lambda both, x, y: F.when(x + y == 0, 1.0).otherwise(both / (x + y - both)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The share of the different shingles of ``a`` that ``b`` has too; 1 if ``a`` has none.

    Null if ``b`` is so much longer that the range known of it holds no shingle of ``a``."""
    none = F.coalesce(F.size(a), F.lit(0)) == 0
    return F.when(none, 1.0).otherwise(_shares(a, b, size, lambda both, x, y: F.when(x > 0, both / x)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as base64 text, eight bytes for each hash."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
