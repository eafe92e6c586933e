"""MinHash signatures of books' reader sets and a banded LSH lookup.

Each book's signature is, for each of ``num_hashes`` seeded hash functions, the
minimum hash over its readers: one grouped aggregate of per-function minimums,
which map tasks pre-aggregate, so a bestseller's readers collapse to one row per
task before the shuffle.  Equal signature components estimate the Jaccard
similarity of two reader sets.  Signatures are cut into bands; books that share
all rows of a band with a seed are its candidate neighbours.  The lookup works
from one seed's signature (a bounded row of numbers), so no pair of books is
ever formed beyond the seed's own candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASHES = 64
ROWS_PER_BAND = 4


def minhash_signatures(ratings: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """(isbn10, h0..h{n-1}): per-function minimum reader hash of each book."""
    readers = ratings.select("isbn10", "source_user_id").distinct()
    mins = [F.min(F.xxhash64(F.col("source_user_id"), F.lit(i))).alias(f"h{i}") for i in range(num_hashes)]
    return readers.groupBy("isbn10").agg(*mins)


def similar_books(signatures: DataFrame, seed_isbn10: str, num_hashes: int = NUM_HASHES,
                  rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """(isbn10, matching_bands, estimated_jaccard) of the seed's LSH candidates:
    books whose signature equals the seed's on every row of at least one band.

    The seed's signature is one row of ``num_hashes`` numbers; it is read once
    and compared as literals, so the lookup is a single filtered scan of the
    signatures with no join."""
    row = signatures.where(F.col("isbn10") == F.lit(seed_isbn10)).first()
    schema = "isbn10 string, matching_bands int, estimated_jaccard double"
    if row is None:
        return signatures.sparkSession.createDataFrame([], schema)
    same = [F.col(f"h{i}") == F.lit(row[f"h{i}"]) for i in range(num_hashes)]
    bands = []
    for b in range(num_hashes // rows_per_band):
        cond = F.lit(True)
        for i in range(b * rows_per_band, (b + 1) * rows_per_band):
            cond = cond & same[i]
        bands.append(F.when(cond, 1).otherwise(0))
    matching = sum(bands, F.lit(0))
    equal = sum((F.when(c, 1).otherwise(0) for c in same), F.lit(0))
    return (
        signatures.where(F.col("isbn10") != F.lit(seed_isbn10))
        .select("isbn10", matching.cast("int").alias("matching_bands"), (equal / F.lit(float(num_hashes))).alias("estimated_jaccard"))
        .where(F.col("matching_bands") > 0)
    )
