"""Recommendations for the whole catalogue: co-occurring books of every book, and what to
offer every reader.

Two books count as related when enough readers rated both highly.  Every two books that a
reader liked are counted, but these pairs never leave the task that counts them: books are
dealt into blocks, and each reader's list is sent, in parts, to one task for every two blocks.
There are enough blocks that a task counts a few million pairs, however much the heaviest
readers rated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.values import mean_2dp, score_tenths
from shelfwise.operators.cooccurrence import positive_ratings
from shelfwise.session import work_table

PAIRS_PER_TASK = 2_000_000


def candidate_pairs(liked: DataFrame, min_shared: int, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(a, b, shared, a_tenths, b_tenths): every two books of ``liked`` (isbn10, source_user_id,
    and tenths if scores matter) that share ``min_shared`` readers, once.

    The last two add up what the shared readers gave either book."""
    tenths = F.col("tenths") if "tenths" in liked.columns else F.lit(0)
    n = F.count("*")
    met = liked.groupBy("source_user_id").agg((n * (n - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    blocks = max(1, math.ceil(math.sqrt(2 * met / pairs_per_task)))
    parts = liked.groupBy("source_user_id", F.pmod(F.xxhash64("isbn10"), F.lit(blocks)).cast("int").alias("i")).agg(F.collect_list(F.struct(F.col("isbn10").alias("book"), tenths.alias("tenths"))).alias("x"))
    both = parts.join(parts.select("source_user_id", F.col("i").alias("j"), F.col("x").alias("y")), "source_user_id").where("i < j OR (i = j AND size(x) > 1)")
    # Dealt by task, equal pairs are together already, so grouping them moves nothing.
    dealt = both.select((F.col("j") * (F.col("j") + 1) / 2 + F.col("i")).cast("int").alias("task"), "x", "y", (F.col("i") == F.col("j")).alias("same")).repartitionById(blocks * (blocks + 1) // 2, "task")
    pairs = dealt.select("task", "same", "y", F.explode("x").alias("x")).select("task", "same", "x", F.explode("y").alias("y")).where("NOT same OR x.book < y.book")
    counted = pairs.groupBy("task", F.col("x.book").alias("a"), F.col("y.book").alias("b")).agg(F.count("*").alias("shared"), F.sum("x.tenths").alias("a_tenths"), F.sum("y.tenths").alias("b_tenths"))
    return counted.where(F.col("shared") >= min_shared).drop("task")


def cooccurrence_all_seeds(ratings: DataFrame, positive: float = 4.0, min_shared: int = 5, k: int = 10) -> DataFrame:
    """(seed_isbn10, position, isbn10, shared_positive_readers, average_candidate_score): for
    every book, the ``k`` books that most of its fans rated highly too.

    The order is that of a single seed: shared readers, then average score, then ISBN."""
    if min_shared < 1:
        raise ValueError("books without a shared reader aren't related: min_shared must be 1 or more")
    liked = work_table(positive_ratings(ratings, positive).select("isbn10", "source_user_id", score_tenths("score").alias("tenths")), "positive-ratings")
    # Numbers in the order of the ISBNs stand for the books until the best are found.
    books = work_table(liked.groupBy("isbn10").count().where(F.col("count") >= min_shared).orderBy("isbn10").select("isbn10", F.monotonically_increasing_id().alias("book")), "liked-books")
    numbered = work_table(liked.join(books, "isbn10").select(F.col("book").alias("isbn10"), "source_user_id", "tenths"), "numbered-ratings")
    entry = lambda seed, other: F.struct(F.col(seed).alias("seed"), F.col(other).alias("other"), F.col(f"{other}_tenths").alias("tenths"))
    scores = candidate_pairs(numbered, min_shared).select("shared", F.explode(F.array(entry("a", "b"), entry("b", "a"))).alias("of")).select(
        "of.seed", "of.other", F.col("shared").alias("shared_positive_readers"), mean_2dp(F.col("of.tenths"), F.col("shared")).alias("average_candidate_score")
    )
    best = Window.partitionBy("seed").orderBy(F.col("shared_positive_readers").desc(), F.col("average_candidate_score").desc(), F.col("other"))
    top = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return top.join(books.toDF("seed_isbn10", "seed"), "seed").join(books.toDF("isbn10", "other"), "other").select("seed_isbn10", "position", "isbn10", "shared_positive_readers", "average_candidate_score")


def reader_recommendations(ratings: DataFrame, books: DataFrame, related: DataFrame, positive: float = 4.0, k: int = 10) -> DataFrame:
    """(source_user_id, position, isbn10, title, support): up to ``k`` books for every reader.

    ``related`` is what ``cooccurrence_all_seeds`` returns.  A book is offered if it is related to
    one that the reader liked, and never if the reader has rated it at any score.  ``support``
    adds up the shared readers over the liked books that it is related to."""
    liked = positive_ratings(ratings, positive).select("source_user_id", F.col("isbn10").alias("seed_isbn10"))
    offers = liked.join(related.select("seed_isbn10", "isbn10", "shared_positive_readers"), "seed_isbn10").groupBy("source_user_id", "isbn10").agg(F.sum("shared_positive_readers").alias("support"))
    new = offers.join(ratings.select("source_user_id", "isbn10"), ["source_user_id", "isbn10"], "left_anti")
    best = Window.partitionBy("source_user_id").orderBy(F.col("support").desc(), F.col("isbn10"))
    kept = new.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return kept.join(books.select("isbn10", "title"), "isbn10", "left").select("source_user_id", "position", "isbn10", "title", "support")
