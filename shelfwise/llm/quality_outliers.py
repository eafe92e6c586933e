"""Quality rules with robust multivariate outliers per language and source.

Documents that pass the plain rules are described by transformed statistics.  For each
language and source, a minimum-covariance-determinant estimate finds the mean and
covariance of the three quarters of documents that lie closest together: from
deterministic starts, concentration steps take the closest documents and estimate
again; the start with the smallest determinant goes on.  Documents far from the final
estimate in Mahalanobis distance are rejected.  A step needs partial aggregates per group
only, and a group's estimate is one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import words
from shelfwise.session import work_table

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
LEAST_GROUP = 100
# The least standard deviation taken for each statistic; smaller differences are noise.
FLOORS = (0.08, 0.06, 0.10, 0.10)
D = len(FLOORS)
X = [f"x{i}" for i in range(D)]
M = [f"m{i}" for i in range(D)]
PAIRS = [(i, j) for i in range(D) for j in range(i + 1)]
MEDIAN = 3.357  # of the chi-squared distribution with D = 4 degrees of freedom
CUTOFF = 33.4  # its quantile at one in a million


def repeated_words(found: Column) -> Column:
    """Words in 3-word windows that occur twice or more in the text.

    Windows sorted by hash lie beside their repeats; the positions of those, sorted again,
    cover three words each, less what the next one covers."""
    n = F.size(found)
    at = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)).alias("h"), i.alias("i")))
    # Bound by a lambda, each array is made once.
    once: Callable[[Column, Callable[[Column], Column]], Column] = lambda value, use: F.transform(F.array(value), use)[0]
    same = lambda a, k, own: F.coalesce(F.when(k >= 0, F.get(a, k))["h"] == own["h"], F.lit(False))
    repeats = lambda a: F.array_sort(F.transform(F.filter(a, lambda w, k: same(a, k - 1, w) | same(a, k + 1, w)), lambda w: w["i"]))
    covered = lambda p: F.aggregate(F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return F.when(n >= 4, once(once(F.array_sort(at), repeats), covered)).otherwise(0).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of
    ``text``; null counts as empty.  Lines are those with a word."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")))
    return counted.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "n_repeat_words": repeated_words(F.col("_words")),
    }).drop("_words", "_lines")


def features() -> list[Column]:
    """Mean word length, and the shares of symbols, repeated lines and repeated words."""
    return [F.log(F.col("word_chars") / F.col("n_words")), F.sqrt(F.col("n_symbols") / F.col("word_chars")), F.sqrt(F.col("n_dup_lines") / F.col("n_lines")), F.sqrt(F.col("n_repeat_words") / F.col("n_words"))]


def squared_distance() -> Column:
    """From the estimate's mean, by forward substitution in its Cholesky factor."""
    z: list[Column] = []
    for i in range(D):
        rest = F.col(X[i]) - F.col(M[i])
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * z[j]
        z.append(rest / F.col(f"l{i}{i}"))
    return sum((v * v for v in z[1:]), z[0] * z[0])


def factored(moments: DataFrame) -> DataFrame:
    """Covariances c{i}{j} to the Cholesky factor l{i}{j} and the log of the determinant.  The
    floors are added to the variances, so constant statistics leave the matrix regular."""
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return moments.withColumn("log_det", sum((2 * F.log(f"l{i}{i}") for i in range(1, D)), 2 * F.log("l00"))).drop(*(f"c{i}{j}" for i, j in PAIRS))


def means_and_covariances(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.avg(x).alias(m) for x, m in zip(X, M)), *(F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i, j in PAIRS))


def concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: estimates from the three quarters of each group that are closest."""
    apart = rows.join(estimates, "group").withColumn("d", squared_distance())
    near = work_table(apart.groupBy("group", "start").agg(F.percentile_approx("d", 0.75, 2000).alias("limit")).join(estimates, ["group", "start"]), "mcd-limits")
    close = rows.join(near, "group").where(squared_distance() <= F.col("limit"))
    return work_table(factored(means_and_covariances(close, "group", "start")), "mcd-estimates")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """One row per group of ``rows`` (group, x0, x1, ...): mean, Cholesky factor and the scale that
    makes the median squared distance that of the normal distribution."""
    middle = work_table(rows.groupBy("group").agg(*(F.percentile_approx(x, 0.5, 2000).alias(m) for x, m in zip(X, M))), "mcd-medians")
    spread = work_table(rows.join(middle, "group").groupBy("group", *M).agg(*(F.percentile_approx(F.abs(F.col(x) - F.col(m)), 0.5, 2000).alias(f"s{i}") for i, (x, m) in enumerate(zip(X, M)))), "mcd-spreads")
    scale = [F.greatest(1.4826 * F.col(f"s{i}"), F.lit(FLOORS[i])) for i in range(D)]
    scaled = rows.join(spread, "group").withColumns({f"u{i}": (F.col(X[i]) - F.col(M[i])) / scale[i] for i in range(D)})
    norm = F.sqrt(sum((F.col(f"u{i}") ** 2 for i in range(1, D)), F.col("u0") ** 2))
    # Starts: bounded values, directions alone, and the spreads without any correlation.
    shapes = {"bounded": lambda i: F.tanh(f"u{i}"), "directions": lambda i: F.when(norm > 0, F.col(f"u{i}") / norm * D**0.5).otherwise(0.0)}
    starts = []
    for name, value in shapes.items():
        shape = scaled.withColumns({f"v{i}": value(i) * scale[i] for i in range(D)})
        starts.append(shape.groupBy("group", *M).agg(*(F.avg(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"c{i}{j}") for i, j in PAIRS)).withColumn("start", F.lit(name)))
    starts.append(spread.select("group", *M, *((scale[i] ** 2 if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS), F.lit("spreads").alias("start")))
    found = work_table(factored(starts[0].unionByName(starts[1]).unionByName(starts[2])), "mcd-starts")
    for _ in range(2):
        found = concentrated(rows, found)
    found = work_table(found.withColumn("_place", F.row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))).where("_place = 1").drop("_place"), "mcd-best")
    for _ in range(3):
        found = concentrated(rows, found)
    medians = rows.join(found, "group").groupBy("group").agg((F.percentile_approx(squared_distance(), 0.5, 2000) / MEDIAN).alias("scale"))
    return work_table(found.join(medians, "group").drop("start", "log_det"), "mcd-estimates")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang, source and any other columns but text) with its statistics,
    ``base_failed``, ``distance`` and ``kept``.

    Base rules fail documents with fewer than 50 words or over half of their words in
    repeated windows; they have no distance.  Groups of fewer than 100 other documents share
    one estimate.  Null languages and sources are values of their own.  Columns named like
    the new ones are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("text", *new)))
    # In a struct, no column can clash with those of the estimates.
    stats = text_statistics(docs.select("text", F.to_json(F.struct("lang", "source")).alias("own"), others.alias("row"))).drop("text")
    stats = stats.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    stats = work_table(stats.withColumns(dict(zip(X, (F.when(~F.col("base_failed"), f) for f in features())))), "text-statistics")
    sizes = work_table(stats.where("NOT base_failed").groupBy("own").count().select("own", F.when(F.col("count") >= LEAST_GROUP, F.col("own")).otherwise("").alias("group")), "quality-groups")
    grouped = stats.join(sizes, "own", "left")
    estimates = robust_estimates(grouped.where("NOT base_failed").select("group", *X))
    judged = grouped.join(estimates, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), squared_distance() / F.greatest("scale", F.lit(1.0))))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= CUTOFF)).select("row.*", *new).drop("_")
