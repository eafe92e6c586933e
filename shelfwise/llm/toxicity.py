"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms: lower-case words and the openings of longer
words, so that inflected forms share evidence, each hashed to 32 bits.  The model
adds a weight per term and, for every pair of terms, the product of their factor
vectors, which lets an insult beside a group mention count for more than the two
alone.  Terms are chosen by how unevenly they fall on the two labels in a
bounded, hash-random sample of labelled documents; the counting runs on Spark,
and the small matrix that remains is fitted by stochastic gradient steps.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from shelfwise.session import work_table

WORD = re.compile(r"[^\W\d_]+")
OPENINGS = (5, 7)
MAX_ROWS = 16_000  # labelled documents that a model learns from


def word_terms(word: str) -> list[int]:
    """Hashes of a lower-case word and of its openings."""
    return [zlib.crc32(word.encode()), *(zlib.crc32(word[:n].encode() + b"*") for n in OPENINGS if len(word) >= n)]


@F.arrow_udf(ArrayType(LongType()))
def text_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The distinct terms of each text."""
    for batch in batches:
        found = ({h for w in set(WORD.findall((t or "").lower())) for h in word_terms(w)} for t in batch.to_pylist())
        yield pa.array([np.sort(np.fromiter(terms, np.int64)) for terms in found], pa.list_(pa.int64()))


@dataclass
class FactorizationMachine:
    """terms: hash -> row of the weights and factors; row 0 belongs to every document."""

    terms: dict[int, int]
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log odds of documents whose term rows lie one after another in ``rows``."""
        v = self.factors[rows]
        sums, squares = np.add.reduceat(v, starts), np.add.reduceat(v * v, starts)
        return np.add.reduceat(self.weights[rows], starts) + 0.5 * (sums * sums - squares).sum(axis=1)


def fit_machine(docs: list[tuple[list[int], int]], terms: list[int], factors: int, epochs: int, seed: int, rate: float = 0.1, penalty: float = 1e-4, batch: int = 64) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss; ``docs`` pairs each document's chosen terms with its label."""
    random = np.random.default_rng(seed)
    place = {t: i + 1 for i, t in enumerate(terms)}
    model = FactorizationMachine(place, np.zeros(len(terms) + 1), random.normal(0, 0.01, (len(terms) + 1, factors)))
    rows = [np.array([0, *(place[t] for t in found)]) for found, _ in docs]
    labels = np.array([y for _, y in docs], float)
    seen_w, seen_v = np.full_like(model.weights, 1e-6), np.full_like(model.factors, 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(docs))
        for at in range(0, len(docs), batch):
            chosen = order[at : at + batch]
            flat = np.concatenate([rows[i] for i in chosen])
            sizes = np.array([len(rows[i]) for i in chosen])
            starts = np.cumsum(sizes) - sizes
            error = 1 / (1 + np.exp(-np.clip(model.margins(flat, starts), -30, 30))) - labels[chosen]
            each, v = np.repeat(error, sizes), model.factors[flat]
            sums = np.repeat(np.add.reduceat(v, starts), sizes, axis=0)
            step_w, step_v = np.zeros_like(model.weights), np.zeros_like(model.factors)
            np.add.at(step_w, flat, each)
            np.add.at(step_v, flat, each[:, None] * (sums - v))
            used = np.unique(flat)
            for x, step, seen in ((model.weights, step_w, seen_w), (model.factors, step_v, seen_v)):
                g = step[used] / len(chosen) + penalty * x[used]
                seen[used] += g * g
                x[used] -= rate * g / np.sqrt(seen[used])
    return model


def train_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS, max_terms: int = 4_000, least_docs: int = 5, least_evidence: float = 15.0, factors: int = 4, epochs: int = 12, seed: int = 11) -> FactorizationMachine:
    """Learn from (text, label) with labels 0 and 1; rows without a label are ignored.

    ``max_rows`` bounds the sample, taken in the order of a hash of the text, and
    ``max_terms`` the terms in the model.  A term needs ``least_docs`` documents and a
    likelihood ratio (G squared) of ``least_evidence``.  Without any labelled row, every
    document scores one half.
    """
    sample = work_table(
        labelled.where(F.col("label").isNotNull()).orderBy(F.xxhash64(F.lit(seed), "text"), "label").limit(max_rows)
        .select(F.col("label").cast("int").alias("label"), text_terms("text").alias("terms")).repartition(16),
        "toxicity-sample",
    )
    n, n1 = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    part = lambda count, of: F.when(count > 0, count * F.log(count * n / (F.col("docs") * of))).otherwise(0.0)
    counts = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"), F.sum("label").alias("toxic"))
    toxic, clean = F.col("toxic"), F.col("docs") - F.col("toxic")
    absent = lambda count, of: F.when(of - count > 0, (of - count) * F.log((of - count) * n / ((n - F.col("docs")) * of))).otherwise(0.0)
    evidence = 2 * (part(toxic, F.lit(n1)) + part(clean, F.lit(n - n1)) + absent(toxic, F.lit(n1)) + absent(clean, F.lit(n - n1)))
    chosen = [r.term for r in counts.where(F.col("docs") >= least_docs).withColumn("g", evidence).where(F.col("g") >= least_evidence).orderBy(F.desc("g"), "term").limit(max_terms).collect()] if 0 < n1 < n else []
    found = F.array_intersect("terms", F.array(*map(F.lit, chosen)).cast("array<long>"))
    return fit_machine([(r.terms, r.label) for r in sample.select("label", found.alias("terms")).collect()], chosen, factors, epochs, seed)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability of label 1, from the whole text.

    Null and empty texts have no terms and get the model's base rate.  An existing
    column of that name is replaced.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            if len(known) > 500_000:
                known.clear()
            rows: list[int] = []
            starts = []
            for t in batch.to_pylist():
                starts.append(len(rows))
                own = {0}
                for w in set(WORD.findall(t.lower())) if t else ():
                    if (found := known.get(w)) is None:
                        found = known[w] = tuple(model.terms[h] for h in word_terms(w) if h in model.terms)
                    if found:
                        own.update(found)
                rows.extend(sorted(own))
            margins = model.margins(np.array(rows), np.array(starts)) if starts else np.empty(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))), pa.float64())

    return docs.withColumn("toxicity", scored(F.col(text)))
