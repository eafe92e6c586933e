"""Scanning every version of every text for secrets, each distinct text once per rule.

Texts are addressed by the SHA-256 of their bytes.  The ledger, a Parquet folder that
only grows, says which rules have read which blob and what they found.  A scan takes
the blobs that some rule hasn't read yet, reads one copy of each, and appends what it
finds; findings are then joined back to every document that holds the blob.  A new
rule, or a new version of one, is a new name in the ledger and reads old blobs again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FINDINGS = "array<struct<start: int, place: int, kind: string, end: int, rule: string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more.
    ``hint`` is a cheaper pattern that every text with a match contains."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1
    hint: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches in code points.  The text between matches comes from a
    split at the same pattern, so running lengths give the positions."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), whole.alias("whole"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["whole"]), F.lit(0))
        own = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"), F.lit(rule.name).alias("rule"))
        found = F.when(F.length(pair["value"]) >= rule.least, F.concat(so_far["found"], F.array(own).cast(FINDINGS))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(rule.hint or rule.pattern), F.aggregate(pairs, start, step)["found"]).otherwise(F.array().cast(FINDINGS))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules, findings), one row per blob.  A missing ledger is started."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    once = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    return spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(once("rules"), once("findings"))


def scan_unseen(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Append to ``ledger`` what the rules find in blobs of ``docs`` (doc_id, text) they haven't read."""
    spark = docs.sparkSession
    names = F.array(*(F.lit(r.name) for r in rules))
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), blob_id(F.col("text")).alias("blob"))
    unseen = (
        versions.groupBy("blob").agg(F.min("doc_id").alias("reader"))
        .join(read_ledger(spark, ledger).select("blob", F.col("rules").alias("done")), "blob", "left")
        .select(F.col("blob").alias("_blob"), "reader", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("todo")).where(F.size("todo") > 0)
    )
    chosen = versions.join(unseen.hint("shuffle_hash"), (F.col("blob") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("reader")))
    found = [F.when(F.array_contains("todo", r.name), matches(F.col("text"), r, i)).otherwise(F.array().cast(FINDINGS)) for i, r in enumerate(rules)]
    # Rows that repeat both id and text have been read twice.
    chosen.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("findings")).dropDuplicates(["blob"]).write.mode("append").parquet(ledger)


def document_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: what the rules find in each text, by start and then in the order
    of the rules.  What other versions of a rule have found stays in the ledger only.

    Null texts count as empty.  Repeated rows get equal findings.  An existing column named
    ``secrets`` is replaced.
    """
    scan_unseen(docs.select("doc_id", "text"), ledger, rules)
    wanted = F.filter("findings", lambda f: f["rule"].isin([r.name for r in rules]))
    known = read_ledger(docs.sparkSession, ledger).select(F.col("blob").alias("_blob"), F.sort_array(wanted).alias("secrets")).where(F.size("secrets") > 0)
    kept = [c for c in docs.columns if c != "secrets"]
    return docs.select(*kept, blob_id(F.col("text")).alias("_own")).join(known, F.col("_own") == F.col("_blob"), "left").select(*kept, F.coalesce("secrets", F.array().cast(FINDINGS)).alias("secrets"))
