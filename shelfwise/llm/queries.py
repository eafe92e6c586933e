"""The operations of this package over the whole tables of a folder of Parquet files.

Each function takes a session and the folder and returns one row per document,
conversation or result.  Digests stand for long outputs, so that runs compare quickly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import chat_windows, hamming_search, line_dedup, near_duplicates, personal_data, piece_tokens, quality_outliers, secret_ledger, source_mix, toxicity, whitening
from shelfwise.llm.words import word_count
from shelfwise.session import fresh_work_dir, work_table


def tokenizer_file(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def counted(spans: Column, field: str, value) -> Column:
    """How many spans have ``value`` in ``field``."""
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def listed(spans: Column, kind) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors whose sign codes are nearest to those of every 20th vector."""
    codes = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans."""
    found = personal_data.personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, personal_data.KINDS)), s["place"] + 1)
    counts = [counted(F.col("strict"), "place", i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict"), kind), 256).alias("base_sha256"), listed(F.col("spans"), kind).alias("spans"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = quality_outliers.quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, found by way of a new ledger."""
    found = secret_ledger.document_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), fresh_work_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")
    counts = [counted(F.col("secrets"), "kind", k).alias(f"n_{k}") for k in base]
    kind = lambda s: s["kind"]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*base)), kind), 256).alias("base_sha256"), listed(F.col("secrets"), kind).alias("spans"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that stand, or nearly so, in an earlier one."""
    return line_dedup.deduplicate_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from the formatted texts."""
    windows = chat_windows.chat_windows(conversations)
    turns = F.slice(chat_windows.read_turns(F.col("text")), F.col("repeated") + 1, F.lit(1 << 30))
    learnt = F.transform("loss", lambda s: chat_windows.unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    parts = windows.withColumn("turns", turns).select(
        "conv_id", "begin", F.length("text").alias("chars"), F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"), F.array_join(learnt, "").alias("loss"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list(F.struct("begin", "turns", "loss"))).alias("parts"))
    joined = whole.select("conv_id", "n_turns", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.loss", "").alias("loss"), "formatted_chars")
    return joined.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    sizes = work_table(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return source_mix.mix_sources(sizes, sizes).select("doc_id", "size", "source_size", "target", "taken")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def trained_toxicity(spark: SparkSession, sf_dir: str, docs: DataFrame) -> toxicity.FactorizationMachine:
    """A model from the labelled documents of the folder that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    # Sampled before the join, so that only texts to learn from move; the sample's size is fixed.
    sample = labels.orderBy(F.xxhash64(F.lit(3), "doc_id")).limit(toxicity.MAX_ROWS)
    return toxicity.train_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, trained_toxicity(spark, sf_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    found = near_duplicates.near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids and decoded text, as digests."""
    encoded = piece_tokens.encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), tokenizer_file())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, sf_dir: str, k: int = 4) -> DataFrame:
    """The first ``k`` whitened components of every finite vector, one row each.  The fit counts
    each different vector once."""
    given = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(whitening.is_finite(F.col("embedding")))
    vectors = given.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    distinct = work_table(vectors.select("vector").distinct(), "distinct-vectors")
    fitted = whitening.fit_whitening(distinct)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = whitening.identity_error(distinct, fitted, k)
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained[:k]))
    each = vectors.select("vec_id", whitening.deviation(F.col("vector"), fitted).alias("deviation"), F.posexplode(whitening.whitened(F.col("vector"), fitted, k)).alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
