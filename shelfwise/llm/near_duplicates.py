"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the multiset of its five-word shingles.  Every occurrence of a shingle
is a strip of unit width; hashed darts fall on it as a Poisson process in rank, the
same ones in every document that holds it.  A document throws just the darts whose
rank is low enough to reach all coordinates, about k log k in total however long it is,
and keeps the earliest per coordinate.  Two documents agree on a coordinate with a
probability equal to their weighted Jaccard similarity.

Copies with equal words are folded first.  Documents that share a band of coordinates
meet in a bucket, where each is compared with the bucket's smallest document, and
those that differ from it with all others, block by block.  Signatures settle only what is
four standard errors from the limit; between, the shingles themselves are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shelfwise.operators.graph import star_components
from shelfwise.session import work_table

SHINGLE = 5
COORDINATES = 256
BAND = 8
BLOCK = 512
BLOCK_BYTES = 1 << 25
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SKETCH = StructType([StructField("bands", ArrayType(LongType())), StructField("signature", BinaryType())])


def mixed(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_items(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(items, document of each) from word hashes of documents that lie one after another.

    A document shorter than a shingle is one shingle of all its words.  The second and
    later occurrences of a shingle in a document are items of their own."""
    ends = np.cumsum(sizes)
    document = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(hashes))  # words from here to the document's end
    value = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE):
        there = left > i
        value[there] = mixed(value[there] * GOLDEN + hashes[np.flatnonzero(there) + i])
    whole = (left >= SHINGLE) | (left == np.repeat(sizes, sizes))
    value, document = value[whole], document[whole]
    order = np.lexsort((value, document))
    value, document = value[order], document[order]
    place = np.arange(len(value))
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (document[1:] != document[:-1])
    return mixed(value + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64) * GOLDEN), document


def dart_signatures(items: np.ndarray, document: np.ndarray, n: int, k: int = COORDINATES) -> np.ndarray:
    """An (n, k) array of hashes: the earliest dart of each document on each coordinate.
    Every document needs an item."""
    earliest = np.full(n * k, np.iinfo(np.uint64).max, np.uint64)
    weight = np.bincount(document, minlength=n)
    reach, todo = k * (math.log(k) + 2), np.arange(n)
    while len(todo):
        wanted = np.zeros(n, bool)
        wanted[todo] = True
        live = np.flatnonzero(wanted[document])
        item, own = items[live], document[live]
        limit, rank, throw = reach / weight[own], np.zeros(len(live)), 0
        while len(item):
            throw += 1
            dart = mixed(item + GOLDEN * np.array([throw], np.uint64))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            hit = rank <= limit
            item, own, limit, rank, dart = item[hit], own[hit], limit[hit], rank[hit], mixed(dart[hit])
            # Non-negative floats order like their bit patterns.
            when = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(earliest, own * k + (dart >> np.uint64(32)).astype(np.int64) % k, when | (dart & np.uint64(0xFFFFFFFF)))
        # A few documents leave a coordinate empty; they throw again, further.
        todo = np.flatnonzero((earliest.reshape(n, k) == np.iinfo(np.uint64).max).any(axis=1))
        reach *= 2
    return mixed(earliest).reshape(n, k)


@F.arrow_udf(SKETCH)
def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Band keys and a one-byte-per-coordinate signature from each document's word hashes."""
    for batch in batches:
        sizes = np.asarray(batch.value_lengths().fill_null(0))
        hashes = np.asarray(batch.flatten()).view(np.uint64)
        ends = np.cumsum(sizes)
        bands = np.zeros((len(sizes), COORDINATES // BAND), np.int64)
        signature = np.zeros((len(sizes), COORDINATES), np.uint8)
        at = 0
        while at < len(sizes):  # slices of bounded size, or one long document
            to = max(at + 1, min(at + 1024, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 1_000_000, "right"))))
            some = np.flatnonzero(sizes[at:to]) + at
            if len(some):
                items, document = shingle_items(hashes[(ends[at - 1] if at else 0) : ends[to - 1]], sizes[some])
                full = dart_signatures(items, document, len(some))
                signature[some] = (full & np.uint64(255)).astype(np.uint8)
                key = np.broadcast_to(np.arange(COORDINATES // BAND, dtype=np.uint64), bands[some].shape).copy()
                for i in range(BAND):
                    key = mixed(key * GOLDEN + full[:, i::BAND])
                bands[some] = key.view(np.int64)
            at = to
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel()))
        yield pa.StructArray.from_arrays([lists, pa.array([row.tobytes() for row in signature], pa.binary())], ["bands", "signature"])


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity from one-byte coordinates, of which 1 in 256 agree by chance."""
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


@F.arrow_udf(BinaryType())
def shingle_sets(words: pa.Array) -> pa.Array:
    """The sorted 32-bit hashes of each document's shingles."""
    rows = (np.asarray(w.values).view(np.uint64) for w in words)
    return pa.array([np.unique((shingle_items(w, np.array([len(w)]))[0] >> np.uint64(32)).astype(np.uint32)).tobytes() for w in rows], pa.binary())


def shared_part(a: bytes, b: bytes) -> float:
    """The Jaccard similarity of two shingle sets."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def new_links(left: np.ndarray, right: np.ndarray, similar: np.ndarray, unsure: np.ndarray, verified: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Of all (left, right) pairs that are similar, or unsure but verified, just enough to connect
    what they connect.  Pairs that others connect already aren't verified."""
    nodes, group = np.unique(np.concatenate([left, right]), return_inverse=True)
    group = group.copy()
    label = np.arange(len(nodes))
    mine, theirs = group[: len(left)], group[len(left) :]
    for i in np.flatnonzero(similar.any(axis=1)):
        others = theirs[similar[i]]
        labels, first = np.unique(label[others], return_index=True)
        for j in others[first[labels != label[mine[i]]]]:
            yield int(nodes[mine[i]]), int(nodes[j])
        label[np.isin(label, labels)] = label[mine[i]]
    for i in np.flatnonzero(unsure.any(axis=1)):
        for j in np.flatnonzero(unsure[i] & (label[theirs] != label[mine[i]])):
            if label[theirs[j]] != label[mine[i]] and verified(i, j):
                yield int(left[i]), int(right[j])
                label[label == label[theirs[j]]] = label[mine[i]]


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id), one row per row of ``docs`` (doc_id, text) with an id.

    ``group_id`` is the smallest id among the documents connected by links of at least
    ``similarity`` in weighted Jaccard similarity of five-word shingles.  Words are runs of letters and digits in lower case.
    Texts without words, null ones included, are never linked: each is its own group.
    Other columns are ignored.
    """
    margin = 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    least, sure = similarity - margin, similarity + margin

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, COORDINATES) for s in (a, b))
        return pa.array(agreement(x, y))

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([shared_part(x, y) >= similarity for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    def linked(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for i in range(batch.num_rows):
                row = {name: batch[name][i].values for name in batch.schema.names}
                a, b = (np.asarray(row[s]) for s in ("a_ids", "b_ids"))
                x, y = (np.frombuffer(b"".join(row[s].to_pylist()), np.uint8).reshape(-1, COORDINATES) for s in ("a_signatures", "b_signatures"))
                alike = np.stack([agreement(s, y) for s in x])
                verified = lambda i, j: shared_part(row["a_shingles"][i].as_py(), row["b_shingles"][j].as_py()) >= similarity
                found += new_links(a, b, alike >= sure, (alike >= least) & (alike < sure), verified)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in range(2)], names=["a", "b"])

    word = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.transform(word, lambda w: F.xxhash64(w)).alias("words"))
    content = F.when(F.size("words") > 0, F.struct(F.xxhash64(F.lit(1), "words").alias("x"), F.xxhash64(F.lit(2), "words").alias("y")))
    every = work_table(hashed.select("doc_id", content.alias("content"), sketches("words").alias("sketch")), "document-sketches")
    classes = work_table(every.where("content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id")), "document-classes")
    chosen = every.join(classes, ["doc_id", "content"], "left_semi")
    keys = chosen.select("doc_id", F.explode("sketch.bands").alias("key")).distinct()
    buckets = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("doc_id").alias("first")).where("members > 1")
    met = work_table(keys.join(buckets, "key"), "document-buckets")
    signatures = work_table(chosen.join(met.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "sketch.signature").dropDuplicates(["doc_id"]), "document-signatures")

    def shingles_of(ends: DataFrame) -> DataFrame:
        """(doc_id, shingles) of the given documents."""
        # Once their ids are stored, Spark knows how few they are, and sends them to the texts instead of moving all texts.
        ends = work_table(ends, "compared-documents")
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(ends, "doc_id", "left_semi").select("doc_id", F.transform(word, lambda w: F.xxhash64(w)).alias("words"))
        own = texts.where("size(words) > 0").withColumn("content", content).join(classes, ["doc_id", "content"], "left_semi").dropDuplicates(["doc_id"])
        return work_table(own.select("doc_id", shingle_sets("words").alias("shingles")), "document-shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        """Those (a, b) whose shingles are similar enough."""
        pairs = work_table(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "document-pairs")
        sets = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        return work_table(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(similar("x", "y")).select("a", "b"), "document-verified")

    # Each document with the first of its buckets.
    pairs = met.where("doc_id != first").select("doc_id", "first").distinct()
    first = signatures.select(F.col("doc_id").alias("first"), F.col("signature").alias("other"))
    estimated = work_table(pairs.join(signatures, "doc_id").join(first, "first").select("doc_id", "first", estimate("signature", "other").alias("alike")), "document-estimates")
    near = verified(estimated.where((F.col("alike") >= least) & (F.col("alike") < sure)).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    known = near.select(F.col("a").alias("doc_id"), F.col("b").alias("first"), F.lit(True).alias("near"))
    compared = work_table(estimated.join(known, ["doc_id", "first"], "left").select("doc_id", "first", ((F.col("alike") >= sure) | F.col("near").isNotNull()).alias("close")), "document-links")

    # Those unlike it, with everything else in the bucket.  Shingles travel along, so that unsure
    # pairs are settled where they meet; blocks hold a bounded number of documents and bytes.
    known = met.join(compared, ["doc_id", "first"], "left")
    members = work_table(known.join(known.where("NOT close").select("key").distinct(), "key", "left_semi"), "open-buckets")
    members = members.join(signatures, "doc_id").join(shingles_of(members.select("doc_id").distinct()), "doc_id")
    bytes_of = members.groupBy("key").agg(F.sum(F.octet_length("shingles")).alias("bytes"))
    block = F.pmod(F.xxhash64("doc_id"), F.greatest(F.ceil(F.col("members") / BLOCK), F.ceil(F.col("bytes") / BLOCK_BYTES)))
    members = members.join(bytes_of, "key").withColumn("block", block)
    gathered = lambda side: [F.collect_list(c).alias(f"{side}_{n}") for c, n in (("doc_id", "ids"), ("signature", "signatures"), ("shingles", "shingles"))]
    apart = members.where("NOT close").groupBy("key", "block").agg(*gathered("a")).drop("block")
    all_of = members.where("doc_id != first").groupBy("key", "block").agg(*gathered("b")).drop("block")
    rest = work_table(apart.join(all_of, "key").drop("key").mapInArrow(linked, "a long, b long"), "document-rest")

    groups = star_components(compared.where("close").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(rest))
    named = classes.join(groups, classes["doc_id"] == groups["node"], "left").select("content", F.coalesce("component", "doc_id").alias("group_id"))
    return every.select("doc_id", "content").join(named, "content", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
