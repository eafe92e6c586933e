"""The trie of conversation prefixes: which conversations begin alike, and for how long.

Every prefix of a conversation gets a digest that follows from the prefix before it, so
texts move once and only digests afterwards.  Most prefixes belong to one conversation.  A
count-min sketch of all digests never counts too low, so where it says one, the prefix is
proved to be the only one of its kind and its node is built where it is.  Only prefixes that
the sketch can't clear are grouped by digest.  What a node needs to know of its subtree is
summed along each conversation from its end, then over the conversations that pass through
the node, so no step goes through the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import work_table

ROOT = bytes(16)
SKETCH_ROWS = 3
PIECE = 1 << 16
LEAST_WIDTH = 1 << 16
MOST_WIDTH = 1 << 27  # cells a row; a cell is one bit once counted, so 48 MB in all


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, last): one row per conversation and prefix, the
    empty one included; ``last`` marks the whole conversation."""

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, row, out = object(), None, []
        names = ["conv_id", "depth", "node", "parent", "chars", "last"]
        packed = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()))], names=names)
        for batch in batches:
            for own, is_turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
                if own != conv:
                    if row:
                        out.append((*row, True))
                    conv, row = own, (own, 0, ROOT, None, 0)
                if is_turn:
                    out.append((*row, False))
                    said = role.encode("utf-8", "surrogatepass")
                    digest = hashlib.blake2b(b"%b%d:%b" % (row[2], len(said), said), digest_size=16)
                    digest.update(text.encode("utf-8", "surrogatepass"))
                    row = (own, row[1] + 1, digest.digest(), row[2], len(text))
            yield packed(out)
            out = []
        if row:
            yield packed([(*row, True)])

    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        own = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn"))
        rows = rows.unionByName(own, allowMissingColumns=True)
    # Dealt by a hash of its own: Spark may take a union of inputs that are each dealt by conv_id
    # as dealt already, though adaptive execution has put their partitions together differently.
    ordered = rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(chained, "conv_id long, depth long, node binary, parent binary, chars long, last boolean")


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The sketch cell of every digest in each row of the sketch."""
    parts = np.frombuffer(b"".join(nodes.to_pylist()), np.uint32).reshape(-1, 4)
    return (parts[:, :SKETCH_ROWS] & np.uint32(width - 1)).astype(np.int64).T


def _shared_cells(prefixes: DataFrame, width: int) -> np.ndarray:
    """Bits that tell which cells of the sketch hold two prefixes or more.

    Tasks count into a sketch of their own, up to two in a cell, and its pieces are added up
    piece by piece on different tasks.  Only the finished bits come to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for own, cells in zip(counts, _cells(batch["node"], width)):
                found, times = np.unique(cells, return_counts=True)
                own[found] = np.minimum(own[found] + np.minimum(times, 2), 2)
        for i, piece in enumerate(counts.reshape(-1, PIECE)):
            if piece.any():
                yield pa.RecordBatch.from_pydict({"piece": [i], "counts": [piece.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        done = lambda: pa.RecordBatch.from_pydict({"piece": [at], "bits": [np.packbits(total == 2).tobytes()]})
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
                if piece != at:
                    if at is not None:
                        yield done()
                    at, total = piece, np.zeros(PIECE, np.uint8)
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        if at is not None:
            yield done()

    pieces = prefixes.select("node").mapInArrow(count, "piece long, counts binary").repartition("piece").sortWithinPartitions("piece").mapInArrow(add, "piece long, bits binary")
    bits = np.zeros((SKETCH_ROWS * width // PIECE, PIECE // 8), np.uint8)
    for row in pieces.collect():
        bits[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids of the conversations that end at a node, in
    ascending order.  Ids stream through the hash, however many end at one node."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            found = []
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if node == at:
                    digest.update(b",%d" % conv)
                else:
                    if at is not None:
                        found.append((at, digest.hexdigest()))
                    at, digest = node, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())], names=["node", "ends_sha256"])
        if at is not None:
            yield pa.RecordBatch.from_pydict({"node": [at], "ends_sha256": [digest.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, "node binary, ends_sha256 string")


def _digest_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (null first), then role and text; a null role or text counts
    as empty, and rows without conv_id are ignored.  ``conversations`` may name conversations
    (conv_id) that have no turns.  The empty prefix is the root; without any conversation
    there is none.  Other columns are ignored.

    - conv_id: the smallest conversation that begins so; depth: the prefix's turns
    - parent_conv_id: conv_id of the prefix that is one turn shorter; null for the root
    - n_convs: conversations that begin so; n_children: different next turns
    - n_leaves: nodes without a next turn in the subtree, the node itself included
    - saved_tokens: characters that needn't be stored again in the subtree, where each turn is
      kept once instead of once a conversation
    - ends_sha256: SHA-256 of the ids of the conversations that end here, ascending and joined by commas
    """
    prefixes = work_table(_prefixes(turns, conversations), "prefixes")
    width = min(MOST_WIDTH, max(LEAST_WIDTH, 1 << (8 * prefixes.count()).bit_length()))
    bits = turns.sparkSession.sparkContext.broadcast(_shared_cells(prefixes, width))

    @F.arrow_udf("boolean")
    def maybe_shared(nodes: pa.Array) -> pa.Array:
        found = np.ones(len(nodes), bool)
        for own, cells in zip(bits.value, _cells(nodes, width)):
            found &= (own[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
        return pa.array(found)

    root = F.col("depth") == 0
    screened = prefixes.withColumns({"shared": root | maybe_shared("node"), "below_shared": maybe_shared(F.coalesce("parent", "node"))})
    screened = work_table(screened.withColumn("below_shared", F.when(F.col("depth") == 1, True).otherwise(F.col("below_shared") & ~root)), "screened-prefixes")
    alone, grouped = screened.where("NOT shared"), screened.where("shared")

    ended = F.sum(F.col("last").cast("long"))
    nodes = work_table(grouped.groupBy("node", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ended.alias("n_ends")), "shared-prefixes")

    # From each conversation's end: characters told again, and leaves.  A node's own characters
    # and, if no conversation goes on from it, its leaf are booked on its smallest conversation.
    entry = lambda df, node, chars, leaves: df.select("conv_id", "depth", node.alias("node"), chars.alias("chars"), leaves.alias("leaves"))
    nothing, none = F.lit(None).cast("binary"), F.lit(0).cast("long")
    entries = entry(grouped, F.col("node"), F.col("chars"), none).union(
        entry(nodes, nothing, -F.col("chars"), (F.col("n_convs") == F.col("n_ends")).cast("long"))
    ).union(entry(alone.where("last"), nothing, none, none + 1))
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = entries.select("node", F.sum("chars").over(from_end).alias("chars"), F.sum("leaves").over(from_end).alias("leaves")).where("node IS NOT NULL")
    subtrees = summed.groupBy("node").agg(F.sum("chars").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    children = nodes.select("parent").union(alone.where("below_shared").select("parent")).where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
    facts = nodes.join(subtrees, "node").join(children.withColumnRenamed("parent", "node"), "node", "left").join(_end_digests(grouped.where("last").select("node", "conv_id")), "node", "left")
    together = facts.select("conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens", F.coalesce("ends_sha256", _digest_of(F.lit(""))).alias("ends_sha256"))
    single = alone.select("conv_id", "depth", F.when(F.col("below_shared"), F.col("parent")).alias("parent"), (none + 1).alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), (none + 1).alias("n_leaves"), none.alias("saved_tokens"), _digest_of(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise("")).alias("ends_sha256"))

    # The root is everybody's ancestor, so it is looked up once instead of joined.  A parent that
    # isn't among the grouped nodes has one conversation, the node's own.
    first = nodes.where("depth = 0").select("conv_id").first()
    rest = together.union(single)
    parents = nodes.where("depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    near_root = rest.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(first and first["conv_id"]).cast("long")))
    tail = rest.where("depth > 1 AND parent IS NULL").withColumn("parent_conv_id", F.col("conv_id"))
    deeper = rest.where("depth > 1 AND parent IS NOT NULL").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return near_root.select(*columns).union(tail.select(*columns)).union(deeper.select(*columns))
