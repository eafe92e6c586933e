"""Exact nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and codes are looked up by each segment's value.
For a query, values at growing distance from its own are looked up, segment after
segment.  After radius r in the first j segments and r - 1 in the others, every code
within a known total distance must have been seen, so a query stops as soon as its kth
verified distance is covered.  Codes are dealt over blocks of bounded size; every query
visits each block, and the best of all blocks are its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 12


def sign_code(vector: Column) -> Column:
    """Bit i is set if component i is above 0, for up to 64 components; null for a null vector."""
    bits = F.transform(vector, lambda x, i: F.when((x > 0) & ~F.isnan(x), F.expr("1L")).otherwise(F.expr("0L")))
    # Shifting the sum instead of single bits keeps every step within a long.
    return F.aggregate(bits, F.expr("0L"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))


class SegmentIndex:
    """Codes of one block, findable by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.width = 16 if len(codes) >= 1 << 12 else 8
        self.segments = 64 // self.width
        self.orders, self.starts = [], []
        for j in range(self.segments):
            values = self.part(codes, j)
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << self.width))]))
        values = np.arange(1 << self.width, dtype=np.uint64)
        bits = np.bitwise_count(values)
        self.flips = [values[bits == r].astype(np.int64) for r in range(self.width + 1)]

    def part(self, codes: np.ndarray, j: int) -> np.ndarray:
        return ((codes >> np.uint64(j * self.width)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def look_up(self, queries: np.ndarray, j: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) positions whose segments j differ in ``radius`` bits, unless an earlier
        step has already met them."""
        values = (self.part(queries, j)[:, None] ^ self.flips[radius]).ravel()
        begin = self.starts[j][values]
        sizes = self.starts[j][values + 1] - begin
        hit = np.flatnonzero(sizes)
        begin, sizes = begin[hit], sizes[hit]
        query = np.repeat(hit // len(self.flips[radius]), sizes)
        code = self.orders[j][np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)]
        apart = self.codes[code] ^ queries[query]
        new = np.ones(len(code), bool)
        for other in range(self.segments):
            if other != j:
                new &= np.bitwise_count(self.part(apart, other).astype(np.uint64)) >= radius + (other < j)
        return query[new], code[new]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, distance) of the k nearest codes of every query, smaller ids first on ties."""
        k = min(k, len(self.codes))
        active = np.arange(len(queries))
        kept = tuple(np.empty(0, np.int64) for _ in range(3))
        for radius in range(self.width + 1):
            for j in range(self.segments):
                query, code = self.look_up(queries[active], j, radius)
                query = active[query]
                distance = np.bitwise_count(self.codes[code] ^ queries[query]).astype(np.int64)
                query, ids, distance = (np.concatenate(x) for x in zip(kept, (query, self.ids[code], distance)))
                order = np.lexsort((ids, distance, query))
                query, ids, distance = query[order], ids[order], distance[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                best = place < k
                kept = query[best], ids[best], distance[best]
                covered = self.segments * radius + j
                sure = np.bincount(kept[0][kept[2] <= covered], minlength=len(queries))
                active = active[sure[active] < k]
                if not len(active):
                    return kept
        return kept


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, distance): the k codes nearest to each query in Hamming distance.

    Both inputs have id and code (64 bits in a long).  Ties go to smaller ids, a query never
    finds its own id, and fewer than k rows come back if there are fewer codes.  Rows
    without id or code are ignored; of repeated (id, code) rows one counts.
    """
    usable = lambda df: df.where("id IS NOT NULL AND code IS NOT NULL").select(F.col("id").cast("long"), "code").distinct()
    codes, queries = usable(codes), usable(queries)
    # Copies: no query needs more than k other ids of one code.
    entries = codes.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("_n") <= k + 1).drop("_n")
    blocks = max(1, -(-codes.count() // BLOCK_CODES))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    wanted = queries.select("code").distinct()
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    index = entries.groupBy(deal("id", blocks).alias("block")).agg(F.collect_list("id").alias("ids"), F.collect_list("code").alias("codes"))
    asked = wanted.groupBy(deal("code", groups).alias("_group")).agg(F.collect_list("code").alias("queries")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, own, queries = (np.asarray(batch[c][row].values) for c in ("ids", "codes", "queries"))
                found = SegmentIndex(own.view(np.uint64), ids)
                for at in range(0, len(queries), 128):
                    some = queries[at : at + 128]
                    query, near, distance = found.nearest(some.view(np.uint64), k + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(some[query]), pa.array(near), pa.array(distance)], names=["code", "near", "distance"])

    found = index.join(asked, "block").select("ids", "codes", "queries").mapInArrow(search, "code long, near long, distance long")
    best = Window.partitionBy("code").orderBy("distance", "near")
    found = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).groupBy("code").agg(F.array_sort(F.collect_list(F.struct("distance", "near"))).alias("found"))
    own = queries.join(found, "code").select(F.col("id").alias("query_id"), F.slice(F.filter("found", lambda f: f["near"] != F.col("id")), 1, k).alias("found"))
    return own.select("query_id", F.posexplode("found").alias("rank", "f")).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("f.near").alias("id"), "f.distance")
