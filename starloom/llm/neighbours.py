"""Nearest vectors by inner product, found by counting collisions in sorted projections.

Vectors get one more component that gives all of them the same length; the
largest inner product is then the least distance. Each block of vectors is
projected on random lines and sorted along each. A query opens a window around
its own place on every line. A vector that lies in the windows of enough lines
is a candidate, and its inner product is computed exactly.

Windows are never fixed beforehand: a narrow one gives a first set of
neighbours, and their distance tells how wide the window must be so that any
closer vector is a candidate with high probability (Huang et al., "Query-aware
locality-sensitive hashing", 2015). Clustered vectors need narrow windows only.

The vectors are cut into blocks of bounded size, and so are the queries; every
block of queries meets every block of vectors in one task. Vectors that are
null, zero, or hold null or non-finite components take no part. Vectors are
compared with those of the same number of components. Of rows with one id, the
one with the least vector counts. Equal scores are ranked by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES, NEEDED = 16, 12
# A vector at distance r is within 1.6 r on a line with probability 0.89, and so on 12 of 16 lines with 0.97.
REACH = 1.6
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


class Projections:
    """The vectors of a block, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        square = (vectors**2).sum(axis=1)
        self.length2 = square.max()
        full = np.column_stack([vectors, np.sqrt(np.maximum(self.length2 - square, 0))])
        self.lines = np.random.default_rng(5).standard_normal((full.shape[1], LINES))
        places = full @ self.lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.take_along_axis(places, self.order.T, axis=0).T.copy()

    def candidates(self, centre: np.ndarray, half: float) -> np.ndarray:
        """Vectors within ``half`` of the query on enough lines."""
        low = [np.searchsorted(p, c - half, "left") for p, c in zip(self.places, centre)]
        high = [np.searchsorted(p, c + half, "right") for p, c in zip(self.places, centre)]
        if sum(high) - sum(low) < LINES * len(self.ids) // 2:
            hits = np.concatenate([o[a:b] for o, a, b in zip(self.order, low, high)])
            return np.flatnonzero(np.bincount(hits, minlength=len(self.ids)) >= NEEDED)
        # Wide windows: counting what lies outside is the shorter way.
        missed = np.concatenate([o[s] for o, a, b in zip(self.order, low, high) for s in (slice(a), slice(b, None))])
        return np.flatnonzero(np.bincount(missed, minlength=len(self.ids)) <= LINES - NEEDED)

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest vectors found, the query's own id left out."""
        size = np.sqrt(query @ query)
        scaled = query * (np.sqrt(self.length2) / size)  # as long as the vectors; this keeps their order
        centre = scaled @ self.lines[:-1]
        # First guess: the vectors around the query's place on the first lines.
        wide = 4 * count
        at = [max(0, min(np.searchsorted(p, c) - wide // 2, len(p) - wide)) for p, c in zip(self.places, centre)]
        found = np.unique(np.concatenate([o[a : a + wide] for o, a in zip(self.order, at)]))
        products = self.vectors[found] @ scaled
        if len(found) > count + 1:
            least = np.partition(products, -count - 1)[-count - 1]  # one more, for the query itself
            distance = np.sqrt(max(0.0, 2 * (self.length2 - least)))
            found = np.union1d(found, self.candidates(centre, REACH * distance + 1e-6 * np.sqrt(self.length2)))
            products = self.vectors[found] @ scaled if len(found) < len(self.ids) // 4 else (self.vectors @ scaled)[found]
        keep = self.ids[found] != query_id
        found, products = found[keep], products[keep]
        if len(found) > count:  # keep whatever may tie with the last one
            near = products >= np.partition(products, -count)[-count] - 1e-9 * self.length2
            found = found[near]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:count]
        return self.ids[found[best]], scores[best]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, size) of the vectors that take part, in double precision."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where("vec_id is not null").select("vec_id", vector.alias("vector"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` nearest vectors of every query row."""
    rows = usable(vectors).withColumn("asks", is_query)
    total = rows.agg(F.count("*").alias("all"), F.count(F.when(F.col("asks"), 1)).alias("queries")).first()
    blocks, asking = (-(-total[k] // size) or 1 for k, size in (("all", BLOCK_VECTORS), ("queries", BLOCK_QUERIES)))
    turn = F.xxhash64("vec_id")
    held = rows.withColumn("block", F.pmod(turn, F.lit(blocks))).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(asking - 1))))
    asked = rows.where("asks").withColumn("query_block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(asking)))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cell = F.xxhash64(*(F.col(c).cast("bigint") for c in ("size", "block", "query_block"))).alias("cell")
    columns = [cell, "vec_id", "vector"]
    cells = held.select(F.lit(False).alias("query"), *columns).unionByName(asked.select(F.lit(True).alias("query"), *columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, ids, parts, index = None, [], [], None
        for batch in batches:
            asks, cell_of = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            names, lists = batch.column(2).to_numpy(), batch.column(3)
            values, borders = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = []
            change = np.flatnonzero((np.diff(cell_of) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(asks)]):
                if a == b:
                    continue
                if cell_of[a] != own:
                    own, ids, parts, index = cell_of[a], [], [], None
                block = values[borders[a] : borders[b]].reshape(b - a, -1)
                if not asks[a]:  # a cell's vectors come before its queries
                    ids.append(names[a:b])
                    parts.append(block)
                    continue
                if not ids:
                    continue
                index = index or Projections(np.concatenate(ids), np.concatenate(parts))
                for name, query in zip(names[a:b], block):
                    near, scores = index.nearest(name, query, count)
                    found.append((np.full(len(near), name), near, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    local = cells.repartition("cell").sortWithinPartitions("cell", "query")
    local = local.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
