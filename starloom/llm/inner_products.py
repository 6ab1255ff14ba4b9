"""The highest inner products of whole-number vectors, found exactly by adding up one component at a time.

A block of vectors is turned into postings: for each component the vectors in
which it is not zero, with their values. A query starts with a score of zero
for every vector of the block. Each of its own components that is not zero
then adds its multiple of that component's postings to the scores. Components
found in most vectors keep their values as a whole column, which is added
without looking up places. The best scores of a block are selected by
partition, and Spark merges those of all blocks.

Every query meets every vector once. Queries are cut into blocks, and so are
vectors; a task handles one pair of blocks, whose size is fixed.

Vectors that are null, empty or hold null or non-finite components take no part, and
neither do rows without an id. A zero vector scores 0 with all others. Vectors
are compared with those of the same number of components. Of rows with one id,
the one with the least vector counts. Equal scores are ranked by id. Extra
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.fixed_point import fixed_point, matrix, usable

BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 32_768
ACCUMULATED = 64  # queries whose scores are added up side by side
DENSE = 0.5


class Postings:
    """The components of a block of vectors: where each is not zero, and its values there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.lists = []
        for values in vectors[order].T:
            places = np.flatnonzero(values)
            self.lists.append((slice(None), values.copy()) if len(places) > DENSE * len(ids) else (places, values[places]))

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """The inner product of each query with every vector."""
        total = np.zeros((len(queries), len(self.ids)), queries.dtype)
        for weights, (places, values) in zip(queries.T, self.lists):
            for row in np.flatnonzero(weights):
                total[row, places] += weights[row] * values
        return total

    def best(self, query_id: int, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` highest scores, ties to the smaller id, without the query's own row."""
        least = np.partition(scores, -count - 1)[-count - 1] if len(scores) > count + 1 else scores.min(initial=0)
        found = np.flatnonzero(scores >= least)  # in order of ids
        found = found[self.ids[found] != query_id]
        found = found[np.argsort(-scores[found].astype(np.int64), kind="stable")[:count]]
        return self.ids[found], scores[found]


def highest_products(vectors: DataFrame, is_query: Column, scale: int = 64, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` highest inner products of every query row.

    Components are multiplied by ``scale`` and rounded down first.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select("vec_id", fixed_point(F.col("embedding"), scale).alias("vector"), is_query.alias("asks"))
    rows = rows.groupBy("vec_id", "asks").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    total = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("queries")).first()
    blocks = -(-total["all"] // BLOCK_VECTORS) or 1
    asking = -(-total["queries"] // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows in their own block, copied to every block of the other side."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return rows.select("vec_id", "vector", "size", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    held = dealt(rows, "block", blocks, "query_block", asking)
    asked = dealt(rows.where("asks"), "query_block", asking, "block", blocks)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(queries) and len(block):
            asks, held = matrix(queries["vector"]), matrix(block["vector"])
            top = max(int(np.abs(m.astype(np.int64)).max(initial=0)) for m in (asks, held))
            kind = np.int32 if top * top * max(1, held.shape[1]) < 2**31 else np.int64
            postings = Postings(block["vec_id"].to_numpy(), held.astype(kind))
            names, asks = queries["vec_id"].to_numpy(), asks.astype(kind)
            for first in range(0, len(names), ACCUMULATED):
                scores = postings.scores(asks[first : first + ACCUMULATED])
                for name, own in zip(names[first : first + ACCUMULATED], scores):
                    ids, best = postings.best(name, own, count)
                    found.append((np.full(len(ids), name), ids, best.astype(np.int64)))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    cell = ["size", "block", "query_block"]
    local = asked.groupBy(cell).cogroup(held.groupBy(cell)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
