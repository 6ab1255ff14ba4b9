"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Vectors are turned into whole numbers, so that codes and codebooks come out the
same on any machine and in any order. A codebook starts as the parts of the
first vectors. Each round assigns all parts to their nearest entries and moves
every entry to the rounded-down mean of its parts. A round is one pass over the
stored vectors; only sums per entry leave the tasks.

The nearest entry is found with a tree over the entries of a codebook (Brin,
"Near neighbor search in large metric spaces", 1995). Some entries are split
points, and every other entry is a child of the split point next to it. The
tree holds the least and greatest distance from each split point to each group
of children. The distance between a part and a split point thus rules out whole
groups: those whose members must all be farther away than the best entry so
far. Bounds are rounded so that no group with a tie is ever ruled out, and the
remaining entries are compared by exact whole-number distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.fixed_point import fixed_point, matrix, usable
from starloom.llm.shared import stored

SLACK = 1e-9  # far above the rounding errors of a distance, relative to it


def square_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    return ((points - entry) ** 2).sum(axis=1)


class EntryTree:
    """A geometric near-neighbour access tree over some entries of a codebook."""

    def __init__(self, codebook: np.ndarray, members: np.ndarray | None = None, splits: int = 4):
        self.codebook = codebook
        members = np.arange(len(codebook)) if members is None else members
        # Split points far from each other: the next one is the farthest from those chosen.
        chosen, gap = [], np.full(len(members), np.inf)
        while len(chosen) < min(splits, len(members)):
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, square_distances(codebook[members], codebook[members[chosen[-1]]]))
            gap[chosen] = -1
        self.splits = members[chosen]
        rest = np.delete(members, chosen)
        to_split = np.array([square_distances(codebook[rest], codebook[s]) for s in self.splits]).reshape(len(self.splits), len(rest))
        nearest = to_split.argmin(axis=0) if len(rest) else np.zeros(0, np.int64)
        groups = [nearest == k for k in range(len(self.splits))]
        self.children = [EntryTree(codebook, rest[g], splits) if g.any() else None for g in groups]
        # least[i, j] and greatest[i, j]: how far split point i is from the children of split point j.
        reach = np.sqrt(to_split.astype(float))
        self.least = np.array([[d[g].min(initial=np.inf) for g in groups] for d in reach])
        self.greatest = np.array([[d[g].max(initial=0) for g in groups] for d in reach])

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        """Improve the squared distance and index of the best entry of the given rows."""
        away = np.empty((len(self.splits), len(rows)))
        for k, split in enumerate(self.splits):
            found = square_distances(points[rows], self.codebook[split])
            away[k] = np.sqrt(found.astype(float))
            better = (found < best[rows]) | ((found == best[rows]) & (split < entry[rows]))
            best[rows[better]], entry[rows[better]] = found[better], split
        for k, child in enumerate(self.children):
            if child is not None:
                least, greatest = self.least[:, k, None], self.greatest[:, k, None]
                bound = np.maximum(away - greatest, least - away) - SLACK * (away + greatest)
                open_ = bound.max(axis=0) <= np.sqrt(best[rows].astype(float)) * (1 + SLACK)
                child.search(points, rows[open_], best, entry)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry (the lowest on ties), and its squared distance."""
        best, entry = np.full(len(points), 2**63 - 1), np.full(len(points), len(self.codebook))
        self.search(points, np.arange(len(points)), best, entry)
        return entry, best


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts of equal width (or widths that differ by one, if the length can't be divided)."""
    borders = np.arange(parts + 1) * vectors.shape[1] // parts
    return [vectors[:, a:b].astype(np.int64) for a, b in zip(borders, borders[1:])]


def move_entries(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry moves to the mean of the parts assigned to it, unused entries stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        totals = [np.zeros_like(book) for book in codebooks]
        for batch in batches:
            for k, points in enumerate(cut(matrix(batch.column(0)), len(codebooks))):
                entry, _ = trees[k].nearest(points)
                counts[k] += np.bincount(entry, minlength=len(counts[k]))
                np.add.at(totals[k], entry, points)
        for k, total in enumerate(totals):
            place = np.arange(total.size)
            width = max(1, total.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.full(total.size, k), place, total.ravel(), counts[k][place // width])],
                names=["part", "place", "total", "uses"],
            )

    found = rows.select("vector").mapInArrow(sums, "part bigint, place bigint, total bigint, uses bigint")
    found = found.groupBy("part", "place").agg(F.sum("total").alias("total"), F.sum("uses").alias("uses"))
    moved = [book.copy() for book in codebooks]
    for r in found.where("uses > 0").collect():  # one row per number in the codebooks
        moved[r.part].ravel()[r.place] = r.total // r.uses
    return moved


def vector_codes(
    spark: SparkSession, vectors: DataFrame, scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) of every vector that can be coded.

    ``code`` holds two hex digits per part, ``error`` the squared distance
    between the vector and what its code stands for, and ``label_error`` the
    sum of errors over all vectors of the label (those without one together).
    ``codebooks_sha256`` identifies the codebooks that the codes refer to.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are those of another length than the first vector's. Repeated rows
    are coded each on its own. Of fewer vectors than ``entries``, each gives an
    entry. Extra columns are ignored; an empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hex digits can name 1 to 256 entries")
    rows = vectors.where(usable(F.col("embedding")))
    rows = stored(spark, rows.select("vec_id", "label", fixed_point(F.col("embedding"), scale).alias("vector")), "whole-vectors")
    ordered = rows.orderBy(F.asc_nulls_last("vec_id"), "vector")
    width = len((ordered.first() or {"vector": []})["vector"])
    rows, ordered = (r.where(F.size("vector") == width) for r in (rows, ordered))
    first = [r.vector for r in ordered.limit(entries).collect()]
    codebooks = cut(np.array(first, np.int64).reshape(len(first), width), parts)
    for _ in range(rounds if len(first) else 0):
        codebooks = move_entries(rows, codebooks)
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    digest = hashlib.sha256(numbers.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        digits = np.array([f"{k:02x}" for k in range(256)], object)
        for batch in batches:
            found = [tree.nearest(points) for tree, points in zip(trees, cut(matrix(batch.column("vector")), parts))]
            code, error = (sum(c[1:], c[0]) for c in zip(*((digits[entry], best) for entry, best in found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error)],
                names=["vec_id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    coded = stored(spark, rows.mapInArrow(encode, schema), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
    return coded.withColumn("codebooks_sha256", F.lit(digest))
