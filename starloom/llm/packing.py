"""Harmonic packing: documents become token sequences of one length with hardly any padding.

A document's ids are cut into full sequences, then into halves, quarters and so
on of a sequence, down to ``least`` ids, then a short tail. A piece belongs to
class k if k pieces of its length fit into a sequence but k + 1 do not, and
each sequence of class k holds exactly k pieces. Which sequence a piece goes to
follows from its number within its class, so workers fill sequences without
talking to each other: they only need to know how many pieces of each class the
workers before them hold. What is left of each class (fewer than k pieces) is
placed together at the end; that rest has a fixed bound, whatever the input.

A null text counts as empty and still gives the closing id. Repeated rows are
packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.shared import bounded_batches, stored
from starloom.llm.tokens import encoder

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "class bigint, worker int, rank bigint"
)


def cut_lengths(total: int, capacity: int, least: int) -> list[int]:
    """Piece lengths of a document: full sequences, then halving parts, then a tail under ``least``."""
    full, rest = divmod(total, capacity)
    lengths, part = [capacity] * full, capacity // 2
    while part >= least:
        if rest >= part:
            lengths.append(part)
            rest -= part
        part //= 2
    return lengths + [rest] * (rest > 0)


def document_pieces(
    documents: DataFrame, vocabulary_file: str, capacity: int = 1024, least: int = 64, end_id: int = 0
) -> DataFrame:
    """One row per piece, with its class and its number within worker and class."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker, seen = encoder(vocabulary_file), TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids = batch.column(0)
            for first, last, ids, bounds in encode.encode_ended(batch.column(1), end_id):
                rows = []
                for k in range(last - first):
                    begin, end = int(bounds[k]), int(bounds[k + 1])
                    start = 0
                    for length in cut_lengths(end - begin, capacity, least):
                        kind = capacity // length
                        rank = seen[kind] = seen.get(kind, -1) + 1
                        crc = zlib.crc32(ids[begin + start : begin + start + length])
                        rows.append((k, start, length, crc, end - begin, kind, worker, rank))
                        start += length
                row, *values = (np.array(c, np.int64) for c in zip(*rows))
                columns = [doc_ids.slice(first).take(pa.array(row)).cast(pa.int64()), *map(pa.array, values)]
                columns[6] = columns[6].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def place_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First fit, longest first, over the pieces that fill no sequence of their class."""
    pieces = pieces.sort_values(["length", "class", "number"], ascending=[False, True, True], ignore_index=True)
    room: list[int] = []
    sequence, offset = [], []
    for length in pieces["length"].tolist():
        k = next((i for i, free in enumerate(room) if free >= length), len(room))
        if k == len(room):
            room.append(capacity)
        sequence.append(k)
        offset.append(capacity - room[k])
        room[k] -= length
    return pieces.assign(sequence_id=pieces["sequence_id"] + np.array(sequence, np.int64), offset=np.array(offset, np.int64))


def pack(
    spark: SparkSession,
    documents: DataFrame,
    vocabulary_file: str,
    capacity: int = 1024,
    least: int = 64,
    end_id: int = 0,
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. Offsets in a sequence run from 0 without a gap.
    """
    bounded_batches(spark)
    pieces = stored(spark, document_pieces(documents, vocabulary_file, capacity, least, end_id), "pieces")
    held = pieces.groupBy("worker", "class").agg(F.count("*").alias("held"))
    by_class = Window.partitionBy("class")
    earlier = by_class.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(
        "worker",
        "class",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("earlier"),
        F.sum("held").over(by_class).alias("total"),
    )
    # One row per class; a class's sequences are numbered after those of smaller classes.
    classes = held.select("class", F.floor(F.col("total") / F.col("class")).alias("full")).distinct()
    below = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select(
        "class",
        "full",
        F.coalesce(F.sum("full").over(below), F.lit(0)).alias("base"),
        F.sum("full").over(Window.partitionBy()).alias("all_full"),
    )
    numbered = (
        pieces.join(held.join(classes, "class"), ["worker", "class"])
        .withColumn("number", F.col("earlier") + F.col("rank"))
        .withColumn("own", F.floor(F.col("number") / F.col("class")))
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    within = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    whole = (
        numbered.where(F.col("own") < F.col("full"))
        .withColumn("sequence_id", F.col("base") + F.col("own"))
        .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
        .select(columns)
    )
    rest = numbered.where(F.col("own") >= F.col("full")).select(
        *columns[:5], "class", "number", F.col("all_full").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    placed = rest.groupBy("sequence_id").applyInPandas(lambda group: place_rest(group, capacity), rest.schema)
    return whole.unionByName(placed.select(columns))
