"""Best-fit-decreasing packing into stored id matrices.

Each worker packs its own documents in windows of a bounded number of ids.
Within a window, pieces are placed longest first, each into the open sequence
with the least room that still takes it; a segment tree over the possible
amounts of room finds that sequence in logarithmic time. Documents longer than
a sequence are split without losing an id.

The stored table has one row per sequence: the padded ids, the cumulative
segment lengths, and position ids that restart at 0 with every segment, in the
form that attention kernels for packed sequences take. A null text counts as
empty and still gives the closing id; repeated rows are packed as often as they
occur; an empty table gives an empty matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.shared import bounded_batches
from starloom.llm.tokens import encoder

SEQUENCES = (
    "sequence_id bigint, doc_ids array<bigint>, starts array<bigint>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)


class Rooms:
    """Open sequences by free room, with a segment tree to find the least room that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def _mark(self, room: int, some: bool) -> None:
        node = room + self.leaves
        self.some[node] = some
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, room: int, sequence: int) -> None:
        held = self.open.setdefault(room, [])
        held.append(sequence)
        if len(held) == 1:
            self._mark(room, True)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self.leaves
        if not self.some[node]:
            while node > 1 and (node % 2 or not self.some[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece."""
    rooms, count = Rooms(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take(length)
        if found is None:
            found, count = (capacity, count), count + 1
        room, sequence[piece] = found
        offset[piece] = capacity - room
        if room > length:
            rooms.add(room - length, int(sequence[piece]))
    return sequence, offset


def pack_window(doc_ids: list, texts: list[np.ndarray], capacity: int, pad_id: int, number: int) -> pa.RecordBatch:
    """Pack the ids of some documents; the first sequence gets ``number`` as its id."""
    pieces = [(d, s, min(capacity, len(ids) - s)) for d, ids in enumerate(texts) for s in range(0, len(ids), capacity)]
    doc, start, length = np.array(pieces, np.int64).T
    sequence, offset = best_fit_decreasing(length, capacity)
    count = int(sequence.max()) + 1
    matrix = np.full((count, capacity), pad_id, np.uint32)
    positions = np.zeros((count, capacity), np.uint32)
    run = np.arange(capacity, dtype=np.uint32)
    order = np.lexsort((offset, sequence))
    for p in order.tolist():
        row, at, size = sequence[p], offset[p], length[p]
        matrix[row, at : at + size] = texts[doc[p]][start[p] : start[p] + size]
        positions[row, at : at + size] = run[:size]
    held = np.bincount(sequence, minlength=count)
    borders = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
    ends = (offset + length)[order]
    lists = [[0, *ends[a:b].tolist()] for a, b in zip(borders[:-1], borders[1:])]
    columns = [
        pa.array(np.arange(number, number + count)),
        pa.ListArray.from_arrays(borders, pa.array([doc_ids[d] for d in doc[order].tolist()], pa.int64())),
        pa.ListArray.from_arrays(borders, pa.array(start[order])),
        pa.array(lists, pa.list_(pa.int32())),
        pa.array([row.tobytes() for row in matrix], pa.binary()),
        pa.array([row.tobytes() for row in positions], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SEQUENCES.split(", ")])


def packed_sequences(
    documents: DataFrame,
    vocabulary_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
    window_ids: int = 4_000_000,
) -> DataFrame:
    """One row per sequence of ``capacity`` ids.

    ``input_ids`` and ``position_ids`` hold little-endian 32-bit numbers.
    ``cu_seqlens`` starts with 0 and ends with the number of ids before the
    padding; segment k holds the ids of ``doc_ids[k]`` from ``starts[k]`` on.
    A worker packs after every ``window_ids`` ids, which bounds its memory.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(vocabulary_file), TaskContext.get().partitionId() << 40
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, last, ids, bounds in encode.encode_ended(batch.column(1), end_id):
                doc_ids += keys[first:last]
                texts += np.split(ids, bounds[1:-1])
                held += len(ids)
                if held >= window_ids:
                    yield (packed := pack_window(doc_ids, texts, capacity, pad_id, number))
                    number += packed.num_rows
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield pack_window(doc_ids, texts, capacity, pad_id, number)

    return documents.select("doc_id", "text").mapInArrow(fill, SEQUENCES)


def write_sequences(documents: DataFrame, path: str, vocabulary_file: str, **settings) -> None:
    """Store the packed sequences as Parquet in a new folder."""
    bounded_batches(documents.sparkSession)
    packed_sequences(documents, vocabulary_file, **settings).write.option("compression", "zstd").parquet(path)
