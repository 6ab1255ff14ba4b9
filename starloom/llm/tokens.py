"""Token ids of a byte-level BPE vocabulary, encoded once per distinct piece of text.

The vocabulary's split rule always starts a new token at a blank that stands
before a visible character. A text can therefore be cut there, and each piece
encoded on its own gives the same ids as the whole text. Texts repeat their
words, so a worker encodes each distinct piece once and looks it up afterwards.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa

from starloom.llm.words import span_hashes, text_blocks

# A worker forgets its pieces when it holds this many (about 40 bytes each).
KNOWN_PIECES = 1_000_000
# First bytes of white space, ASCII or not: no cut before them.
_BLANKS = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_encoders: dict[str, "PieceEncoder"] = {}


def encoder(vocabulary_file: str) -> "PieceEncoder":
    """This process's encoder for the file; later tasks of a worker reuse it."""
    if vocabulary_file not in _encoders:
        _encoders[vocabulary_file] = PieceEncoder(vocabulary_file)
    return _encoders[vocabulary_file]


class PieceEncoder:
    def __init__(self, vocabulary_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # The vocabulary writes each byte of a token as one character.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _whole(self, text: bytes) -> np.ndarray:
        ids = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return np.array(ids, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes], blank: np.ndarray) -> None:
        """Encode new pieces: those with a blank in front in one run, as cuts there fall between tokens."""
        ids = self._whole(b"".join(p for p, inner in zip(pieces, blank) if inner))
        ends = np.cumsum(self.n_bytes[ids])
        sizes = np.array([len(p) for p, inner in zip(pieces, blank) if inner], np.int64)
        cuts = np.searchsorted(ends, np.cumsum(sizes), "left") + 1
        leading = [p.decode() for p, inner in zip(pieces, blank) if not inner]
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(leading, add_special_tokens=False)]
        ids = np.concatenate([ids, *(np.array(i, np.uint32) for i in alone)])
        length = np.concatenate([np.diff(cuts, prepend=0), np.array([len(i) for i in alone], np.int64)])
        hashes = np.concatenate([self.hashes, hashes[blank], hashes[~blank]])
        order = np.argsort(hashes, kind="stable")
        self.first = np.concatenate([self.first, np.cumsum(length) - length + len(self.ids)])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.hashes = hashes[order]
        self.ids = np.concatenate([self.ids, ids])

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = data == 0x20
        cut[:-1] &= ~_BLANKS[data[1:]]
        cut[-1] = False
        cut[offsets[1:-1][offsets[1:-1] > 0] - 1] = False  # a blank that ends a text
        blank = cut.copy()
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        codes, distinct = pd.factorize(span_hashes(data, start, end))
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct
        if new.any():
            where = np.zeros(len(distinct), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            where = where[new]
            raw = data.tobytes()
            pieces = [raw[a:b] for a, b in zip(start[where].tolist(), end[where].tolist())]
            self._learn(distinct[new], pieces, blank[start[where]])
            at = np.searchsorted(self.hashes, distinct)
        length = self.length[at][codes]
        ends = np.cumsum(length)
        take = np.repeat(self.first[at][codes] - ends + length, length) + np.arange(ends[-1])
        bounds = np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
        return self.ids[take], bounds

    def encode(self, column: pa.Array):
        """(first, last, ids, bounds) for runs of texts: text k has ids[bounds[k]:bounds[k + 1]]."""
        for first, last, data, offsets in text_blocks(column):
            raw = data.tobytes()
            if not any(s in raw for s in self.special):
                yield first, last, *self._block(data, offsets)
                continue
            # Special tokens are cut out before the split rule applies: such texts are encoded whole.
            parts = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = raw[a:b]
                whole = any(s in text for s in self.special)
                parts.append(self._whole(text) if whole else self._block(data[a:b], np.array([0, b - a]))[0])
            yield first, last, np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def encode_ended(self, column: pa.Array, end_id: int = 0):
        """As ``encode``, with ``end_id`` after the ids of every text."""
        for first, last, ids, bounds in self.encode(column):
            count = np.diff(bounds)
            ended = np.full(len(ids) + len(count), end_id, np.uint32)
            ended[np.arange(len(ids)) + np.repeat(np.arange(len(count)), count)] = ids
            yield first, last, ended, bounds + np.arange(len(bounds))
