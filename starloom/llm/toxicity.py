"""Toxicity scores: logistic regression trained with FTRL-proximal over hashed word features.

Features are a text's distinct words, pairs of neighbouring words, and pairs
that skip one word, hashed to a fixed number of coordinates. Every coordinate
has its own learning rate, and an L1 penalty keeps all but the telling ones at
exactly zero, so the weights that scoring needs are a short list.

Training reads a sample of the labelled documents, bounded in number by the
documented parameter ``sample``; scoring covers every document. Features are
hashed in parallel, and one task then runs over them in a fixed order. Null and
empty texts have no features and get the score of the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import bounded_batches
from starloom.llm.words import NOT_LETTERS, find_words, mix, text_blocks

_PAIR, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


@dataclass
class ToxicityModel:
    """Non-zero weights by coordinate, in order, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << self.bits, np.float32)
        table[self.coordinates] = self.weights
        return table


def features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and coordinate of every feature occurrence."""
    words = find_words(data, offsets, NOT_LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(words.bounds))
    owners, hashes = [text], [words.hash]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = text[gap:] == text[:-gap]
        owners.append(text[gap:][same])
        hashes.append(mix(words.hash[:-gap] * salt + words.hash[gap:])[same])
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class Ftrl:
    """FTRL-proximal state; see McMahan et al., "Ad click prediction: a view from the trenches" (2013)."""

    size: int
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(self.size + 1), np.zeros(self.size + 1)  # the last coordinate is the intercept

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, l1 = self.z[at], np.where(at == self.size, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    def learn(self, coordinates: np.ndarray, label: int) -> None:
        at = np.append(coordinates, self.size)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def train(labelled: DataFrame, sample: int = 20_000, bits: int = 20, passes: int = 5) -> ToxicityModel:
    """Fit on rows of (doc_id, text, toxic 0 or 1); about ``sample`` of them at most, chosen by hashed id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(0)):
                owner, at = features(data, offsets, bits)
                keys = np.unique((owner.astype(np.int64) << bits) | at)
                bounds = np.searchsorted(keys, np.arange(last - first + 1) << bits).astype(np.int32)
                found = pa.ListArray.from_arrays(bounds, pa.array((keys & ((1 << bits) - 1)).astype(np.int32)))
                columns = [found, *(batch.column(k).slice(first, last - first) for k in (1, 2))]
                yield pa.RecordBatch.from_arrays(columns, names=["found", "toxic", "turn"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = Ftrl(1 << bits), []
        for batch in batches:
            found = batch.column(0)
            values, borders = found.values.to_numpy(), found.offsets.to_numpy()
            rows += [(values[a:b].copy(), y) for a, b, y in zip(borders[:-1], borders[1:], batch.column(1).to_pylist())]
        for _ in range(passes):
            for coordinates, label in rows:
                model.learn(coordinates, label)
        at = np.arange(model.size + 1)
        weights = model.weights(at)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["coordinate", "weight"])

    bounded_batches(labelled.sparkSession)
    turn = F.xxhash64("doc_id")
    rows = labelled.where(F.col("toxic").isin(0, 1))
    count = rows.count()
    share = min(1.0, sample / max(1, count))
    chosen = rows.where(F.pmod(turn, F.lit(1_000_003)) < int(share * 1_000_003)) if share < 1 else rows
    prepared = chosen.select("text", F.col("toxic").cast("int").alias("toxic"), turn.alias("turn"))
    prepared = prepared.mapInArrow(hashed, "found array<int>, toxic int, turn bigint")
    ordered = prepared.repartition(1).sortWithinPartitions("turn", "toxic", "found")
    fitted = ordered.mapInArrow(fit, "coordinate bigint, weight double").toPandas()
    own = fitted["coordinate"] == 1 << bits
    return ToxicityModel(
        fitted["coordinate"][~own].to_numpy(), fitted["weight"][~own].to_numpy(), float(fitted["weight"][own].sum()), bits
    )


def score_texts(column: pa.Array, table: np.ndarray, intercept: float, bits: int) -> np.ndarray:
    score = np.zeros(len(column))
    for first, last, data, offsets in text_blocks(column):
        owner, at = features(data, offsets, bits)
        telling = np.flatnonzero(table[at])
        keys = np.unique((owner[telling].astype(np.int64) << bits) | at[telling])
        total = np.bincount(keys >> bits, table[keys & ((1 << bits) - 1)], last - first) + intercept
        score[first:last] = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
    return score


def with_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); columns of these names are replaced."""
    shared, tables = spark.sparkContext.broadcast(model), {}

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        own = shared.value
        table = tables.setdefault("weights", own.dense()) if not tables else tables["weights"]
        return pa.array(score_texts(column, table, own.intercept, own.bits))

    scored = documents.withColumn("score", score(text))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
