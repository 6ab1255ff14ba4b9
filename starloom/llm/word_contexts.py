"""The part of the suffix tree above single words: what the words before a word say about it.

A context is the word before, or the two words before; texts begin after a
closing symbol. Successors seen at least a fixed number of times are listed, so
a larger corpus yields more contexts. A context is kept if what follows it
diverges from what follows the shorter context. Its distribution is smoothed
with the shorter one's, and the longest kept context predicts. What unlisted
successors took goes to the shorter context's distribution.

The tree is a table of n-grams, never held whole by one machine. Every word but
the last of a text is a context exactly once, which allows one number for each
n-gram: how much its occurrence changes the log-probability of a text. It is the
sum of two parts. As a context, it leaves a share of the probability to the
shorter context; as a listed successor, it gains over that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import stored
from starloom.llm.words import Words, find_words, mix, text_blocks

HELD_ROWS = 500_000  # what a task counts before it hands rows on; few n-grams repeat within so many
FILTER_BITS = 25  # 4 MB
NGRAM = "key bigint, context bigint, shorter bigint, n bigint"


def summed(keys: np.ndarray, values: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, other columns that the key determines, and the sums of the values."""
    codes, distinct = pd.factorize(keys)
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return distinct, *(c[first] for c in others), np.bincount(codes, values, len(distinct)).astype(np.int64)


def combined(parts: Iterator[tuple[np.ndarray, ...]], names: tuple[str, ...] = ("key", "n")) -> Iterator[pa.RecordBatch]:
    """Batches of summed counts (key, ..., n); a task holds a bounded number of keys at a time."""

    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        key, *others, n = (np.concatenate(c) for c in zip(*held))
        return summed(key, n, *others)

    def batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(names))

    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows > HELD_ROWS:
            held = [merged(held)]
            rows = len(held[0][0])
            if rows > HELD_ROWS // 2:
                yield batch(held[0])
                held, rows = [], 0
    if held:
        yield batch(merged(held))


def run_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, from those of the runs without their last word and without their first."""
    return mix(mix(context) + shorter)


@dataclass
class NGrams:
    """For every word and closing symbol of a block: its hash, and those of the two and three words that end there."""

    one: np.ndarray
    before: np.ndarray
    two: np.ndarray
    earlier: np.ndarray  # the two words before
    three: np.ndarray
    inside: np.ndarray  # whether two words of the text, or its beginning and a word, stand before

    @classmethod
    def of(cls, words: Words, closing: int) -> NGrams:
        end = np.array([closing], np.int64).view(np.uint64)
        one = np.insert(words.hash, words.bounds[1:], end)
        before = np.concatenate([end, one[:-1]])
        two = run_keys(before, one)
        earlier = np.concatenate([end, two[:-1]])
        return cls(*(a.view(np.int64) for a in (one, before, two, earlier, run_keys(earlier, two))), before != end)


@dataclass
class KeyFilter:
    """A set of keys as bits of fixed number: it holds every key added, and as it fills up some others too."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> KeyFilter:
        place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        bit = F.expr("shiftleft(1L, CAST(key & 63 AS int))")
        rows = keys.groupBy(F.shiftright(place, 6).alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        bits[rows["block"].to_numpy()] = rows["bits"].to_numpy()
        return cls(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[(keys & ((1 << FILTER_BITS) - 1)) >> 6] >> (keys & 63) & 1 == 1


def count_ngrams(spark: SparkSession, texts: DataFrame, closing: int, least: int, length: int, frequent: DataFrame) -> DataFrame:
    """Runs of two or three words seen ``least`` times: (key, context, shorter, n).

    A run can only be frequent if both runs of one word less in it are. These
    are given as ``frequent``, and runs without them are not even counted.
    Their two hashes name a run, so its own is added after the shuffle.
    """
    shared = spark.sparkContext.broadcast(KeyFilter.of(frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value

        def parts():
            for batch in batches:
                for _, _, data, offsets in text_blocks(batch.column(0)):
                    g = NGrams.of(find_words(data, offsets), closing)
                    key, context, shorter = (g.two, g.before, g.one) if length == 2 else (g.three, g.earlier, g.two)
                    use = frequent.holds(shorter) & frequent.holds(context) & (g.inside | (length == 2))
                    yield summed(key[use], np.ones(use.sum()), context[use], shorter[use])

        for batch in combined(parts(), ("key", "context", "shorter", "n")):
            yield batch.select(["context", "shorter", "n"])

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = run_keys(*(batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), *batch.columns], names=["key", "context", "shorter", "n"])

    counts = texts.select("text").mapInArrow(count, "context bigint, shorter bigint, n bigint")
    counts = counts.groupBy("context", "shorter").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(spark, counts.mapInArrow(with_keys, NGRAM), "ngrams")


def grown(listed: DataFrame, contexts: DataFrame, shorter: DataFrame, divergence: float) -> tuple[DataFrame, DataFrame]:
    """Extend the tree by contexts of one more word, those that gain ``divergence`` nats for each listed successor.

    ``contexts`` (key, n) counts the contexts and ``shorter`` (key, chance) has
    the log10 probability of each successor in the shorter context. Returns
    (key, n, chance, gain) of the listed n-grams and (key, gain) of kept contexts.
    """
    rows = listed.join(contexts.select(F.col("key").alias("context"), F.col("n").cast("double").alias("total")), "context")
    rows = rows.join(shorter.select(F.col("key").alias("shorter"), F.col("chance").alias("expected")), "shorter").drop("shorter")
    rows = stored(listed.sparkSession, rows, "contexts")
    expected, n = F.pow(F.lit(10.0), "expected"), F.col("n")
    stats = rows.groupBy("context").agg(
        F.max("total").alias("total"), F.count("*").alias("kinds"), F.sum("n").alias("seen"), F.sum(expected).alias("covered"),
        F.sum(n * F.log(n / F.col("total") / expected)).alias("gain"))
    rest, other = F.col("total") - F.col("seen"), F.greatest(1 - F.col("covered"), F.lit(1e-12))
    gain = F.col("gain") + F.when(rest > 0, rest * F.log(rest / F.col("total") / other)).otherwise(0)
    kept = stored(listed.sparkSession, stats.where(gain >= divergence * F.col("kinds")).select(
        "context", (F.col("total") + F.col("kinds")).alias("weight"), (rest + F.col("kinds")).alias("left")), "contexts")
    left = F.log10(F.col("left") / F.col("weight"))
    chance = F.coalesce(F.log10((n + F.col("left") * expected) / F.col("weight")), F.col("expected"))
    rows = rows.join(kept, "context", "left").select("key", "n", chance.alias("chance"), F.coalesce(chance - F.col("expected") - left, F.lit(0.0)).alias("gain"))
    return rows, kept.select(F.col("context").alias("key"), left.alias("gain"))


def with_context(rows: DataFrame, kept: DataFrame, column: str) -> DataFrame:
    """Add to ``column`` what each n-gram changes as a context."""
    kept = kept.withColumnRenamed("gain", "_after")
    return rows.join(kept, "key", "left").withColumn(column, F.col(column) + F.coalesce("_after", F.lit(0.0))).drop("_after")


def fit_contexts(
    spark: SparkSession, texts: DataFrame, words: DataFrame, closing: int, least: int = 4, divergence: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Learn from all texts, given (key, n, chance) of the words and the closing symbol's key.

    Returns what each word changes as a context (key, gain), and what each longer n-gram changes (key, n, gain).
    """
    often = words.where(F.col("n") >= least)
    pairs = count_ngrams(spark, texts, closing, least, 2, often)
    triples = count_ngrams(spark, texts, closing, least, 3, pairs)
    two, after_one = grown(pairs, often, often, divergence)
    two = stored(spark, two, "contexts")
    three, after_two = grown(triples, pairs, two, divergence)
    ngrams = with_context(two, after_two, "gain").select("key", "n", "gain").unionByName(three.select("key", "n", "gain"))
    return after_one, stored(spark, ngrams.where("gain <> 0"), "contexts")
