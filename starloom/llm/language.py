"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every character that is not a letter counts as one
blank. Training counts the hashed n-grams of all labelled texts per language,
in parallel; the resulting table of log-probabilities has a fixed size per
language and is broadcast. Scoring adds up the table's rows for a text's
n-grams, for many texts at once.

A null text, or one without a letter, is ``und`` with score 0, as is every text
if nothing was learned. Of languages with equal scores the first by name wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import bounded_batches

UNKNOWN = "und"
BLOCK_CHARS = 1 << 19


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability of each n-gram bucket, per language
    prior: np.ndarray
    longest: int


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def gram_buckets(texts: list[str | None], longest: int, buckets: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For runs of texts: the first one's number, their n-gram buckets by length, and each text's bounds in them."""
    first, gap = 0, " " * longest  # so many blanks between texts that no n-gram spans two of them
    while first < len(texts):
        run, held = [], 0
        while first + len(run) < len(texts) and held < BLOCK_CHARS:
            run.append((texts[first + len(run)] or "").lower())
            held += len(run[-1]) + len(gap)
        codes = np.frombuffer((gap + "".join(t + gap for t in run)).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters()[codes], codes, 0).astype(np.uint32)
        bounds = len(gap) + np.cumsum([0, *(len(t) + len(gap) for t in run)])
        shift = np.uint32(32 - (buckets.bit_length() - 1))
        # Blanks in a row say nothing; a text without letters keeps no n-gram.
        use = codes > 0
        use[1:] |= codes[:-1] > 0
        own = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
        gram, grams = own, []
        for _ in range(longest):  # the n-gram that ends at each character
            grams.append((gram[use] * np.uint32(0xC2B2AE35)) >> shift)
            longer = own.copy()
            longer[1:] += gram[:-1] * np.uint32(0x85EBCA6B)
            gram = longer
        yield first, grams, np.append(0, np.cumsum(use))[bounds]
        first += len(run)


def train(
    texts: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, buckets: int = 1 << 15
) -> LanguageModel:
    """Learn from all rows with a language; ``buckets`` is a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            values, names = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for name in sorted(set(names)):
                own = [v for v, n in zip(values, names) if n == name]
                table = totals.setdefault(name, np.zeros(buckets, np.int64))
                documents[name] = documents.get(name, 0) + len(own)
                for _, grams, _ in gram_buckets(own, longest, buckets):
                    for gram in grams:
                        table += np.bincount(gram, minlength=buckets)
        for name, table in totals.items():
            used = np.flatnonzero(table)
            rows = [np.append(used, -1), np.append(table[used], documents[name])]  # bucket -1: the texts
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows[0])), *map(pa.array, rows)], names=["language", "bucket", "n"])

    bounded_batches(texts.sparkSession)
    counts = texts.where(F.col(language).isNotNull()).select(text, language)
    counts = counts.mapInArrow(count, "language string, bucket bigint, n bigint")
    counts = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["language"].unique())
    table = np.zeros((len(names), buckets + 1))
    table[[names.index(x) for x in counts["language"]], counts["bucket"]] = counts["n"]
    grams, texts_of = table[:, :-1] + 0.5, table[:, -1]
    weights = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(names, weights.astype(np.float32), np.log(texts_of / max(1, texts_of.sum())), longest)


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if not model.languages:
        return found.tolist(), score
    names = np.array(model.languages, object)
    for first, grams, bounds in gram_buckets(texts, model.longest, model.weights.shape[1]):
        some = np.flatnonzero(np.diff(bounds))
        if not len(some):
            continue
        total = np.repeat(model.prior[:, None], len(some), axis=1)
        for gram in grams:
            total += [np.add.reduceat(w[gram], bounds[some], dtype=np.float64) for w in model.weights]
        best = total.argmax(axis=0)
        found[first + some] = names[best]
        score[first + some] = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
    return found.tolist(), score


def with_language(spark: SparkSession, documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; columns of these names are replaced."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name string, score double>")
    def predict(column: pa.Array) -> pa.Array:
        names, score = identify(column.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=["name", "score"])

    guessed = documents.withColumn("_guess", predict(text))
    return guessed.withColumns({"lang_pred": F.col("_guess.name"), "score": F.col("_guess.score")}).drop("_guess")
