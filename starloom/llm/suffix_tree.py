"""Scoring texts with a probabilistic suffix tree over words and the letters of words.

The upper part of the tree (``word_contexts``) predicts a word from the words
before it. The lower part spells words, which smooths the frequencies of words
and gives those never seen their share. It predicts the next byte of a word from the bytes before it, back to the
start of the word at most. A longer context is kept only if it is frequent
enough and its next-byte distribution diverges from that of the context one
byte shorter (Ron, Singer and Tishby, "The power of amnesia", 1996). Kept
distributions are smoothed with the shorter context's, so every text has a
probability, and a byte is predicted by the longest context that was kept.

All training words are counted across the corpus. The tree is fitted to that
vocabulary, not to the texts, and each distinct word is scored once. A training
word's frequency is smoothed with the probability that the tree gives its
letters; what the tree leaves over belongs to words never seen. A text's score is
the sum over its words and the closing symbol, each after its longest kept context
of words. Frequent words and n-grams are looked up in a broadcast list whose length
is bounded by the share of the corpus that they must have; all others are joined by
shuffling, so the tree may grow with the corpus.

Null and empty texts consist of the closing symbol alone. Each row gets a
result of its own, repeated ids too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import bounded_batches, stored
from starloom.llm.word_contexts import HELD_ROWS, KeyFilter, NGrams, combined, fit_contexts, summed, with_context
from starloom.llm.words import find_words, mix, span_hashes, text_blocks

END = b"\xff"  # no UTF-8 text holds this byte
DEPTH = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of all texts (text, learn); n counts the occurrences in texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, bytes] = {}
        hashes, counts, held = [], [], 0

        def flush():
            keys, n = summed(np.concatenate(hashes), np.concatenate(counts))
            columns = [pa.array([words[k] for k in keys.tolist()], pa.binary()), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            learn = np.array(batch.column(1).to_pylist(), float)
            for first, last, data, offsets in text_blocks(batch.column(0)):
                found = find_words(data, offsets)
                if not len(found.hash):
                    continue
                codes, keys = pd.factorize(found.hash)
                weight = np.repeat(learn[first:last], np.diff(found.bounds))
                where = np.zeros(len(keys), np.int64)
                where[codes[::-1]] = np.arange(len(codes))[::-1]
                raw = _LOWER[data].tobytes()
                for key, a, b in zip(keys.tolist(), found.start[where].tolist(), found.end[where].tolist()):
                    if key not in words:
                        words[key] = raw[a:b]
                hashes.append(keys)
                counts.append(np.bincount(codes, weight, len(keys)))
                held += len(keys)
                if held > HELD_ROWS:
                    yield flush()
                    words.clear()
                    hashes, counts, held = [], [], 0
        if held:
            yield flush()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def transitions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and its closing blank: context and byte as one number, and the word's row.

    The upper bytes hold the up to DEPTH bytes before, the nearest one lowest.
    """
    rows, keys = [], []
    for first, last, data, offsets in text_blocks(column):
        size = np.diff(offsets)
        flat = np.full(len(data) + 2 * len(size), 0x20, np.uint64)
        row = np.repeat(np.arange(len(size)), size + 2)
        begin = offsets[:-1] + 2 * np.arange(len(size))
        flat[np.arange(len(data)) + np.repeat(2 * np.arange(len(size)) + 1, size)] = data
        place = np.arange(len(flat)) - begin[row]
        key = flat.copy()
        for back in range(1, DEPTH + 1):
            before = np.zeros(len(flat), np.uint64)
            before[back:] = flat[:-back]
            key |= np.where(place >= back, before, 0).astype(np.uint64) << np.uint64(8 * back)
        closed = np.zeros(len(size), bool)
        closed[size == 1] = data[offsets[:-1][size == 1]] == END[0]
        use = (place > 0) & ~(closed[row] & (place == 2))  # nothing follows the closing symbol
        rows.append(row[use] + first)
        keys.append(key[use])
    return np.concatenate(keys).astype(np.int64), np.concatenate(rows)


@dataclass
class SuffixTree:
    """Kept contexts in order, with their totals and numbers of next bytes, and the counts of (context, byte)."""

    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log-probability of each byte after its context, from ``transitions``."""
        chance = np.full(len(keys), 1 / 257)
        byte, before = keys & 0xFF, None
        for depth in range(DEPTH + 1):
            context = (keys >> 8) & ((1 << (8 * depth)) - 1)
            at = np.minimum(np.searchsorted(self.contexts, context), max(0, len(self.contexts) - 1))
            kept = self.contexts[at] == context if len(self.contexts) else np.zeros(len(keys), bool)
            if before is not None:
                kept &= context != before  # the word has no further byte
            pair = context[kept] << 8 | byte[kept]
            found = np.minimum(np.searchsorted(self.pairs, pair), max(0, len(self.pairs) - 1))
            n = np.where(self.pairs[found] == pair, self.counts[found], 0) if len(pair) else 0
            kinds = self.kinds[at[kept]]
            chance[kept] = (n + kinds * chance[kept]) / (self.totals[at[kept]] + kinds)
            before = context
        return np.log10(chance)


def fit(spark: SparkSession, vocabulary: DataFrame, share: float = 1e-5, divergence: float = 20.0) -> SuffixTree:
    """Keep contexts that precede at least ``share`` of all bytes and gain ``divergence`` nats over the shorter one.

    ``share`` bounds the number of contexts by (DEPTH + 1) / share, however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                if batch.num_rows:
                    key, row = transitions(batch.column(0))
                    yield summed(key, batch.column(1).to_numpy()[row])

        return combined(parts())

    full = vocabulary.where("n > 0").select("word", "n").mapInArrow(count, "key bigint, n bigint")
    full = full.groupBy("key").agg(F.sum("n").alias("n"))
    masks = F.array(*[F.lit((1 << (8 * d)) - 1) for d in range(DEPTH + 1)])
    suffixes = F.array_distinct(F.transform(masks, lambda m: F.shiftright("key", 8).bitwiseAND(m)))
    counts = full.select(F.explode(suffixes).alias("context"), F.col("key").bitwiseAND(F.lit(255)).alias("byte"), "n")
    counts = stored(spark, counts.groupBy("context", "byte").agg(F.sum("n").alias("n")), "contexts")
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    every = totals.where("context = 0").first()
    frequent = counts.join(totals.where(F.col("total") >= share * (every["total"] if every else 0)), "context")
    shorter = F.lit(0).cast("bigint")
    for depth in range(1, DEPTH):
        inside = F.col("context") >= F.lit(1 << (8 * depth))
        shorter = F.when(inside, F.col("context").bitwiseAND(F.lit((1 << (8 * depth)) - 1))).otherwise(shorter)
    frequent = frequent.withColumn("shorter", shorter)
    parent = frequent.select(F.col("context").alias("shorter"), "byte", (F.col("n") / F.col("total")).alias("expected"))
    gain = frequent.join(parent, ["shorter", "byte"]).groupBy("context")
    gain = gain.agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("expected"))).alias("gain"))
    kept = frequent.join(gain.where((F.col("gain") >= divergence) | (F.col("context") == 0)), "context")
    rows = kept.select("context", "byte", "n", "total", "kinds").toArrow().to_pandas().sort_values(["context", "byte"])
    contexts = rows.drop_duplicates("context")
    pairs = (rows["context"] * 256 + rows["byte"]).to_numpy(np.int64)
    return SuffixTree(*(contexts[c].to_numpy(np.int64) for c in ("context", "total", "kinds")), pairs, rows["n"].to_numpy(np.int64))


def score_words(spark: SparkSession, vocabulary: DataFrame, tree: SuffixTree) -> DataFrame:
    """(key, n, chance) of every word: its hash, its count and its log10 probability."""
    shared = spark.sparkContext.broadcast(tree)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, rows = transitions(batch.column(0))
            codes, distinct = pd.factorize(keys)
            chance = np.bincount(rows, shared.value.log10(distinct)[codes], batch.num_rows)
            hashes = [span_hashes(d, o[:-1], o[1:], fold=True) for _, _, d, o in text_blocks(batch.column(0))]
            columns = [pa.array(np.concatenate(hashes).view(np.int64)), batch.column(1), pa.array(chance)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "chance"])

    return vocabulary.select("word", "n").mapInArrow(score, "key bigint, n bigint, chance double")


def score_documents(
    spark: SparkSession, documents: DataFrame, frequent_share: float = 1e-5, least: int = 4, divergence: float = 2.0
) -> DataFrame:
    """Score documents (doc_id, text, learn) with a tree learned from those marked ``learn``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (by single-word counts with 0.1 added to each) and score (by the
    tree), both log10 probabilities of the whole text. Successors of a context count
    from ``least`` occurrences on, and a context must gain ``divergence`` nats for each
    of them. Words and n-grams with ``frequent_share`` of the corpus are broadcast, 3 /
    frequent_share at most; the others are joined.
    """
    bounded_batches(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text", "learn")
    learned = documents.where("learn").count()
    end = spark.createDataFrame([(END, learned)], "word binary, n bigint")
    vocabulary = stored(spark, count_words(documents.select("text", "learn")).unionByName(end), "vocabulary")
    words = stored(spark, score_words(spark, vocabulary, fit(spark, vocabulary)), "words")
    known = F.when(F.col("n") > 0, F.pow(F.lit(10.0), "chance"))
    size = words.agg(F.sum("n").alias("tokens"), F.count(known).alias("distinct"), F.sum(known).alias("spelled")).first()
    scale = size["tokens"] + 0.1 * (size["distinct"] + 1)
    base = F.log10((F.col("n") + 0.1) / F.lit(scale))
    # Unseen words get the weight that new words had in training (Witten and Bell, 1991), spread by the tree.
    new = float(max(1, size["distinct"]))
    unseen = F.lit(new * max(1e-9, 1 - (size["spelled"] or 0.0)))
    chance = F.when(F.col("n") > 0, F.col("n") + F.lit(new) * F.pow(F.lit(10.0), "chance")).otherwise(unseen)
    chance = F.log10(chance / F.lit(size["tokens"] + new))
    words = words.select("key", "n", (F.col("n") > 0).cast("double").alias("known"), base.alias("base"), chance.alias("chance"))
    end_key = int(span_hashes(np.frombuffer(END, np.uint8), np.array([0]), np.array([1]), fold=True).view(np.int64)[0])
    after, ngrams = fit_contexts(spark, documents.where("learn"), words.where("n > 0"), end_key, least, divergence)
    none = F.lit(0.0)
    ngrams = ngrams.select("key", "n", none.alias("known"), none.alias("base"), F.col("gain").alias("chance"))
    often = (F.col("n") >= frequent_share * size["tokens"]) | (F.col("key") == end_key)
    model = stored(spark, with_context(words, after, "chance").unionByName(ngrams).withColumn("often", often), "model")
    values = ["known", "base", "chance"]
    table = model.where("often").select("key", *values).toArrow().to_pandas().sort_values("key")
    columns = {c: table[c].to_numpy() for c in table}
    closing = int(np.searchsorted(columns["key"], end_key))
    shared = spark.sparkContext.broadcast((columns, KeyFilter.of(ngrams.where(~often))))
    sums = ["n_tokens", "n_known", "base_score", "score"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, joined = shared.value
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(2)):
                count, found = last - first, find_words(data, offsets)
                grams, size = NGrams.of(found, end_key), np.diff(found.bounds)
                place = np.repeat(np.arange(count), size + 1)
                text = np.concatenate([np.repeat(np.arange(count), size), place, place[grams.inside]])
                codes, keys = pd.factorize(np.concatenate([found.hash.view(np.int64), grams.two, grams.three[grams.inside]]))
                at = np.minimum(np.searchsorted(t["key"], keys), len(t["key"]) - 1)
                listed = t["key"][at] == keys
                known = listed[codes]
                at, own = at[codes][known], text[known]
                totals = [size + 1.0] + [np.bincount(own, t[c][at], count) + t[c][closing] for c in values]
                # Others are to be joined: one row per text and word, or n-gram that the tree may hold.
                other = ~known
                other[len(found.hash):] &= joined.holds(keys)[codes[len(found.hash):]]
                rare, times = np.unique(text[other].astype(np.int64) * len(keys) + codes[other], return_counts=True)
                owner = np.concatenate([np.arange(count), rare // max(1, len(keys))])
                key = mix(np.arange(count, dtype=np.uint64) + np.uint64(first)).view(np.int64)
                key = np.concatenate([key, keys[rare % max(1, len(keys))]]) if len(rare) else key
                taken = pa.array(owner + first)
                output = [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(key)]
                output.append(pa.array(np.concatenate([np.zeros(count, np.int64), times])))
                output += [pa.array(np.concatenate([x, np.zeros(len(rare))])) for x in totals]
                yield pa.RecordBatch.from_arrays(output, names=["row", "doc_id", "key", "times", *sums])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInArrow(look_up, "row bigint, doc_id bigint, key bigint, times bigint, " + ", ".join(f"{c} double" for c in sums))
    parts = parts.join(model.where("NOT often").select("key", *values), "key", "left")
    more = [F.lit(0), *(F.col("times") * F.col(c) for c in values)]
    total = parts.groupBy("row", "doc_id").agg(*[F.sum(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in zip(sums, more)])
    return total.select(
        "doc_id",
        *[F.col(c).cast("bigint").alias(c) for c in sums[:2]],
        F.lit(size["tokens"]).cast("bigint").alias("train_tokens"),
        *sums[2:],
    )
