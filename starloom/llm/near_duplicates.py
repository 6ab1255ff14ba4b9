"""Near-duplicate documents with SetSketch registers, likelihood estimates and exact confirmation.

A document is the set of its distinct word shingles. Sets that are equal form a
class, and one member stands for it from then on. Each set is reduced to
registers: the register of a hash function holds the order of magnitude, on a
fine exponential scale, of the least value that any shingle gets. Registers of
a union are the maxima of its parts' registers, and two sets agree in a
register about as often as their similarity says (Ertl, "SetSketch: filling the
gap between MinHash and HyperLogLog", 2021).

Runs of registers form bands. Documents that agree in a whole band are
candidates. Candidates are never paired all with all:

1. Each document is compared with one pivot per band, the band's first document.
   Pairs whose jointly estimated similarity is far too low are dropped, the rest
   are confirmed on the full sets.
2. A pivot says nothing about two documents that both differ from it. Where
   documents of a band are not yet in one neighbourhood, those outside the
   band's largest one are compared with all others of fitting size, in blocks,
   by their registers. Likely pairs join their neighbourhoods.
3. Documents outside the largest component of their neighbourhood are compared
   with the whole neighbourhood, in blocks, on full sets.

So every likely link between candidates is confirmed or made needless by other links.
With the default 32 bands of 5 registers, two documents of similarity 0.8 are no
candidates with probability 0.000003; more similar ones still less.

Documents without words, and null texts, are linked with nothing. Every row gets
a result; rows that share an id count as one document with the links of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.shared import bounded_batches, stored
from starloom.llm.words import find_words, mix, shingle_hashes, text_blocks

BANDS, ROWS = 32, 5
SCALE = 1.001  # base of the registers' exponential scale
# Pairs are confirmed on full sets unless the estimate is this far below the wanted similarity (five deviations).
MARGIN = 0.16
BLOCK_DOCUMENTS = 256  # documents that one task compares the stream of others with
BLOCK_SKETCHES, STREAMED_SKETCHES = 1024, 16384  # the same for registers, and the length of a stream

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, data, offsets in text_blocks(column):
        words = find_words(data, offsets)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            found = np.sort(shingle_hashes(words.hash[a:b], size))
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def registers(found: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: small least values give large registers."""
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(low, (short[k : k + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32)
    return np.floor(1 - np.log(exponential) / np.log(SCALE)).clip(0, 2**16 - 1).astype(np.uint16)


def likelihood_of(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray):
    """The log-likelihood of set pairs as a function of similarity, and the greatest similarity that the sizes allow."""
    above, below = (first > second).sum(axis=1), (first < second).sum(axis=1)
    equal = first.shape[1] - above - below
    u, v = n_first / (n_first + n_second), n_second / (n_first + n_second)

    def gain(x):  # probability that a register is larger, as a function of the surplus x
        return -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    def likelihood(j):
        more, less = gain(u - v * j), gain(v - u * j)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))

    return likelihood, np.minimum(u / v, v / u)


def similarity(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of set pairs from their registers (one row per pair) and sizes."""
    likelihood, high = likelihood_of(first, second, n_first, n_second)
    low = np.zeros(len(high))
    for _ in range(30):  # the likelihood has one maximum
        a, b = low + (high - low) / 3, high - (high - low) / 3
        left = likelihood(a) > likelihood(b)
        high, low = np.where(left, b, high), np.where(left, low, a)
    return (low + high) / 2


def sketches(documents: DataFrame, size: int) -> DataFrame:
    """Id, set size, set fingerprint, registers and band keys of every document with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, ROWS + 1, dtype=np.uint64)
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), size):
                if len(found):
                    own = registers(found)
                    keys = mix((own.reshape(BANDS, ROWS).astype(np.uint64) * powers).sum(axis=1) + salt)
                    prints = np.array([found.sum(), mix(found).sum()]).view(np.int64)
                    rows.append((len(found), int(prints[0]), int(prints[1]), own.tobytes(), keys.view(np.int64)))
                else:
                    rows.append((0, 0, 0, None, None))
            names = ["doc_id", "n_shingles", "print_a", "print_b", "registers", "bands"]
            columns = [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(
                [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, registers binary, bands array<bigint>"
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketch, schema)


def likely_pairs(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """Pairs (pivot, doc_id) whose estimated similarity is at least ``least``."""

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.float64())
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), -1) for x in (a, b))
        return pa.array(similarity(a, b, n.to_numpy().astype(float), m.to_numpy().astype(float)))

    own = sketched.select("doc_id", F.col("registers").alias("r1"), F.col("n_shingles").alias("n1"))
    other = sketched.select(F.col("doc_id").alias("pivot"), F.col("registers").alias("r2"), F.col("n_shingles").alias("n2"))
    near = pairs.join(own, "doc_id").join(other, "pivot").where("least(n1, n2) >= 0.5 * greatest(n1, n2)")
    return near.where(estimate("r1", "r2", "n1", "n2") >= least).select("pivot", "doc_id")


def missed_pairs(spark: SparkSession, likely: DataFrame, entries: DataFrame, sketched: DataFrame, least: float, percent: int) -> DataFrame:
    """Further likely pairs (pivot, doc_id): with them, all likely pairs that share a band are in one neighbourhood.

    ``entries`` has (band, doc_id, n_shingles) of the bands that documents share. Sizes
    split a band into overlapping classes, as similar sets have similar sizes.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, root, index = None, [], {}, None
        for batch in batches:
            pairs = []
            for own, indexed, doc_id, around, n, sketch in zip(*(c.to_pylist() for c in batch.columns)):
                if own != block:
                    block, held, root, index = own, [], {}, None
                if indexed:  # these come first
                    held.append((doc_id, around, n, sketch))
                    continue
                if index is None:
                    ids, places, sizes, sketches = zip(*held)
                    index = np.frombuffer(b"".join(sketches), np.uint16).reshape(len(ids), -1)
                    places, sizes, held = np.array(places), np.array(sizes, float), []
                fits = (places != around) & (100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n))
                fits = np.flatnonzero(fits)
                if not len(fits):
                    continue
                other = np.frombuffer(sketch, np.uint16)[None]
                likelihood, most = likelihood_of(index[fits], other, sizes[fits], np.full(len(fits), float(n)))
                # The likelihood has one maximum, so it still rises at ``least`` if the estimate is above.
                close = (most > least) & (likelihood(least + 1e-6) >= likelihood(least))

                def top(x):
                    while root.setdefault(x, x) != x:
                        root[x] = x = root[root[x]]
                    return x

                for k in fits[close].tolist():
                    a, b = top(around), top(int(places[k]))
                    if a != b:
                        root[a] = b
                        pairs.append((ids[k], doc_id))
            columns = list(zip(*pairs)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["pivot", "doc_id"])

    around = components(spark, likely.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
    around = around.select(F.col("node").alias("doc_id"), F.col("component").alias("around"))
    smallest, greatest = (F.floor(F.log2(F.col("n_shingles") * x)) for x in (percent / 100, 100 / percent))
    placed = entries.join(around, "doc_id", "left").withColumn("around", F.coalesce("around", "doc_id"))
    placed = placed.select("band", F.explode(F.sequence(smallest, greatest)).alias("class"), "doc_id", "around")
    placed = stored(spark, placed, "placed")
    counted = placed.groupBy("band", "class", "around").agg(F.count("*").alias("n"))
    largest = counted.groupBy("band", "class").agg(F.max(F.struct("n", "around")).alias("top"), F.sum("n").alias("all"))
    open_ = largest.where("top.n < all").select(
        "band", "class", F.col("top.around").alias("main"),
        F.ceil(F.expr("all - top.n") / BLOCK_SKETCHES).alias("parts"), F.ceil(F.col("all") / STREAMED_SKETCHES).alias("slices"),
    )
    members = placed.join(open_.hint("merge"), ["band", "class"])
    number = F.xxhash64("doc_id")
    block = F.xxhash64("band", "class", "part", "slice")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    indexed = members.where("around <> main").withColumn("part", F.pmod(number, F.col("parts"))).withColumn("slice", every("slices"))
    streamed = members.withColumn("slice", F.pmod(number, F.col("slices"))).withColumn("part", every("parts"))
    both = indexed.select(block.alias("block"), F.lit(True).alias("indexed"), "doc_id", "around").unionByName(
        streamed.select(block.alias("block"), F.lit(False).alias("indexed"), "doc_id", "around")
    )
    both = both.join(sketched.select("doc_id", "n_shingles", "registers"), "doc_id")
    both = both.select("block", "indexed", "doc_id", "around", "n_shingles", "registers").repartition("block")
    return both.sortWithinPartitions("block", F.desc("indexed")).mapInArrow(compare, "pivot bigint, doc_id bigint").distinct()


def confirmed_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within blocks, confirmed on full sets.

    ``members`` has (block, indexed, doc_id, text): a task holds the indexed
    documents of a block and streams all others past them. It reports a link only
    if the two documents are not connected by links it has reported before.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sizes, parts, root, index = None, [], [], [], {}, None
        for batch in batches:
            links = []
            rows = zip(*(batch.column(k).to_pylist() for k in range(3)), shingle_sets(batch.column(3), size))
            for own, indexed, doc_id, found in rows:
                if own != block:
                    block, ids, sizes, parts, root, index = own, [], [], [], {}, None
                if indexed:  # these come first
                    ids.append(doc_id)
                    sizes.append(len(found))
                    parts.append(found)
                if indexed or not ids:
                    continue
                if index is None:
                    shingles = np.concatenate(parts)
                    order = np.argsort(shingles, kind="stable")
                    index = shingles[order], np.repeat(np.arange(len(parts)), sizes)[order]
                    parts, sizes = [], np.array(sizes)
                low, high = (np.searchsorted(index[0], found, side) for side in ("left", "right"))
                count = high - low
                hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared = np.bincount(index[1][hit], minlength=len(ids))
                close = 100 * shared >= percent * (sizes + len(found) - shared)

                def top(x):
                    while root.setdefault(x, x) != x:
                        root[x] = x = root[root[x]]
                    return x

                for k in np.flatnonzero(close).tolist():
                    a, b = top(doc_id), top(ids[k])
                    if a != b:
                        root[a] = b
                        links.append((doc_id, ids[k]))
            columns = list(zip(*links)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    members = members.select("block", "indexed", "doc_id", "text").repartition("block")
    return members.sortWithinPartitions("block", F.desc("indexed")).mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(spark: SparkSession, documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by at least ``percent`` similar shingle sets.

    ``component_id`` is the least document id of the component.
    """
    bounded_batches(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketched = stored(spark, sketches(documents, size), "sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = sketched.where("n_shingles > 0").groupBy(prints).agg(F.min("doc_id").alias("class_id"))
    own = sketched.join(classes, prints).where("doc_id = class_id")
    own = stored(spark, own.dropDuplicates(["doc_id", *prints]).select("doc_id", "n_shingles", "registers", "bands"), "classes")

    # Bands that several classes share, with the first class of each as its pivot.
    entries = own.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("_last")).where("pivot < _last")
    shared = shared.drop("_last").hint("merge")
    entries = stored(spark, entries.join(shared, "band"), "entries")
    together = stored(spark, entries.where("doc_id <> pivot").select("pivot", "doc_id").distinct(), "together")
    least = percent / 100 - MARGIN
    likely = stored(spark, likely_pairs(together, own, least).distinct(), "likely")
    missed = missed_pairs(spark, likely, entries.drop("pivot"), own, least, percent)
    likely = stored(spark, likely.unionByName(missed).distinct(), "likely")

    # Only candidates need their texts again, and both comparisons read the same ones.
    candidates = likely.select("doc_id").union(likely.select("pivot")).distinct().hint("merge")
    documents = stored(spark, documents.join(candidates, "doc_id", "left_semi"), "candidates")

    # A pivot is sent once to each block of the documents that it is compared with.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    spread = likely.groupBy("pivot").agg(F.count("*").alias("n")).select("pivot", F.least(F.lit(64), F.ceil(F.col("n") / 1000)).alias("parts"))
    others = likely.join(spread, "pivot").withColumn("part", F.pmod(part, F.col("parts")))
    block = F.xxhash64("pivot", "part")
    others = others.select(block.alias("block"), F.lit(False).alias("indexed"), "doc_id")
    pivots = spread.select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pivots = pivots.select(block.alias("block"), F.lit(True).alias("indexed"), F.col("pivot").alias("doc_id"))
    first = stored(spark, confirmed_links(others.unionByName(pivots).join(documents, "doc_id"), size, percent), "links")

    # Neighbourhoods: classes that share bands, directly or through others.
    joined = components(spark, first)
    named = joined.select(F.col("node").alias("doc_id"), "component")
    around = components(spark, likely.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
    places = around.select(F.col("node").alias("doc_id"), F.col("component").alias("around")).join(named, "doc_id", "left")
    places = stored(spark, places.select("doc_id", "around", F.coalesce("component", "doc_id").alias("component")), "places")
    counted = places.groupBy("around", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("around").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"))
    open_ = largest.where("top.n < all").select("around", F.col("top.component").alias("main"), F.expr("all - top.n").alias("rest"))
    open_ = places.join(open_.withColumn("parts", F.ceil(F.col("rest") / BLOCK_DOCUMENTS)), "around")
    block = F.xxhash64("around", "part")
    outside = open_.where("component <> main").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    indexed = outside.select(block.alias("block"), F.lit(True).alias("indexed"), "doc_id")
    streamed = open_.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    streamed = streamed.select(block.alias("block"), F.lit(False).alias("indexed"), "doc_id")
    second = confirmed_links(indexed.unionByName(streamed).join(documents, "doc_id"), size, percent)

    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(second)
    final = components(spark, links).select(F.col("node").alias("class_id"), "component")
    result = sketched.join(classes, prints, "left").join(final, "class_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
