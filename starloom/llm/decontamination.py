"""Benchmark passages in training documents, found with a distributed positional index.

Test items are cut into windows of ``size`` words; a shorter item is one window.
The corpus frequency of every test word is counted first. Each window is then
represented by its rarest word, and only postings of those words are stored:
the document, the word's position, and the words around it. A posting is
intersected with the windows that its word stands for: shifted by the word's
offset in the window, the words around it must be the window's other words.
Frequent words are never posted unless a window has nothing rarer.

All of this is DataFrame expressions. The list of test words is broadcast only
if its measured size allows that, and joined by shuffling otherwise.

Null and empty texts have no words and no hits, and items without words match
nothing. Every document row gets a result, repeated ids too: hits belong to an
id together with its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.shared import stored

# Everything that separates words once A-Z are lower-cased: ASCII other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Capital letters beyond ASCII, which lower() would change too.
OTHER_CAPITALS = r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]"
BROADCAST_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased and nothing else."""
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    folded = F.when(text.rlike(OTHER_CAPITALS), exact).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), GAPS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the test items: their words and the ids of the items that hold them."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - size, F.lit(0))
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(1), last + 1)).alias("at"))
    windows = starts.select("item_id", F.slice("words", F.col("at"), F.lit(size)).alias("window"))
    return windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def bounded(df: DataFrame, column: str) -> DataFrame:
    """``df`` marked for broadcasting if its rows are proven to be small."""
    size = df.agg(F.sum(F.length(column) + 64)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with the word of it that the corpus holds least often (``anchor``) and its offset."""
    terms = windows.select(F.explode("window").alias("term")).distinct()
    corpus = documents.select(F.explode(words_of(F.col("text"))).alias("term"))
    counts = corpus.join(bounded(terms, "term"), "term").groupBy("term").agg(F.count("*").alias("n"))
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "term"))
    ranked = placed.join(counts, "term", "left").groupBy("window")
    # A window with a word that no document holds cannot occur at all.
    least = ranked.agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")).alias("least"), F.first("items").alias("items"))
    return least.where("least.n > 0").select(F.col("least.term").alias("anchor"), F.col("least.offset").alias("offset"), "window", "items")


def postings(documents: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """Positions of the anchor words in the documents, with up to ``size - 1`` words on either side."""
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    each = words.select("doc_id", "text_hash", "words", F.posexplode("words").alias("position", "anchor"))
    begin = F.greatest(F.col("position") - (size - 1), F.lit(0))
    return each.join(bounded(anchors, "anchor"), "anchor").select(
        "anchor",
        "doc_id",
        "text_hash",
        "position",
        begin.alias("begin"),
        F.slice("words", begin + 1, F.col("position") - begin + size).alias("around"),
    )


def hits(posted: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document text: the number of words inside any window, and the items found."""
    by_anchor = windows.groupBy("anchor").agg(F.collect_list(F.struct("offset", "window", "items")).alias("windows"))

    def fits(w: Column) -> Column:
        start = F.col("position") - w["offset"] - F.col("begin")
        return (start >= 0) & (F.slice("around", F.greatest(start, F.lit(0)) + 1, F.size(w["window"])) == w["window"])

    found = posted.join(by_anchor, "anchor").withColumn("found", F.filter("windows", fits)).where(F.size("found") > 0)
    spans = F.transform(
        "found",
        lambda w: F.struct(
            (F.col("position") - w["offset"]).alias("first"),
            (F.col("position") - w["offset"] + F.size(w["window"])).alias("end"),
        ),
    )
    found = found.select(
        "doc_id", "text_hash", spans.alias("spans"), F.array_distinct(F.flatten("found.items")).alias("items")
    )
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Spans are in order, so each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(span["end"] - F.greatest(span["first"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(seen["end"], span["end"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )
    return grouped.select("doc_id", "text_hash", covered.cast("bigint").alias("n_hit"), "items")


def contamination(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents with ``n_hit`` and ``items`` (ids as sorted strings); columns of these names are replaced."""
    windows = stored(spark, rarest_words(documents, item_windows(items, size)), "windows")
    posted = stored(spark, postings(documents, windows.select("anchor").distinct(), size), "postings")
    found = hits(posted, windows).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_found_hash"})
    keyed = documents.drop("n_hit", "items").withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_hash") == F.col("_found_hash"))
    none = F.array().cast("array<string>")
    return (
        keyed.join(found, same, "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")), "items": F.coalesce("items", none)})
        .drop("_doc_id", "_text_hash", "_found_hash")
    )
