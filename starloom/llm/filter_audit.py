"""How quality filters act together: what each one removes, for every order in which they can be applied.

A document fails any combination of the filters, so the corpus comes down to
counts per combination, a few dozen cells per part of the corpus. A recursive
query then extends every order of filters by each filter not yet used; each
step carries the filters applied so far and tells, for every combination,
whether the document is kept, removed now, or was removed before.

Filters: A: under 200 words; B: fewer than half of the words are distinct; C:
over 3 percent of the characters are capital letters A-Z; D: the text holds one
of the signs # $ % & * |; E: a document with a smaller id has the same text.
Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.llm.shared import stored

COPY = 16  # the bit of filter E; A to D have 1, 2, 4 and 8

# cells: (part, combination, documents, good, toxic). An order grows by one filter in each level of the recursion.
ORDERS = """
WITH RECURSIVE filters AS (
    SELECT substr('ABCDE', place + 1, 1) AS letter, shiftleft(1, place) AS bit
    FROM (SELECT explode(sequence(0, 4)) AS place)
), combinations AS (
    SELECT DISTINCT combination FROM {cells}
), steps (filters_applied, letter, before, bit, combination) AS (
    SELECT '', '', 0, 0, combination FROM combinations
    UNION ALL
    SELECT concat(s.filters_applied, f.letter), f.letter, s.before | s.bit, f.bit, s.combination
    FROM steps s JOIN filters f ON ((s.before | s.bit) & f.bit) = 0
), effects AS (
    SELECT part, filters_applied, letter,
        sum(if(combination & (before | bit) = 0, documents, 0)) AS kept,
        sum(if(combination & before = 0 AND combination & bit <> 0, documents, 0)) AS removed,
        sum(if(combination & before <> 0 AND combination & bit <> 0, documents, 0)) AS redundant,
        sum(if(combination = bit, documents, 0)) AS unique_fails,
        sum(if(combination & before = 0 AND combination & bit <> 0, good, 0)) AS good_lost,
        sum(if(combination & before = 0 AND combination & bit <> 0, toxic, 0)) AS toxic_lost
    FROM steps JOIN {cells} USING (combination)
    WHERE letter <> ''
    GROUP BY part, filters_applied, letter
), orders AS (
    SELECT DISTINCT filters_applied AS filter_order, explode(sequence(1, 5)) AS step
    FROM steps WHERE length(filters_applied) = 5
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM orders JOIN effects ON filters_applied = left(filter_order, step)
"""


def failed_alone(text: Column, words: Column) -> Column:
    """The bits of the filters A to D that a text with these words fails."""
    count, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = [count < 200, 100 * different < 50 * count, 100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, combination, documents, good, toxic): documents by the combination of filters that they fail."""
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    alone = failed_alone(F.col("text"), F.col("words"))
    rows = rows.select("doc_id", "part", F.sha2("text", 256).alias("content"), alone.alias("combination"))
    rows = rows.groupBy("doc_id", "part", "content", "combination").agg(F.count("*").alias("documents"))
    judged = labels.groupBy("doc_id").agg(*(F.max(F.col(c) == 1).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.join(judged, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted together before they meet; one of them, that with the smallest id, passes filter E.
    same = ["content", "part", "combination", "good", "toxic"]
    rows = rows.groupBy(same).agg(F.sum("documents").alias("documents"), F.min(F.struct("doc_id", "documents")).alias("first"))
    first = F.min("first").over(Window.partitionBy("content"))
    rows = rows.withColumn("original", F.col("first.doc_id").eqNullSafe(first["doc_id"]))
    originals = F.when(F.col("original"), F.col("first.documents")).otherwise(0)
    both = F.array(
        F.struct(F.col("combination"), originals.alias("documents")),
        F.struct((F.col("combination") + COPY).alias("combination"), (F.col("documents") - originals).alias("documents")),
    )
    rows = rows.select("part", "good", "toxic", F.inline(both)).where("documents > 0")
    return rows.groupBy("part", "combination").agg(
        F.sum("documents").alias("documents"),
        *(F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")),
    )


def filter_interactions(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    One row per language, order of the five filters and step in that order,
    with counts of documents: kept after the step; removed by its filter;
    failing its filter, but removed before; failing no other filter; removed
    although labelled good; removed and labelled toxic; and removed by the
    filter in total over all 120 orders.

    A null text counts as empty, a null language as an empty string. Repeated
    rows of a document count each, and are no copies of each other; a null id
    comes before all others. A document is good or toxic if any of its labels
    says so. An empty table gives no rows.
    """
    cells = stored(spark, failure_cells(documents, labels), "filter-cells")
    return spark.sql(ORDERS, cells=cells)
