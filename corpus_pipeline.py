"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, stored as Parquet,
so a stopped run loses one stage at most and no stage repeats another's work.

Null and empty texts have no language and go first. Repeated rows are near
copies of each other, so one stays. Extra columns pass through all stages but
packing. Without documents, every stage returns an empty table; without labels
or benchmark items, the stages that use them keep everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, language, near_duplicates, packing, queries, toxicity
from starloom.llm.shared import stored
from starloom.sources.feeds import read_table


PASSAGE_WORDS = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (without a letter); fill in missing languages."""
    model = language.train(docs)
    scored = language.with_language(spark, docs.select(*docs.columns), model).where(F.col("lang_pred") != language.UNKNOWN)
    return scored.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.train(queries.labelled_texts(docs, read_table(spark, folder, "labels"), "toxic"))
    return toxicity.with_toxicity(spark, docs, model).where("predicted = 0").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    found = near_duplicates.near_duplicates(spark, docs)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with the benchmark; shorter items prove nothing."""
    items = read_table(spark, folder, "benchmark")
    long_enough = F.size(decontamination.words_of(F.col("text"))) >= PASSAGE_WORDS
    found = decontamination.contamination(spark, docs, items.where(long_enough), size=PASSAGE_WORDS)
    return found.where("n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(spark, docs, queries.vocabulary_file())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), "stage")
    return docs
