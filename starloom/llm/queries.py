"""Jobs over a folder of corpus tables, one per operator, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination,
    filter_audit,
    inner_products,
    language,
    near_duplicates,
    neighbours,
    packing,
    page_text,
    sequences,
    suffix_tree,
    toxicity,
    url_filter,
    vector_codes,
)
from starloom.session import new_run_dir
from starloom.sources.feeds import read_table

# Urls to keep out and, where a longer rule says so, to keep in.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids; one row per piece of a document."""
    return packing.pack(spark, read_table(spark, folder, "documents"), vocabulary_file())


def packed_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as packed id matrices; one row per stored sequence, without its matrix rows."""
    path = new_run_dir(spark, "packed-ids")
    sequences.write_sequences(read_table(spark, folder, "documents"), path, vocabulary_file())
    stored = spark.read.schema(sequences.SEQUENCES).parquet(path)
    return stored.select(
        "sequence_id",
        "doc_ids",
        "starts",
        "cu_seqlens",
        F.element_at("cu_seqlens", -1).cast("bigint").alias("n_tokens"),
        F.crc32("input_ids").alias("ids_crc32"),
        F.crc32("position_ids").alias("positions_crc32"),
    )


def id_remainder(divisor: int):
    """The remainder of the CRC-32 of a document id written as text: splits documents into fixed folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(4) == 2, F.lit(False))
    model = language.train(documents.where(~held_out))
    scored = language.with_language(spark, documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score")


def labelled_texts(documents: DataFrame, labels: DataFrame, answer: str) -> DataFrame:
    """Texts with one label each; documents whose labels contradict each other are left out."""
    agreed = labels.groupBy("doc_id").agg(F.min(answer).alias(answer), F.max(answer).alias("_other"))
    agreed = agreed.where(F.col(answer) == F.col("_other")).drop("_other")
    return documents.select("doc_id", "text").join(agreed, "doc_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    known = labelled_texts(documents.where(~held_out), read_table(spark, folder, "labels"), "toxic")
    model = toxicity.train(known)
    scored = toxicity.with_toxicity(spark, documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are at least 80 percent similar."""
    found = near_duplicates.near_duplicates(spark, read_table(spark, folder, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find every run of ten words, and every shorter item, that documents share with the benchmark."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sized = documents.withColumn("n_words", F.size(decontamination.words_of(F.col("text"))).cast("bigint"))
    found = decontamination.contamination(spark, sized, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth of them is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(10) == 0, F.lit(False))
    scored = suffix_tree.score_documents(spark, documents.select("doc_id", "text", (~held_out).alias("learn")))
    return scored.withColumn("held_out", held_out)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the stated rules and those mined from them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every page."""
    return page_text.main_texts(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest vectors for every vector whose id is divisible by 20."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count what five quality filters remove from all documents, per language and order of the filters."""
    return filter_audit.filter_interactions(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code every vector with eight codebooks of 16 entries."""
    return vector_codes.vector_codes(spark, read_table(spark, folder, "embeddings"))


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 highest inner products for every vector whose id is divisible by 20, compared with all others."""
    return inner_products.highest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
