"""Each stage of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline

SYLLABLES = {"aa": "ka ki ko ta ti ne nu".split(), "bb": "sch ung ein ber zer los".split()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rng = random.Random(11)

    def prose(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))

    rows = [(k, prose("aa" if k % 2 else "bb", 60), "aa" if k % 2 else "bb") for k in range(300)]
    rows = [(k, t + " wretch" * 3 if k % 5 == 0 else t, lang) for k, t, lang in rows]  # an insult, made up
    passage = prose("aa", 12)
    rows += [(1000, None, None), (1001, "12 %% 34", "aa"), (1002, rows[1][1], "aa"), (1003, rows[2][1] + " end", "bb"),
             (1004, f"{prose('aa', 20)} {passage} {prose('aa', 20)}", None), (1005, f"{prose('bb', 30)} cat {prose('bb', 30)}", "bb")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, text_hash string")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 5 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, "cat"), (3, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(spark, stage(spark, docs, corpus), "stage")
        assert kept.columns == docs.columns
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        dropped[name], before, docs = before - after, after, kept
    assert dropped == {"language": {1000, 1001}, "toxicity": set(range(0, 300, 5)), "near duplicates": {1002, 1003}, "benchmark": {1004}}
    assert docs.where("lang is null").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == before
