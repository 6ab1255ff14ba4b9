"""The category classifier learns words that go with a class; judged on held-out rows."""

import random

from pyspark.sql import functions as F

from starloom.operators.classify import fit, predict, tokens
from starloom.plans import reports

# Made-up vocabularies: each class draws most words from its own list.
WORDS = {
    "cocina": ["receta", "horno", "salsa", "pan", "sopa", "aceite"],
    "deporte": ["gol", "partido", "equipo", "balón", "carrera", "liga"],
    "música": ["guitarra", "canción", "disco", "ritmo", "concierto", "voz"],
}
COMMON = ["el", "de", "la", "un", "para", "con"]


def rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        label = rng.choice(sorted(WORDS))
        words = [rng.choice(WORDS[label]) for _ in range(4)] + [rng.choice(COMMON) for _ in range(4)]
        rng.shuffle(words)
        out.append((i, " ".join(words[:4]), " ".join(words[4:]), label))
    return out


def test_held_out_accuracy(spark):
    ddl = "id long, title string, description string, label string"
    train = spark.createDataFrame(rows(300, 1), ddl).select("*", tokens("title", "description").alias("f"))
    test = spark.createDataFrame(rows(100, 2), ddl).select("*", tokens("title", "description").alias("f"))
    joined = test.select("id", "label").join(predict(fit(train, "f", "label"), test, "guess").select("id", "guess", "confidence"), "id")
    accuracy = joined.select(F.avg((F.col("label") == F.col("guess")).cast("double"))).first()[0]
    assert accuracy > 0.9 and joined.count() == 100
    assert joined.where("confidence <= 0 or confidence > 1").isEmpty()
    assert predict(fit(train.limit(0), "f", "label"), test, "guess").where("guess is not null").isEmpty()


def test_held_out_categories_beat_the_majority(spark, small):
    known = reports.described_contents(spark, small).where("category is not null").withColumn("held", F.crc32(F.col("content_key")) % 4 == 0)
    guessed = predict(fit(known.where("not held"), "features", "category"), known.where("held").withColumn("truth", F.col("category")), "category")
    right, n = guessed.agg(F.count_if(F.col("truth") == F.col("category")), F.count("*")).first()
    majority = max(r["count"] for r in guessed.groupBy("truth").count().collect())
    assert right > 0.4 * n and right > 3 * majority, (right, n, majority)


def test_tokens_ignore_case_and_punctuation(spark):
    df = spark.createDataFrame([("¿Qué PASA?", None)], "a string, b string")
    assert df.select(tokens("a", "b").alias("t")).first().t == ["qué", "pasa"]


def test_long_durations_have_bands_of_their_own(spark):
    rows = [(d, "title", "", "video") for d in (None, 0, 60, 300, 1000, 5000)]
    table = spark.createDataFrame(rows, "duration int, title string, description string, content_type string")
    features = [r.features[-1] for r in reports._category_features(table).collect()]
    assert features[0] == "duration:none" and len(set(features)) == len(rows)
