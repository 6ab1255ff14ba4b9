"""Text classification with Spark ML's multinomial Naive Bayes over hashed words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
BUCKETS = 1 << 16  # of words; the model holds one weight for each class and bucket


def tokens(*texts: Column | str) -> Column:
    """Lower-cased word tokens of the given text columns; NULL texts add nothing."""
    joined = F.concat_ws(" ", *texts)
    return F.filter(F.split(F.lower(joined), TOKEN_PATTERN), lambda t: F.length(t) > 0)


def fit(rows: DataFrame, features: str, label: str) -> PipelineModel | None:
    """Fit on the rows with a label, from their array of feature strings; None without such rows."""
    labelled = rows.where(F.col(label).isNotNull()).select(features, label)
    if labelled.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol=features, outputCol="_counts", numFeatures=BUCKETS),
        StringIndexer(inputCol=label, outputCol="_class", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="_counts", labelCol="_class", predictionCol="_guess", probabilityCol="_chances"),
    ]).fit(labelled)


def predict(model: PipelineModel | None, rows: DataFrame, label: str) -> DataFrame:
    """The rows with their likeliest ``label`` and its probability as ``confidence``; both NULL if nothing was learned."""
    rows = rows.drop(label, "confidence")
    if model is None:
        return rows.withColumns({label: F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    names = F.array(*map(F.lit, model.stages[1].labels))
    guessed = model.transform(rows).withColumns({
        label: F.get(names, F.col("_guess").cast("int")), "confidence": F.array_max(vector_to_array("_chances"))})
    return guessed.select(*rows.columns, label, "confidence")
