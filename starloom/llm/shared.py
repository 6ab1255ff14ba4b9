"""Tables kept in the cluster's shared folder between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import new_run_dir


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on any executor."""
    path = new_run_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand texts to Python workers in batches of so many rows, which bounds the memory of both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
