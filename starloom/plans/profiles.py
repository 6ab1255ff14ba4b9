"""Profiles of the feeds: what every column of every batch holds, before a load reads it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampNTZType, TimestampType

from starloom.sources.feeds import FEEDS, read_table
from starloom.sources.tables import store_built

LONG_TEXT = 64


def as_text(value: Column, field: StructField) -> Column:
    """A value as people read it: whole numbers plain, times with all six decimals or none."""
    if isinstance(field.dataType, DoubleType):
        return F.bround(value, 0).cast("decimal(38,0)").cast("string")
    text = value.cast("string")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
    return text


def identity(column: str, field: StructField) -> Column:
    """A short text that is equal for equal values only; long texts are shuffled as their SHA-256."""
    text = F.col(column).cast("string")
    if isinstance(field.dataType, StringType):
        return F.when(F.length(text) > LONG_TEXT, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)
    return text


def column_profile(rows: DataFrame, batch: str = "extract_date") -> DataFrame:
    """One row per batch and column: rows, NULLs, distinct values, and the least and greatest value as text.

    Counts and extremes take one aggregation over the typed columns. Distinct
    values are counted from (column, value) pairs, which are combined before
    they are shuffled, so that a value filling a third of the rows is no burden.
    """
    fields = [f for f in rows.schema.fields if f.name != batch]
    measures = [m for k, f in enumerate(fields) for m in (
        F.count(F.col(f.name)).alias(f"known_{k}"), F.min(f.name).alias(f"least_{k}"), F.max(f.name).alias(f"most_{k}"))]
    measured = rows.groupBy(batch).agg(F.count("*").alias("row_count"), *measures).select(batch, "row_count", F.inline(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), (F.col("row_count") - F.col(f"known_{k}")).alias("null_values"),
            as_text(F.col(f"least_{k}"), f).alias("min_value"), as_text(F.col(f"most_{k}"), f).alias("max_value"))
        for k, f in enumerate(fields)])))
    values = rows.select(batch, F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), identity(f.name, f).alias("value")) for f in fields])))
    values = values.where("value IS NOT NULL").distinct().groupBy(F.col(batch).alias("_batch"), F.col("column_name").alias("_column"))
    values = values.agg(F.count("*").alias("distinct_values"))
    same = F.col(batch).eqNullSafe(F.col("_batch")) & (F.col("column_name") == F.col("_column"))
    return measured.join(values, same, "left").drop("_batch", "_column")


def profile(historical: dict[str, DataFrame], daily: dict[str, DataFrame]) -> DataFrame:
    """Profile whole tables, and daily ones per ``extract_date``; a date missing from one of them shows without rows."""
    whole = {name: rows.withColumn("extract_date", F.lit(None).cast("date")) for name, rows in historical.items()}
    found = [column_profile(rows).withColumn("table_name", F.lit(name)) for name, rows in (whole | daily).items()]
    found = reduce(DataFrame.unionByName, found)
    spark = found.sparkSession
    dates = reduce(DataFrame.unionByName, [rows.select("extract_date") for rows in daily.values()]).agg(F.collect_set("extract_date"))
    names = [(name, c, name in daily) for name, rows in (whole | daily).items() for c in rows.columns if c != "extract_date"]
    names = spark.createDataFrame(names, "table_name string, column_name string, by_date boolean")
    batches = F.when(F.col("by_date"), dates.scalar()).otherwise(F.array(F.lit(None).cast("date")))
    expected = names.select("table_name", "column_name", F.explode(batches).alias("_date"))
    found = found.withColumnsRenamed({"table_name": "_table", "column_name": "_column"})
    same = (F.col("table_name") == F.col("_table")) & (F.col("column_name") == F.col("_column"))
    rows = expected.join(found, same & F.col("_date").eqNullSafe(F.col("extract_date")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("row_count", "null_values", "distinct_values")]
    return rows.select("table_name", F.col("_date").alias("extract_date"), "column_name", *counts, "min_value", "max_value")


def profile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Store a profile of every column of the ten feeds, by extract date."""
    historical, daily = ({f"{feed}_{kind}": read_table(spark, folder, f"{feed}_{kind}") for feed in FEEDS} for kind in ("historical", "daily"))
    return store_built(spark, "feed_profile", profile(historical, daily))
