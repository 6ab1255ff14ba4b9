"""Fact operators: key lookups, event loads and incremental appends.

Lookups are left joins on the natural key, so every fact row keeps its place
and a failed lookup resolves to the unknown member ``'NA'``. Point-in-time
lookups add the validity range as a residual condition of the equi-join; no
nested loop is needed. Spark picks a broadcast or a shuffle join from the
dimension's measured size, and adaptive execution splits skewed keys.

Appends follow a strict high-water mark: a batch adds only rows dated after
the largest date key loaded before it. Because the rows a batch adds are all
above the mark, the mark after a batch is the greater of the mark before it
and the batch's own largest date key, so the marks of a whole sequence of
batches are a running maximum over one row per batch; no batch loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import UNKNOWN_KEY

_BEFORE_ALL = "0001-01-01"


def point_in_time_lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_id: str,
    dim_id: str,
    dim_key: str,
    at: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the key of the version of ``fact_id`` valid on the day of ``at``.

    Validity is inclusive at both ends and the time of day does not matter.
    """
    versions = dim.where(F.col(dim_id).isNotNull()).select(
        F.col(dim_id).alias("_lk_id"),
        F.col(dim_key).alias("_lk_key"),
        F.col("valid_from").alias("_lk_from"),
        F.col("valid_to").alias("_lk_to"),
    )
    day = F.to_date(at)
    with_day = facts.withColumn("_lk_day", day)
    joined = with_day.join(
        versions,
        (F.col(fact_id) == F.col("_lk_id"))
        & (F.col("_lk_day") >= F.col("_lk_from"))
        & (F.col("_lk_day") <= F.col("_lk_to")),
        "left",
    )
    return joined.select(*facts.columns, F.coalesce(F.col("_lk_key"), F.lit(UNKNOWN_KEY)).alias(out))


def key_lookup(facts: DataFrame, dim: DataFrame, fact_id: str, dim_id: str, dim_key: str, out: str) -> DataFrame:
    """Add ``out``: the Type 1 key of ``fact_id``, or ``'NA'`` when there is none."""
    keys = dim.where(F.col(dim_id).isNotNull()).select(
        F.col(dim_id).alias("_lk_id"), F.col(dim_key).alias("_lk_key")
    )
    joined = facts.join(keys, F.col(fact_id) == F.col("_lk_id"), "left")
    return joined.select(*facts.columns, F.coalesce(F.col("_lk_key"), F.lit(UNKNOWN_KEY)).alias(out))


def batch_marks(loaded_mark: Column, batch_keys: DataFrame, order_col: str = "extract_date") -> DataFrame:
    """The high-water mark before each batch, as one row per batch.

    ``loaded_mark`` is the largest date key loaded before the first batch (a
    scalar column, NULL when nothing is loaded) and ``batch_keys`` holds the
    candidate date keys of every batch.
    """
    per_batch = batch_keys.groupBy(order_col).agg(F.max("date_key").alias("_batch_max"))
    ordered = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        order_col,
        F.coalesce(F.greatest(loaded_mark, F.max("_batch_max").over(ordered)), F.lit(0)).alias("mark"),
    )


def above_high_water(rows: DataFrame, loaded_mark: Column, order_col: str = "extract_date") -> DataFrame:
    """Rows of each batch whose ``date_key`` is strictly above the mark before their batch.

    Rows of the mark's own day and late rows are dropped, so replaying a
    batch adds nothing. The marks have one row per batch and are broadcast.
    """
    marks = batch_marks(loaded_mark, rows.select(order_col, "date_key"), order_col)
    return (
        rows.join(F.broadcast(marks), order_col, "inner")
        .where(F.col("date_key") > F.col("mark"))
        .drop("mark")
    )


def first_seen(rows: DataFrame, loaded_keys: DataFrame, key: str, order_col: str = "extract_date") -> DataFrame:
    """Rows whose ``key`` is not loaded yet when their batch comes.

    A key is loaded by the first batch that carries it, so later batches'
    rows of that key do not pass, while every row of the key in its first
    batch does. Rows with the unknown key always pass.
    """
    unknown = rows.where(F.col(key) == UNKNOWN_KEY)
    known = rows.where(F.col(key) != UNKNOWN_KEY)
    first = known.groupBy(key).agg(F.min(order_col).alias("_first"))
    passing = (
        known.join(first, key, "inner")
        .where(F.col(order_col) == F.col("_first"))
        .drop("_first")
        .join(loaded_keys.select(key).where(F.col(key) != UNKNOWN_KEY), key, "left_anti")
    )
    return passing.unionByName(unknown)
