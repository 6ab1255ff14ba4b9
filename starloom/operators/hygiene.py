"""Batch hygiene: exact repeats, conflicting keys and missing required values.

A batch is one feed's rows that share an ``extract_date``; the historical
extract is a single batch. Exact repeated rows count once. A key with two or
more differing rows in one batch is a conflict and none of its rows applies.
A row with a NULL in a required column never applies either. What is left is
at most one row per key and batch, so that the later per-key folds see a
sequence bounded by the number of batches, whatever the skew of the feed.

Rows that do not apply are returned with a reason as quarantine records.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_REQUIRED = "null_required"
CONFLICTING_KEY = "conflicting_key"

# Up to so many repeated keys are sent to all tasks, so that the feed's rows need not be shuffled to find theirs.
SENT_KEYS = 500_000

QUARANTINE_COLUMNS = ["table_name", "extract_date", "entity_id", "reason", "record"]


@dataclass(frozen=True)
class Cleaned:
    """Applicable rows, one per key and batch, and the quarantined rows.

    ``judged`` has one row for every key and batch, and says in ``conflict``
    whether its rows differ.
    """

    rows: DataFrame
    quarantine: DataFrame
    judged: DataFrame


def _any_null(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def clean_batches(
    df: DataFrame,
    key: str,
    required: list[str],
    table_name: str,
    batch: str | None = "extract_date",
) -> Cleaned:
    """Split a feed into applicable rows and quarantine records.

    A key with one row in its batch has nothing to be compared with, so such
    rows pass as they are and are not shuffled. The rows of repeated keys are
    aggregated on (key, batch): the smallest and greatest row of each group are
    equal exactly when all its rows are repeats.
    """
    group_cols = [key] + ([batch] if batch else [])
    value_cols = [c for c in df.columns if c not in group_cols]
    repeated, few = repeated_keys(df, group_cols)
    compared = _with_keys(df, repeated, group_cols, "left_semi") if few else df
    row = F.struct(*[F.col(c) for c in value_cols])
    grouped = compared.groupBy(*group_cols).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    judged = grouped.select(
        *group_cols, *[F.col(f"_lo.{c}").alias(c) for c in value_cols], (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflict")
    )
    if few:
        single = _with_keys(df, repeated, group_cols, "left_anti")
        judged = judged.unionByName(single.withColumn("conflict", F.lit(False)))
    rows = judged.where(~F.col("conflict") & ~_any_null([F.col(c) for c in required if c in value_cols])).select(*df.columns)
    return Cleaned(rows=rows, quarantine=_quarantined(df, key, required, table_name, batch, repeated), judged=judged)


def repeated_keys(df: DataFrame, group_cols: list[str]) -> tuple[DataFrame, bool]:
    """The keys with more than one row, and whether they are few enough to be sent to all tasks.

    They are counted once and kept in the shared checkpoint folder.
    """
    repeated = df.groupBy(*group_cols).count().where(F.col("count") > 1).select(*group_cols).checkpoint()
    few = repeated.limit(SENT_KEYS + 1).count() <= SENT_KEYS
    return (F.broadcast(repeated) if few else repeated), few


def _with_keys(df: DataFrame, keys: DataFrame, group_cols: list[str], how: str) -> DataFrame:
    """A semi or anti join in which a NULL key equals NULL, as it does in a group."""
    named = keys.select(*[F.col(c).alias(f"_key_{c}") for c in group_cols])
    return df.join(F.broadcast(named), reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in group_cols]), how)


def quarantine_records(
    df: DataFrame, key: str, required: list[str], table_name: str, batch: str | None = "extract_date"
) -> DataFrame:
    """Distinct offending rows with their reason; a row may carry both reasons.

    Only keys with more than one row can be in conflict. They are counted
    first, so that whole rows are compared for these keys alone.
    """
    repeated, _ = repeated_keys(df, [key] + ([batch] if batch else []))
    return _quarantined(df, key, required, table_name, batch, repeated)


def _quarantined(
    df: DataFrame, key: str, required: list[str], table_name: str, batch: str | None, repeated: DataFrame
) -> DataFrame:
    group_cols = [key] + ([batch] if batch else [])
    distinct = df.join(repeated, group_cols, "left_semi").distinct()
    conflicted = (
        distinct.groupBy(*group_cols).count().where(F.col("count") > 1).select(*group_cols)
    )
    conflicts = distinct.join(conflicted, group_cols, "left_semi").withColumn("reason", F.lit(CONFLICTING_KEY))
    nulls = df.where(_any_null([F.col(c) for c in required])).distinct().withColumn("reason", F.lit(NULL_REQUIRED))
    return as_quarantine(conflicts.unionByName(nulls), key, table_name, batch)


def as_quarantine(df: DataFrame, key: str, table_name: str, batch: str | None = "extract_date") -> DataFrame:
    """Shape offending rows as quarantine records: the row itself as JSON text."""
    value_cols = [c for c in df.columns if c != "reason"]
    return df.select(
        F.lit(table_name).alias("table_name"),
        (F.col(batch).cast("date") if batch else F.lit(None).cast("date")).alias("extract_date"),
        F.col(key).cast("bigint").alias("entity_id"),
        F.col("reason"),
        F.to_json(F.struct(*[F.col(c) for c in value_cols])).alias("record"),
    )


def empty_quarantine(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, extract_date date, entity_id bigint, reason string, record string"
    )
