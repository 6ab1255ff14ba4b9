"""Type 1 dimensions: one row per natural key, overwritten in place.

A sequence of batches is applied in one pass. For each key the rows are
ordered: the stored row first, then one row per batch by ``extract_date``.
Because an overwrite copies the compared columns, the state before a row
always equals the previous row on those columns, so a row overwrites exactly
when its compared columns differ from the previous row's: a ``lag`` window.
The result per key is the last row's compared columns, and the other columns
and key of the last row that wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import differs, surrogate_key

_FIRST = "0001-01-01"


def scd1_load(source: DataFrame, key_col: str, key_parts: list[str], unknown: DataFrame | None = None) -> DataFrame:
    """Initial Type 1 load: the source rows keyed by the MD5 recipe."""
    value_cols = source.columns
    dim = source.select(surrogate_key(key_parts).alias(key_col), *value_cols)
    if unknown is not None:
        dim = dim.unionByName(unknown.select(*dim.columns))
    return dim


def scd1_upsert(
    dim: DataFrame,
    batches: DataFrame,
    natural_key: str,
    key_col: str,
    compare: list[str],
    key_parts: list[str],
    rekey: bool = True,
    order_col: str = "extract_date",
) -> DataFrame:
    """Apply clean batches (at most one row per key and batch) to a Type 1 dimension.

    A row whose ``compare`` columns differ from the stored ones overwrites
    every column; with ``rekey`` the key is recomputed from the new values,
    otherwise the stored key stays so that loaded facts stay joined. Unseen
    keys are inserted. Keys absent from every batch stay as they are, and
    rows with a NULL natural key (the unknown member) pass through.
    """
    value_cols = [c for c in dim.columns if c != key_col]
    stored = dim.where(F.col(natural_key).isNotNull()).select(
        F.lit(_FIRST).cast("date").alias("_pos"), F.col(key_col), *value_cols
    )
    incoming = batches.select(
        F.col(order_col).cast("date").alias("_pos"),
        surrogate_key(key_parts).alias(key_col),
        *value_cols,
    )
    seq = stored.unionByName(incoming)
    w = Window.partitionBy(natural_key).orderBy("_pos")
    compared = F.struct(*[F.col(c) for c in compare])
    previous = F.lag(compared).over(w)
    writes = previous.isNull() | reduce(
        lambda a, b: a | b, [differs(F.col(c), F.lag(c).over(w)) for c in compare]
    )
    flagged = seq.withColumn("_writes", writes)
    everything = F.struct(*[F.col(c) for c in [key_col] + value_cols])
    per_key = flagged.groupBy(natural_key).agg(
        F.max_by(everything, "_pos").alias("_last"),
        F.max_by(everything, F.when(F.col("_writes"), F.col("_pos"))).alias("_writer"),
        F.min_by(F.col(key_col), "_pos").alias("_first_key"),
    )
    out_cols = []
    for c in [key_col] + value_cols:
        if c == natural_key:
            out_cols.append(F.col(natural_key))
        elif c == key_col:
            out_cols.append((F.col(f"_writer.{c}") if rekey else F.col("_first_key")).alias(c))
        elif c in compare:
            out_cols.append(F.col(f"_last.{c}").alias(c))
        else:
            out_cols.append(F.col(f"_writer.{c}").alias(c))
    updated = per_key.select(*out_cols)
    unknown = dim.where(F.col(natural_key).isNull())
    return updated.unionByName(unknown)
