"""Rewriting columns of the rows that match another table, as a join instead of an in-place update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    set_columns: dict[str, Column | str],
    where: Column | None = None,
) -> DataFrame:
    """``target`` with ``set_columns`` rewritten on the rows that match ``source`` on ``on``.

    ``set_columns`` maps a target column to a source column name or an
    expression over ``src.<column>`` and the target's own columns;
    ``where`` further limits which matched rows change. ``source`` must hold
    at most one row per key, as an update requires; it is reduced to its
    key and the columns it supplies before the left join.
    """
    used = sorted({c for c in source.columns if c not in on})
    src = source.select(*on, *[F.col(c).alias(f"src.{c}") for c in used], F.lit(True).alias("_matched"))
    joined = target.join(src, on, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        matched = matched & where
    out = []
    for c in target.columns:
        if c in set_columns:
            value = set_columns[c]
            value = F.col(f"`src.{value}`") if isinstance(value, str) else value
            out.append(F.when(matched, value).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
