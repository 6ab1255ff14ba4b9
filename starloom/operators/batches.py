"""Choosing which daily batches a run applies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_batch(daily: DataFrame, order_col: str = "extract_date") -> DataFrame:
    """Rows of the earliest batch, selected lazily by a semi join on the minimum."""
    first = daily.agg(F.min(order_col).alias(order_col))
    return daily.join(first, order_col, "left_semi")


def select_batches(
    daily: DataFrame,
    only: dt.date | str | None = None,
    through: dt.date | str | None = None,
    order_col: str = "extract_date",
) -> DataFrame:
    """Rows of one batch (``only``), of all batches up to ``through``, or all rows."""
    if only is not None:
        return daily.where(F.col(order_col) == F.lit(only).cast("date"))
    if through is not None:
        return daily.where(F.col(order_col) <= F.lit(through).cast("date"))
    return daily
