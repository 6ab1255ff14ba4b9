"""Vectors with whole-number components: exact arithmetic, whatever the machine or the order of sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = F.forall(vector.cast("array<double>"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down.

    Components are held within a limit that keeps sums of squared differences
    inside 64 bits: about a billion for a single component, 2**27 for 64.
    """
    limit = F.floor(F.lit(2.0**30) / F.sqrt(F.greatest(F.size(vector), F.lit(1)).cast("double"))).cast("double")
    whole = F.transform(vector.cast("array<double>"), lambda x: F.floor(F.greatest(-limit, F.least(limit, x * scale))))
    return whole.cast("array<int>")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int32)
