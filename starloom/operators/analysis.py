"""Analysis operators: previews, change counts, ranks and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order: all columns ascending, NULLs first.

    A top-n under a total order is planned as a bounded sort per task
    followed by a merge, so no task holds more than ``n`` rows per partition.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def dense_top_ranks(counts: DataFrame, group: str, entity: str, measure: str, top: int) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``top``; rank is 1 plus the number with more.

    Ranking every entity of a group in one window would hold the whole group
    in one task. Instead the group's distinct measure values are ranked,
    weighted by how many entities hold each, and entities join back to the
    rank of their value. A group has far fewer distinct values than entities.
    """
    levels = counts.groupBy(group, measure).agg(F.count(F.lit(1)).alias("_holders"))
    higher = Window.partitionBy(group).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(
        group, measure, (F.coalesce(F.sum("_holders").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= top)
    return counts.join(ranked, [group, measure], "inner")


def first_of_sequence_changes(starts: DataFrame, entity: str, order: list[str], value: str) -> DataFrame:
    """Consecutive pairs of an entity's values, in ``order``, where the value changes."""
    w = Window.partitionBy(entity).orderBy(*order)
    return starts.select(entity, F.lag(value).over(w).alias("from_value"), F.col(value).alias("to_value")).where(
        F.col("from_value").isNotNull() & (F.col("from_value") != F.col("to_value"))
    )
