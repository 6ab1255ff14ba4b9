"""Integrity audits. Each returns its violating rows, so an empty result is a pass.

Parquet tables do not enforce NOT NULL, primary or foreign keys, so the load
checks them before it publishes a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import OPEN_END


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def null_cells(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One row per (entity id, column) with the number of rows holding a NULL there."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    exploded = df.select(F.col(id_col).alias("entity_id"), F.explode(flags).alias("column_name"))
    return (
        exploded.where(F.col("column_name").isNotNull())
        .groupBy("entity_id", "column_name")
        .agg(F.count(F.lit(1)).alias("null_rows"))
    )


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key part.

    ``occurrences`` counts the rows and ``distinct_rows`` the different rows
    among them, so 1 means the occurrences are exact repeats.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct(whole).alias("distinct_rows")
    )
    null_key = F.lit(False)
    for c in cols:
        null_key = null_key | F.col(c).isNull()
    return grouped.where((F.col("occurrences") > 1) | null_key)


def ambiguous_version_keys(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Keys of a versioned dimension that do not name one version's values on any day.

    A key hashes the source row that opened its version. If that row comes
    again after another version, it opens a second period under the same key,
    which is no fault. A key is ambiguous if its rows differ in ``values``, or
    if two of its periods start on the same day. Periods that end before they
    start hold no day and cannot clash.
    """
    repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key)
    start = F.when(F.col("valid_to") >= F.col("valid_from"), F.col("valid_from"))
    found = dim.join(repeated, key, "left_semi").groupBy(key).agg(
        F.count_distinct(F.struct(*values)).alias("combinations"), (F.count(start) - F.count_distinct(start)).alias("clashes")
    )
    return found.where("combinations > 1 OR clashes > 0")


def check_foreign_key(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Referencing values with no matching row in the dimension, and how many rows hold each.

    The references are counted first, so a hot value crosses the shuffle as
    one partial count.
    """
    refs = fact.where(F.col(fact_col).isNotNull()).groupBy(fact_col).agg(F.count(F.lit(1)).alias("referencing_rows"))
    known = dim.select(F.col(dim_col).alias(fact_col)).where(F.col(fact_col).isNotNull()).distinct()
    return refs.join(known, fact_col, "left_anti")


def current_not_open_ended(dim: DataFrame) -> DataFrame:
    """Current versions whose end date is not the open end, NULL included."""
    return dim.where(F.col("is_current") & (F.col("valid_to").isNull() | (F.col("valid_to") != F.lit(OPEN_END))))


def overlapping_versions(dim: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """Versions that share at least one day with a version of the same entity that has another key.

    Two versions overlap when each starts on or before the other ends. The
    test sweeps each entity's versions in date order, without pairing them,
    and reads the dimension once:

    * among non-empty versions ordered by start, one overlaps an earlier one
      when the latest end before it reaches its start, and a later one when
      the next start falls on or before its end;
    * a version overlaps an empty one (ending before it starts) when some empty
      version starting on or before its end ends on or after its start. A
      running maximum of empty versions' ends, swept together with each
      version's end day, answers that; the same sweep over all versions
      answers it for empty versions themselves, which never meet their own test.
    """
    cols = dim.columns
    v = dim.where(F.col(natural_key).isNotNull()).withColumn("_empty", F.col("valid_to") < F.col("valid_from"))
    order = Window.partitionBy(natural_key).orderBy("valid_from", "valid_to", key_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    full_to = F.when(~F.col("_empty"), F.col("valid_to"))
    full_from = F.when(~F.col("_empty"), F.col("valid_from"))
    ordered = v.withColumn(
        "_hit",
        ~F.col("_empty")
        & F.coalesce(
            (F.max(full_to).over(before) >= F.col("valid_from")) | (F.min(full_from).over(after) <= F.col("valid_to")),
            F.lit(False),
        ),
    )
    # Each version becomes a data point at its start and a query at its end.
    row = F.struct(*[F.col(c) for c in cols + ["_empty", "_hit"]])
    events = ordered.select(
        natural_key,
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("at"), F.lit(0).alias("kind"), row.alias("v")),
                F.struct(F.col("valid_to").alias("at"), F.lit(1).alias("kind"), row.alias("v")),
            )
        ).alias("ev"),
    ).select(natural_key, "ev.at", "ev.kind", "ev.v")
    sweep = Window.partitionBy(natural_key).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    point = F.col("kind") == 0
    swept = events.select(
        "kind",
        "v",
        F.max(F.when(point & F.col("v._empty"), F.col("v.valid_to"))).over(sweep).alias("_empty_end"),
        F.max(F.when(point, F.col("v.valid_to"))).over(sweep).alias("_any_end"),
    )
    start = F.col("v.valid_from")
    hit = (
        F.col("v._hit")
        | (~F.col("v._empty") & (F.col("_empty_end") >= start))
        | (F.col("v._empty") & (F.col("_any_end") >= start))
    )
    found = swept.where((F.col("kind") == 1) & hit).select(*[F.col(f"v.{c}").alias(c) for c in cols])
    # Repeated rows of one key overlap each other, but they are no second version.
    keys = Window.partitionBy(natural_key)
    several = found.withColumn("_several", F.min(key_col).over(keys) != F.max(key_col).over(keys))
    return several.where("_several").drop("_several")


def version_gaps(dim: DataFrame, natural_key: str, key_col: str) -> DataFrame:
    """Days between consecutive non-empty versions of an entity that no version covers."""
    v = dim.where(F.col(natural_key).isNotNull() & (F.col("valid_to") >= F.col("valid_from")))
    order = Window.partitionBy(natural_key).orderBy("valid_from", "valid_to", key_col)
    prev_to = F.lag("valid_to").over(order)
    paired = v.select(natural_key, "valid_from", prev_to.alias("_prev_to"))
    gaps = paired.where(F.datediff("valid_from", "_prev_to") > 1)
    return gaps.select(
        F.col(natural_key).alias("natural_id"),
        F.date_add("_prev_to", 1).alias("gap_from"),
        F.date_sub("valid_from", 1).alias("gap_to"),
    )


def current_version_counts(dim: DataFrame, natural_key: str) -> DataFrame:
    """Entities whose number of current versions is not exactly one."""
    counts = dim.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(
        F.sum(F.col("is_current").cast("bigint")).alias("current_versions")
    )
    return counts.where(F.col("current_versions") != 1)


def key_collisions(rows: DataFrame, key_col: str, parts: list[str], id_col: str) -> DataFrame:
    """Keys produced by two or more different combinations of ``parts``.

    Rows whose key is NULL produced no key and are left out, so they never
    gather into one group.
    """
    combos = rows.where(F.col(key_col).isNotNull()).select(key_col, *parts).distinct()
    return combos.groupBy(key_col).agg(
        F.count(F.lit(1)).alias("combinations"), F.array_sort(F.collect_set(id_col)).alias("ids")
    ).where(F.col("combinations") > 1)
