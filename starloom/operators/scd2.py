"""Type 2 dimensions: one row per version, with validity dates and a current flag.

Validity is at day grain and inclusive at both ends. A change on day D closes
the current version on D - 1 and opens a new one from D to the open end.

Applying batches is a fold per natural key over the key's rows in batch
order, starting from its current version. The fold needs state (a late row is
judged against the current version as earlier rows left it), so it runs as
Spark's ``aggregate`` higher-order function over the key's rows, which are at
most one per batch after hygiene. New versions then get their end dates from
a ``lead`` window, and the stored current version is closed by a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import OPEN_END, WORLD_START, surrogate_key
from starloom.operators.hygiene import as_quarantine

OPENS = "open"
SAME = "same"
LATE = "late"

BEFORE_CURRENT_VERSION = "before_current_version"


@dataclass(frozen=True)
class Applied:
    """A dimension after a set of batches, and the rows the fold rejected."""

    dim: DataFrame
    quarantine: DataFrame
    events: DataFrame


def versioned_load(
    source: DataFrame,
    key_col: str,
    key_parts: list[str],
    unknown: DataFrame | None = None,
    null_token: str | None = None,
) -> DataFrame:
    """Initial versioned load: every row is current and spans both sentinel dates."""
    dim = source.select(
        surrogate_key(key_parts, null_token=null_token).alias(key_col),
        *source.columns,
        F.lit(WORLD_START).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    if unknown is not None:
        dim = dim.unionByName(unknown.select(*dim.columns))
    return dim


def close_and_open(dim: DataFrame, opened: DataFrame, natural_key: str, key_col: str, pos: str = "_pos") -> DataFrame:
    """Merge newly opened versions into a dimension.

    ``opened`` holds the dimension's value columns, ``valid_from`` and a
    position ``pos`` in apply order. Each opened version ends the day before
    the next one of its key starts; the last stays open and current. The
    stored current version of a key closes the day before its first opened
    version.
    """
    w = Window.partitionBy(natural_key).orderBy(pos)
    next_from = F.lead("valid_from").over(w)
    versions = opened.select(
        *[c for c in opened.columns],
        F.coalesce(F.date_sub(next_from, 1), F.lit(OPEN_END)).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )
    first_open = opened.groupBy(natural_key).agg(F.min_by("valid_from", pos).alias("_first_from"))
    closing = F.col("is_current") & F.col("_first_from").isNotNull()
    stored = dim.join(first_open, natural_key, "left").select(
        *[
            (
                F.when(closing, F.date_sub("_first_from", 1)).otherwise(F.col("valid_to")).alias("valid_to")
                if c == "valid_to"
                else F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
                if c == "is_current"
                else F.col(c)
            )
            for c in dim.columns
        ]
    )
    return stored.unionByName(versions.select(*dim.columns))


def scd2_apply(
    dim: DataFrame,
    batches: DataFrame,
    natural_key: str,
    key_col: str,
    tracked: list[str],
    key_parts: list[str],
    change_ts: str = "updated_at",
    order_col: str = "extract_date",
    table_name: str = "",
    new_keys_from=None,
) -> Applied:
    """Apply clean batches (at most one row per key and batch) to a Type 2 dimension.

    Per key and in batch order: a row dated (``change_ts`` as a day) before the
    current version's ``valid_from`` is rejected; a row whose ``tracked``
    columns differ exactly from the current version opens a new version from
    its day; an unseen key opens its first version from its day; anything
    else changes nothing, so differences only in times are ignored.
    ``new_keys_from`` (a date) backdates the first version of an unseen key,
    so that facts older than the key's first row still resolve to it.
    """
    value_cols = [c for c in dim.columns if c not in (key_col, "valid_from", "valid_to", "is_current")]
    row_fields = [order_col] + value_cols
    seqs = batches.groupBy(natural_key).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in row_fields]))).alias("_rows")
    )
    current = dim.where(F.col("is_current") & F.col(natural_key).isNotNull()).select(
        natural_key, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.col("valid_from").alias("_cur_from")
    )
    start = seqs.join(current, natural_key, "left")

    init = F.struct(
        F.col("_cur_from").isNotNull().alias("has"),
        *[F.col(f"_cur_{c}").alias(c) for c in tracked],
        F.col("_cur_from").alias("since"),
        F.array().cast("array<string>").alias("out"),
    )
    first_seen = F.col("_cur_from").isNull()

    def step(acc, r):
        day = F.to_date(r[change_ts])
        late = acc["has"] & (day < acc["since"])
        changed = ~acc["has"] | reduce(lambda a, b: a | b, [~r[c].eqNullSafe(acc[c]) for c in tracked])
        outcome = F.when(late, F.lit(LATE)).when(changed, F.lit(OPENS)).otherwise(F.lit(SAME))
        opens = outcome == OPENS
        return F.struct(
            (acc["has"] | opens).alias("has"),
            *[F.when(opens, r[c]).otherwise(acc[c]).alias(c) for c in tracked],
            F.when(opens, day).otherwise(acc["since"]).alias("since"),
            F.concat(acc["out"], F.array(outcome)).alias("out"),
        )

    folded = start.select(
        natural_key, "_rows", first_seen.alias("_new_key"), F.aggregate("_rows", init, step)["out"].alias("_out")
    )
    # The events feed both the closing of stored versions and the new versions;
    # they hold one row per batch row, so they are materialised once in the
    # shared checkpoint folder rather than folded twice.
    events = folded.select(
        natural_key, "_new_key", F.posexplode(F.arrays_zip(F.col("_rows").alias("r"), F.col("_out").alias("o")))
    ).select(natural_key, "_new_key", F.col("pos").alias("_pos"), F.col("col.r").alias("r"),
             F.col("col.o").alias("outcome"))
    events = events.checkpoint()

    opened_from = F.to_date(F.col(f"r.{change_ts}"))
    if new_keys_from is not None:
        first_open = Window.partitionBy(natural_key).orderBy("_pos")
        is_first = F.col("_new_key") & (F.row_number().over(first_open) == 1)
        opened_from = F.when(is_first, F.lit(new_keys_from).cast("date")).otherwise(opened_from)
    opened = events.where(F.col("outcome") == OPENS).select(
        F.col("_pos"),
        *[F.col(f"r.{c}").alias(c) if c != natural_key else F.col(natural_key) for c in value_cols],
        opened_from.alias("valid_from"),
    )
    opened = opened.withColumn(key_col, surrogate_key(key_parts))
    merged = close_and_open(dim, opened, natural_key, key_col)

    rejected = events.where(F.col("outcome") == LATE).select(
        F.col(f"r.{order_col}").alias(order_col),
        *[F.col(f"r.{c}").alias(c) if c != natural_key else F.col(natural_key) for c in value_cols],
        F.lit(BEFORE_CURRENT_VERSION).alias("reason"),
    )
    return Applied(
        dim=merged, quarantine=as_quarantine(rejected, natural_key, table_name, order_col), events=events
    )
