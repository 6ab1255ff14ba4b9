"""Hybrid dimensions: Type 1 columns overwritten in every version, Type 2 columns versioned.

Batches are folded per natural key, as for Type 2 dimensions, starting from
the key's current version. Each row is merged with the current values,
classified and applied:

* ``I``: the key has no current version; a version opens from the change day.
* ``U`` with ``scd_type`` 2: a Type 2 column differs; the current version closes
  the day before the change day and a version opens with the merged values.
* ``U`` with ``scd_type`` 1: only Type 1 columns differ; they are written into
  every version of the key, and keys and dates stay.
* ``S``: nothing differs; nothing happens.

Comparisons are null-safe. A row dated before the current version's start,
an insert that lacks a required column, or a row without a change time is
quarantined instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from starloom.functions.keys import OPEN_END, surrogate_key
from starloom.operators.hygiene import as_quarantine

INSERT, UPDATE_1, UPDATE_2, SAME, REJECT = "I", "U1", "U2", "S", "Q"

BEFORE_CURRENT_VERSION = "before_current_version"
MISSING_REQUIRED = "missing_required"
NO_CHANGE_TIME = "no_change_time"


@dataclass(frozen=True)
class HybridSpec:
    """How a hybrid dimension reacts to a batch row.

    ``type1`` and ``type2`` are the compared columns. With ``nulls_unchanged``
    a NULL in a batch row keeps the current value; otherwise NULL is a value.
    ``carried`` columns keep the current version's value in a new version and
    come from the row on insert. ``stamped`` maps a dimension column to the
    row field written on every applied change (for example ``updated_at``).
    ``change_at`` names the row field that dates the change.
    """

    natural_key: str
    key_col: str
    type1: list[str]
    type2: list[str]
    key_parts: list[str]
    change_at: str
    nulls_unchanged: bool = True
    carried: list[str] = field(default_factory=list)
    stamped: dict[str, str] = field(default_factory=dict)
    required_on_insert: list[str] = field(default_factory=list)
    key_null_token: str | None = "NA"
    order_col: str = "extract_date"

    @property
    def compared(self) -> list[str]:
        return self.type1 + self.type2


@dataclass(frozen=True)
class HybridResult:
    """The dimension after the batches, the per-row fold events and the quarantine."""

    dim: DataFrame
    events: DataFrame
    quarantine: DataFrame


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def _event_type(spec: HybridSpec, dim: DataFrame) -> StructType:
    fields = [StructField(n, StringType()) for n in ("code", "reason", "upd_flag", "scd_type")]
    fields += [StructField(c, dim.schema[c].dataType) for c in spec.compared + spec.carried]
    fields += [StructField("day", DateType())]
    return StructType(fields)


def _fold(spec: HybridSpec, dim: DataFrame) -> Column:
    """Fold ``_rows`` from the ``_cur_*`` state into one event per row."""
    state = spec.compared + spec.carried
    init = F.struct(
        F.col("_cur_from").isNotNull().alias("has"),
        *[F.col(f"_cur_{c}").alias(c) for c in state],
        F.col("_cur_from").alias("since"),
        F.array().cast(ArrayType(_event_type(spec, dim))).alias("out"),
    )

    def step(acc, r):
        if spec.nulls_unchanged:
            m = {c: F.coalesce(r[c], acc[c]) for c in spec.compared}
        else:
            m = {c: r[c] for c in spec.compared}
        day = F.to_date(r[spec.change_at])
        t1 = _any([~m[c].eqNullSafe(acc[c]) for c in spec.type1])
        t2 = _any([~m[c].eqNullSafe(acc[c]) for c in spec.type2])
        missing = _any([m[c].isNull() for c in spec.required_on_insert])
        reason = (
            F.when(day.isNull(), F.lit(NO_CHANGE_TIME))
            .when(acc["has"] & (day < acc["since"]), F.lit(BEFORE_CURRENT_VERSION))
            .when(~acc["has"] & missing, F.lit(MISSING_REQUIRED))
        )
        code = (
            F.when(reason.isNotNull(), F.lit(REJECT))
            .when(~acc["has"], F.lit(INSERT))
            .when(t2, F.lit(UPDATE_2))
            .when(t1, F.lit(UPDATE_1))
            .otherwise(F.lit(SAME))
        )
        upd_flag = F.when(~acc["has"], F.lit("I")).when(t1 | t2, F.lit("U")).otherwise(F.lit("S"))
        scd_type = F.when((upd_flag == "U") & t2, F.lit("2")).otherwise(F.lit("1"))
        applies = code.isin(INSERT, UPDATE_1, UPDATE_2)
        carried = {c: F.when(code == INSERT, r[c]).otherwise(acc[c]) for c in spec.carried}
        event = F.struct(
            code.alias("code"),
            reason.alias("reason"),
            upd_flag.alias("upd_flag"),
            scd_type.alias("scd_type"),
            *[m[c].alias(c) for c in spec.compared],
            *[carried[c].alias(c) for c in spec.carried],
            day.alias("day"),
        )
        return F.struct(
            (acc["has"] | (code == INSERT)).alias("has"),
            *[F.when(applies, m[c]).otherwise(acc[c]).alias(c) for c in spec.compared],
            *[carried[c].alias(c) for c in spec.carried],
            F.when(code.isin(INSERT, UPDATE_2), day).otherwise(acc["since"]).alias("since"),
            F.concat(acc["out"], F.array(event)).alias("out"),
        )

    return F.aggregate("_rows", init, step)["out"]


def fold_events(dim: DataFrame, batches: DataFrame, spec: HybridSpec) -> DataFrame:
    """One event per batch row: the row ``r``, its outcome ``e`` and its position ``_pos``."""
    nk = spec.natural_key
    row_fields = [spec.order_col] + [c for c in batches.columns if c != spec.order_col]
    seqs = batches.groupBy(nk).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in row_fields]))).alias("_rows")
    )
    state = spec.compared + spec.carried
    current = dim.where(F.col("is_current") & F.col(nk).isNotNull()).select(
        nk,
        F.col(spec.key_col).alias("_cur_key"),
        *[F.col(c).alias(f"_cur_{c}") for c in state],
        F.col("valid_from").alias("_cur_from"),
    )
    start = seqs.join(current, nk, "left")
    return (
        start.select(nk, "_cur_key", *[f"_cur_{c}" for c in state], "_rows", _fold(spec, dim).alias("_out"))
        .select(
            nk,
            "_cur_key",
            *[f"_cur_{c}" for c in state],
            F.posexplode(F.arrays_zip(F.col("_rows").alias("r"), F.col("_out").alias("e"))),
        )
        .select(
            nk,
            "_cur_key",
            *[f"_cur_{c}" for c in state],
            F.col("pos").alias("_pos"),
            F.col("col.r").alias("r"),
            F.col("col.e").alias("e"),
        )
    )


def hybrid_apply(dim: DataFrame, batches: DataFrame, spec: HybridSpec, table_name: str = "") -> HybridResult:
    """Apply clean batches (at most one row per key and batch) to a hybrid dimension."""
    nk, kc = spec.natural_key, spec.key_col
    value_cols = [c for c in dim.columns if c not in (kc, nk, "valid_from", "valid_to", "is_current")]
    code = F.col("e.code")
    opens = code.isin(INSERT, UPDATE_2)

    # Type 1 overwrites: every version takes the values of the last U1 after it.
    overwritten = spec.type1 + list(spec.stamped)
    t1_value = F.when(
        code == UPDATE_1,
        F.struct(
            *[F.col(f"e.{c}").alias(c) for c in spec.type1],
            *[F.col(f"r.{src}").cast(dim.schema[dst].dataType).alias(dst) for dst, src in spec.stamped.items()],
        ),
    )
    later = Window.partitionBy(nk).orderBy(F.col("_pos").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_opened = F.last(F.when(opens, F.col("e.day")), ignorenulls=True).over(later)
    # Events feed the new versions, the rewrite of stored versions and the
    # quarantine; one row per batch row, materialised once in the shared
    # checkpoint folder instead of folded three times. What follows an event
    # is looked up before, while the rows of a key are still together.
    events = fold_events(dim, batches, spec).select(
        "*", F.first(t1_value, ignorenulls=True).over(later).alias("_t1_after"), next_opened.alias("_next_from")
    ).checkpoint()

    values = {c: F.col(f"e.{c}") for c in spec.compared + spec.carried}
    values.update({dst: F.col(f"r.{src}") for dst, src in spec.stamped.items()})
    opened = events.where(opens).select(
        nk,
        "_t1_after",
        "_next_from",
        *[values.get(c, F.lit(None)).cast(dim.schema[c].dataType).alias(c) for c in value_cols],
        F.col("e.day").alias("valid_from"),
    )
    opened = opened.withColumn(kc, surrogate_key(spec.key_parts, null_token=spec.key_null_token))
    after = F.col("_t1_after")
    next_from = F.col("_next_from")
    new_versions = opened.select(
        kc,
        nk,
        *[(F.when(after.isNotNull(), after[c]).otherwise(F.col(c)) if c in overwritten else F.col(c)).alias(c)
          for c in value_cols],
        "valid_from",
        F.coalesce(F.date_sub(next_from, 1), F.lit(OPEN_END)).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )

    summary = events.groupBy(nk).agg(
        F.min_by(F.when(opens, F.col("e.day")), F.when(opens, F.col("_pos"))).alias("_first_from"),
        F.max_by(t1_value, F.when(code == UPDATE_1, F.col("_pos"))).alias("_t1_last"),
    ).where(F.col("_first_from").isNotNull() | F.col("_t1_last").isNotNull())
    stored = dim.join(summary, nk, "left")
    closing = F.col("is_current") & F.col("_first_from").isNotNull()
    last = F.col("_t1_last")
    stored_cols = []
    for c in dim.columns:
        if c == "valid_to":
            stored_cols.append(F.when(closing, F.date_sub("_first_from", 1)).otherwise(F.col(c)).alias(c))
        elif c == "is_current":
            stored_cols.append(F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c in overwritten:
            stored_cols.append(F.when(last.isNotNull(), last[c]).otherwise(F.col(c)).alias(c))
        else:
            stored_cols.append(F.col(c))
    result = stored.select(*stored_cols).unionByName(new_versions.select(*dim.columns))

    row_fields = [f for f in events.schema["r"].dataType.fieldNames()]
    rejected = events.where(code == REJECT).select(
        *[F.col(f"r.{c}").alias(c) for c in row_fields], F.col("e.reason").alias("reason")
    )
    return HybridResult(result, events, as_quarantine(rejected, nk, table_name, spec.order_col))
