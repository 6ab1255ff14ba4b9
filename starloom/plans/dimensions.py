"""Dimension builds: the plan, account, content and product dimensions.

Each build starts from the historical extract, cleans the daily feed and
applies its batches in ``extract_date`` order in one pass per dimension.
Builds return the dimension and the quarantined rows, both lazy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.operators.batches import earliest_batch, select_batches
from starloom.operators.eav import flatten
from starloom.operators.hybrid import HybridResult, HybridSpec, hybrid_apply
from starloom.operators.hygiene import clean_batches
from starloom.operators.scd1 import scd1_load, scd1_upsert
from starloom.operators.scd2 import scd2_apply, versioned_load
from starloom.plans import model
from starloom.sources.feeds import read_table
from starloom.sources.tables import store_built

SUBSCRIPTION_COLUMNS = ["subscription_id", "subscription_name", "max_contents_per_month", "created_at", "updated_at"]
SUBSCRIPTION_COMPARED = ["subscription_name", "max_contents_per_month", "updated_at"]

ACCOUNT_COLUMNS = ["account_id", "account_name", "email", "created_at", "updated_at"]
ACCOUNT_REQUIRED = ["account_name", "email", "created_at"]
ACCOUNT_TRACKED = ["account_name", "email"]


@dataclass(frozen=True)
class Built:
    """A built table and the rows that were quarantined on the way."""

    table: DataFrame
    quarantine: DataFrame


# ---------------------------------------------------------------- plans (Type 1)


def subscription_initial(spark: SparkSession, hist: DataFrame) -> DataFrame:
    """Initial Type 1 plan dimension: one row per historical plan plus the unknown member."""
    source = hist.select(*SUBSCRIPTION_COLUMNS)
    dim = scd1_load(source, "subscription_key", SUBSCRIPTION_COLUMNS, model.unknown_subscription(spark))
    return model.conform(dim, "dim_subscription")


def subscription_dimension(
    spark: SparkSession,
    hist: DataFrame,
    daily: DataFrame,
    rekey: bool = True,
) -> Built:
    """Apply the given daily plan rows, batch by batch, to the initial plan dimension."""
    cleaned = clean_batches(
        daily.select(*SUBSCRIPTION_COLUMNS, "extract_date"),
        "subscription_id",
        SUBSCRIPTION_COLUMNS,
        "subscriptions_daily",
    )
    dim = scd1_upsert(
        subscription_initial(spark, hist),
        cleaned.rows,
        natural_key="subscription_id",
        key_col="subscription_key",
        compare=SUBSCRIPTION_COMPARED,
        key_parts=SUBSCRIPTION_COLUMNS,
        rekey=rekey,
    )
    return Built(model.conform(dim, "dim_subscription"), cleaned.quarantine)


def build_dim_subscription_from(spark: SparkSession, folder: str) -> Built:
    hist = read_table(spark, folder, "subscriptions_historical")
    daily = read_table(spark, folder, "subscriptions_daily")
    return subscription_dimension(spark, hist, daily)


def build_dim_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 plan dimension after the historical extract and every daily batch."""
    built = build_dim_subscription_from(spark, folder)
    return store_built(spark, "dim_subscription", built.table, built.quarantine)


def scd1_initial_load_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Initial Type 1 load of the plan dimension from the historical extract."""
    return subscription_initial(spark, read_table(spark, folder, "subscriptions_historical"))


def scd1_upsert_subscriptions(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """One daily plan batch (the earliest by default) upserted with recomputed keys."""
    return _one_plan_batch(spark, folder, extract_date, rekey=True)


def scd1_upsert_subscriptions_keep_keys(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """One daily plan batch upserted, keeping the keys of overwritten plans."""
    return _one_plan_batch(spark, folder, extract_date, rekey=False)


def _one_plan_batch(spark, folder, extract_date, rekey):
    hist = read_table(spark, folder, "subscriptions_historical")
    daily = read_table(spark, folder, "subscriptions_daily")
    batch = earliest_batch(daily) if extract_date is None else select_batches(daily, only=extract_date)
    return subscription_dimension(spark, hist, batch, rekey=rekey).table


# ---------------------------------------------------------------- accounts (Type 2)


def account_initial(spark: SparkSession, hist: DataFrame) -> Built:
    """Initial versioned account dimension and the quarantined historical rows."""
    cleaned = clean_batches(
        hist.select(*ACCOUNT_COLUMNS), "account_id", ACCOUNT_REQUIRED, "accounts_historical", batch=None
    )
    dim = versioned_load(cleaned.rows, "account_key", ACCOUNT_COLUMNS, model.unknown_account(spark))
    return Built(model.conform(dim, "dim_account"), cleaned.quarantine)


def account_dimension(spark: SparkSession, hist: DataFrame, daily: DataFrame) -> Built:
    """Apply the given daily account rows, batch by batch, to the initial account dimension."""
    return account_dimension_applied(spark, hist, daily)[0]


def account_dimension_applied(spark: SparkSession, hist: DataFrame, daily: DataFrame):
    """The account dimension, the applied historical rows and the fold's per-row events."""
    initial = account_initial(spark, hist)
    cleaned = clean_batches(
        daily.select(*ACCOUNT_COLUMNS, "extract_date"), "account_id", ACCOUNT_REQUIRED, "accounts_daily"
    )
    applied = scd2_apply(
        initial.table,
        cleaned.rows,
        natural_key="account_id",
        key_col="account_key",
        tracked=ACCOUNT_TRACKED,
        key_parts=ACCOUNT_COLUMNS,
        table_name="accounts_daily",
    )
    quarantine = initial.quarantine.unionByName(cleaned.quarantine).unionByName(applied.quarantine)
    hist_rows = clean_batches(
        hist.select(*ACCOUNT_COLUMNS), "account_id", ACCOUNT_REQUIRED, "accounts_historical", batch=None
    ).rows
    return Built(model.conform(applied.dim, "dim_account"), quarantine), hist_rows, applied.events


def build_dim_account_from(spark: SparkSession, folder: str, through: dt.date | str | None = None) -> Built:
    hist = read_table(spark, folder, "accounts_historical")
    daily = select_batches(read_table(spark, folder, "accounts_daily"), through=through)
    return account_dimension(spark, hist, daily)


def build_dim_account(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 account dimension after the historical extract and every daily batch."""
    built = build_dim_account_from(spark, folder)
    return store_built(spark, "dim_account", built.table, built.quarantine)


def scd2_initial_load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Initial versioned load of the account dimension."""
    return account_initial(spark, read_table(spark, folder, "accounts_historical")).table


def scd2_apply_accounts_batch(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """One daily account batch (the earliest by default) applied to the initial load."""
    hist = read_table(spark, folder, "accounts_historical")
    daily = read_table(spark, folder, "accounts_daily")
    batch = earliest_batch(daily) if extract_date is None else select_batches(daily, only=extract_date)
    return account_dimension(spark, hist, batch).table


def rebuild_account_history_as_of(spark: SparkSession, folder: str, cutoff: dt.date | str = "2025-01-15") -> DataFrame:
    """Backfill: the account dimension as it stood after the ``cutoff`` extract date."""
    return build_dim_account_from(spark, folder, through=cutoff).table


# ---------------------------------------------------------------- contents (hybrid)

CONTENT_COLUMNS = ["content_id", "account_id", "title", "description", "content_type", "created_at", "updated_at"]
CONTENT_REQUIRED = ["title", "content_type"]
CONTENT_KEY_PARTS = [
    "content_id", "title", "description", "content_type", "category", "duration", "created_at", "updated_at",
]
CONTENT_SPEC = HybridSpec(
    natural_key="content_id",
    key_col="content_key",
    type1=["title", "description"],
    type2=["content_type", "category", "duration"],
    key_parts=CONTENT_KEY_PARTS,
    change_at="changed_at",
    nulls_unchanged=True,
    carried=["created_at"],
    stamped={"updated_at": "changed_at"},
    required_on_insert=["title", "content_type"],
    key_null_token="NA",
)


def flatten_historical_attributes(contents_hist: DataFrame, attrs_hist: DataFrame) -> DataFrame:
    """Typed category and duration per distinct historical content id."""
    ids = contents_hist.select("content_id").distinct()
    return ids.join(flatten(attrs_hist, ["content_id"]), "content_id", "left")


def content_initial(spark: SparkSession, contents_hist: DataFrame, attrs_hist: DataFrame, unknown: bool = True) -> Built:
    """Initial hybrid content dimension: one current version per clean historical content, and the unknown member."""
    cleaned = clean_batches(
        contents_hist.select(*CONTENT_COLUMNS), "content_id", CONTENT_REQUIRED, "contents_historical", batch=None
    )
    rows = cleaned.rows.join(flatten(attrs_hist, ["content_id"]), "content_id", "left")
    source = rows.select("content_id", "title", "description", "content_type", "category", "duration",
                         "created_at", "updated_at")
    member = model.unknown_content(spark) if unknown else None
    dim = versioned_load(source, "content_key", CONTENT_KEY_PARTS, member, null_token="NA")
    return Built(model.conform(dim, "dim_content"), cleaned.quarantine)


def content_batch_rows(contents_daily: DataFrame, attrs_daily: DataFrame) -> Built:
    """One candidate row per content and batch from the two partial daily feeds.

    The content row, when there is one, carries title, description, type and
    times; the batch's attribute rows give category, duration and, lacking a
    content row, the change time. Ids with conflicting content rows in a
    batch are left out.
    """
    cleaned = clean_batches(
        contents_daily.select(*CONTENT_COLUMNS, "extract_date"), "content_id", [], "contents_daily"
    )
    attrs = flatten(
        attrs_daily, ["content_id", "extract_date"], extra=[F.max("created_at").alias("attr_changed_at")]
    )
    rows = (
        cleaned.judged.join(attrs, ["content_id", "extract_date"], "full_outer")
        .where("conflict IS NULL OR NOT conflict")
        .select(
            "extract_date",
            "content_id",
            "title",
            "description",
            "content_type",
            "category",
            "duration",
            "created_at",
            F.coalesce("updated_at", "attr_changed_at").alias("changed_at"),
        )
    )
    return Built(rows, cleaned.quarantine)


def content_dimension(
    spark: SparkSession,
    contents_hist: DataFrame,
    attrs_hist: DataFrame,
    contents_daily: DataFrame,
    attrs_daily: DataFrame,
) -> tuple[Built, HybridResult]:
    """Apply the given daily content and attribute rows, batch by batch, to the initial dimension.

    The unknown member, which no batch changes, joins last: until then all
    rows stay in the tasks that hold their content's id.
    """
    initial = content_initial(spark, contents_hist, attrs_hist, unknown=False)
    batch = content_batch_rows(contents_daily, attrs_daily)
    applied = hybrid_apply(initial.table, batch.table, CONTENT_SPEC, table_name="contents_daily")
    quarantine = initial.quarantine.unionByName(batch.quarantine).unionByName(applied.quarantine)
    dim = model.conform(applied.dim, "dim_content").unionByName(model.unknown_content(spark))
    return Built(dim, quarantine), applied


def _content_feeds(spark, folder, only_earliest=False, extract_date=None):
    contents_hist = read_table(spark, folder, "contents_historical")
    attrs_hist = read_table(spark, folder, "content_attributes_historical")
    contents_daily = read_table(spark, folder, "contents_daily")
    attrs_daily = read_table(spark, folder, "content_attributes_daily")
    if extract_date is not None:
        contents_daily = select_batches(contents_daily, only=extract_date)
        attrs_daily = select_batches(attrs_daily, only=extract_date)
    elif only_earliest:
        first = contents_daily.select("extract_date").unionByName(attrs_daily.select("extract_date")).agg(
            F.min("extract_date").alias("extract_date")
        )
        contents_daily = contents_daily.join(first, "extract_date", "left_semi")
        attrs_daily = attrs_daily.join(first, "extract_date", "left_semi")
    return contents_hist, attrs_hist, contents_daily, attrs_daily


def build_dim_content_from(spark: SparkSession, folder: str) -> Built:
    return content_dimension(spark, *_content_feeds(spark, folder))[0]


def build_dim_content(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid content dimension after the historical extracts and every daily batch.

    The changes of all batches, as they were classified, are stored beside it.
    """
    built, applied = content_dimension(spark, *_content_feeds(spark, folder))
    changes = applied.events.select(
        F.col("r.extract_date").alias("extract_date"), "content_id", F.col("e.upd_flag").alias("upd_flag"),
        F.col("e.scd_type").alias("scd_type"), F.col("e.reason").alias("rejected_for"),
    )
    store_built(spark, "content_changes", changes)
    return store_built(spark, "dim_content", built.table, built.quarantine)


def scd2_initial_load_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load of the hybrid content dimension."""
    hist, attrs, _, _ = _content_feeds(spark, folder)
    return content_initial(spark, hist, attrs).table


def flatten_content_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Category and duration columns flattened from the historical attribute rows."""
    hist, attrs, _, _ = _content_feeds(spark, folder)
    return flatten_historical_attributes(hist, attrs)


def _one_content_batch(spark, folder, extract_date):
    feeds = _content_feeds(spark, folder, only_earliest=extract_date is None, extract_date=extract_date)
    return content_dimension(spark, *feeds)


def merge_partial_content_feeds(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """One complete candidate row per content of one daily batch, gaps filled from the current version."""
    _, applied = _one_content_batch(spark, folder, extract_date)
    e = applied.events
    return e.select(
        "content_id",
        F.col("e.title").alias("title"),
        F.col("e.description").alias("description"),
        F.col("e.content_type").alias("content_type"),
        F.col("e.category").alias("category"),
        F.col("e.duration").alias("duration"),
        F.coalesce(F.col("r.created_at"), F.col("_cur_created_at")).alias("created_at"),
        F.col("r.changed_at").alias("changed_at"),
    )


def classify_content_changes(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """Change flags of one daily content batch against the current versions, stored for inspection before it applies."""
    _, applied = _one_content_batch(spark, folder, extract_date)
    changes = applied.events.select(
        "content_id",
        F.col("e.upd_flag").alias("upd_flag"),
        F.col("e.scd_type").alias("scd_type"),
        F.col("_cur_key").alias("existing_key"),
    )
    return store_built(spark, "content_changes", changes)


def scd_hybrid_apply_contents(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """One daily content batch (the earliest by default) applied to the initial content dimension."""
    return _one_content_batch(spark, folder, extract_date)[0].table


# ---------------------------------------------------------------- products (hybrid, dated by extract)

PRODUCT_DDL = (
    "product_key string, product_id bigint, description string, category string, "
    "valid_from date, valid_to date, is_current boolean"
)
PRODUCT_SPEC = HybridSpec(
    natural_key="product_id",
    key_col="product_key",
    type1=["description"],
    type2=["category"],
    key_parts=["product_id", "description", "category", "valid_from"],
    change_at="as_of",
    nulls_unchanged=False,
    key_null_token="NA",
)


def product_dimension(spark: SparkSession, extracts: DataFrame, dim: DataFrame | None = None) -> Built:
    """Apply staging extracts without timestamps, each batch dated by its ``extract_date``.

    NULL is a value here: a category that becomes NULL is a Type 2 change.
    """
    if dim is None:
        dim = spark.createDataFrame([], PRODUCT_DDL)
    cleaned = clean_batches(
        extracts.select("product_id", "description", "category", "extract_date"), "product_id", [], "product_extracts"
    )
    rows = cleaned.rows.withColumn("as_of", F.col("extract_date"))
    applied = hybrid_apply(dim, rows, PRODUCT_SPEC, table_name="product_extracts")
    return Built(applied.dim, cleaned.quarantine.unionByName(applied.quarantine))


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid product dimension from the staging extracts, one batch per extract day."""
    built = product_dimension(spark, read_table(spark, folder, "product_extracts"))
    return store_built(spark, "dim_product", built.table, built.quarantine)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed keys of the distinct historical account rows, by the model's recipe."""
    rows = read_table(spark, folder, "accounts_historical").select(*ACCOUNT_COLUMNS).distinct()
    return rows.select(*ACCOUNT_COLUMNS, surrogate_key(ACCOUNT_COLUMNS).alias("account_key"))


# ---------------------------------------------------------------- batches applied to stored dimensions


def apply_subscription_batches(dim: DataFrame, daily: DataFrame, rekey: bool = True) -> Built:
    """Apply daily plan rows to a stored plan dimension."""
    cleaned = clean_batches(
        daily.select(*SUBSCRIPTION_COLUMNS, "extract_date"), "subscription_id", SUBSCRIPTION_COLUMNS,
        "subscriptions_daily",
    )
    out = scd1_upsert(dim, cleaned.rows, "subscription_id", "subscription_key", SUBSCRIPTION_COMPARED,
                      SUBSCRIPTION_COLUMNS, rekey=rekey)
    return Built(model.conform(out, "dim_subscription"), cleaned.quarantine)


def apply_account_batches(dim: DataFrame, daily: DataFrame) -> Built:
    """Apply daily account rows to a stored account dimension."""
    cleaned = clean_batches(
        daily.select(*ACCOUNT_COLUMNS, "extract_date"), "account_id", ACCOUNT_REQUIRED, "accounts_daily"
    )
    applied = scd2_apply(dim, cleaned.rows, "account_id", "account_key", ACCOUNT_TRACKED, ACCOUNT_COLUMNS,
                         table_name="accounts_daily")
    return Built(model.conform(applied.dim, "dim_account"), cleaned.quarantine.unionByName(applied.quarantine))


def apply_content_batches(dim: DataFrame, contents_daily: DataFrame, attrs_daily: DataFrame) -> Built:
    """Apply daily content and attribute rows to a stored content dimension."""
    batch = content_batch_rows(contents_daily, attrs_daily)
    applied = hybrid_apply(dim, batch.table, CONTENT_SPEC, table_name="contents_daily")
    return Built(model.conform(applied.dim, "dim_content"), batch.quarantine.unionByName(applied.quarantine))
