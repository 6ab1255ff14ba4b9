"""Fact builds: content creation, subscription snapshot and first-seen subscription.

Facts resolve their keys against the dimensions after all their batches.
Each build loads the historical extract, then appends the daily batches in
``extract_date`` order under the fact's own rule, and keeps one row per
distinct key combination.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import CALENDAR_END, CALENDAR_START, UNKNOWN_KEY, date_key
from starloom.operators.batches import earliest_batch
from starloom.operators.calendar import date_dimension, in_calendar
from starloom.operators.facts import above_high_water, first_seen, key_lookup, point_in_time_lookup
from starloom.operators.hygiene import as_quarantine
from starloom.plans import model
from starloom.plans.dimensions import Built, build_dim_account, build_dim_content, build_dim_subscription
from starloom.sources.feeds import read_table
from starloom.sources.tables import store_built

OUTSIDE_CALENDAR = "outside_calendar"
FACT_KEYS = ["content_key", "account_key", "date_key"]
SUBSCRIPTION_FACT_KEYS = ["account_key", "subscription_key", "date_key"]


class Dimensions:
    """The final dimensions a fact build resolves against.

    Each dimension is built on first use and its lineage is cut once in the
    shared checkpoint folder: a fact plan reads a dimension in several
    branches (historical and daily rows, several lookups), and without the cut
    every branch would rerun the dimension's whole build.
    """

    def __init__(self, subscription=None, account=None, content=None, spark=None, folder=None):
        self._given = {"subscription": subscription, "account": account, "content": content}
        self._spark = spark
        self._folder = folder
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, content: bool = True) -> "Dimensions":
        return cls(spark=spark, folder=folder)

    def _get(self, name: str) -> DataFrame:
        if self._given[name] is not None:
            return self._given[name]
        if name not in self._built:
            build = {
                "subscription": build_dim_subscription,
                "account": build_dim_account,
                "content": build_dim_content,
            }[name]
            # Stored as columns, so that lookups read only the few that they need.
            self._built[name] = build(self._spark, self._folder)
        return self._built[name]

    @property
    def subscription(self) -> DataFrame:
        return self._get("subscription")

    @property
    def account(self) -> DataFrame:
        return self._get("account")

    @property
    def content(self) -> DataFrame:
        return self._get("content")


# ---------------------------------------------------------------- content creation


def content_creation_candidates(contents: DataFrame, table_name: str) -> Built:
    """Content rows with their creation date key; rows without a calendar day are quarantined."""
    day = F.to_date("created_at")
    valid = in_calendar(day)
    rows = contents.where(valid).withColumn("date_key", date_key("created_at"))
    bad = contents.where(~valid).withColumn("reason", F.lit(OUTSIDE_CALENDAR))
    batch = "extract_date" if "extract_date" in contents.columns else None
    return Built(rows, as_quarantine(bad, "content_id", table_name, batch))


def resolve_content_creation(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Content and account versions valid on each row's creation day."""
    with_content = point_in_time_lookup(
        rows, dims.content, "content_id", "content_id", "content_key", F.col("created_at"), "content_key"
    )
    with_account = point_in_time_lookup(
        with_content, dims.account, "account_id", "account_id", "account_key", F.col("created_at"), "account_key"
    )
    return with_account.select(*FACT_KEYS)


def content_creation_fact(contents_hist: DataFrame, contents_daily: DataFrame | None, dims: Dimensions) -> Built:
    """The creation fact: every historical row, then daily batches above the high-water mark."""
    hist = content_creation_candidates(contents_hist, "contents_historical")
    loaded = resolve_content_creation(hist.table, dims)
    quarantine = hist.quarantine
    if contents_daily is not None:
        daily = content_creation_candidates(contents_daily, "contents_daily")
        mark = hist.table.agg(F.max("date_key")).scalar()
        added = above_high_water(daily.table, mark)
        loaded = loaded.unionByName(resolve_content_creation(added, dims))
        quarantine = quarantine.unionByName(daily.quarantine)
    return Built(loaded.distinct(), quarantine)


def build_fact_content_creation_from(spark: SparkSession, folder: str, dims: Dimensions | None = None) -> Built:
    dims = dims or Dimensions.load(spark, folder)
    return content_creation_fact(
        read_table(spark, folder, "contents_historical"), read_table(spark, folder, "contents_daily"), dims
    )


def build_fact_content_creation(spark: SparkSession, folder: str) -> DataFrame:
    """Factless content creation fact after the historical load and every daily batch."""
    built = build_fact_content_creation_from(spark, folder)
    return store_built(spark, "fact_content_creation", built.table, built.quarantine, ["date_key"])


def content_creation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Historical load of the content creation fact."""
    dims = Dimensions.load(spark, folder)
    return content_creation_fact(read_table(spark, folder, "contents_historical"), None, dims).table


def high_water_append_content_creation(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """The historical creation fact plus one daily batch above the high-water mark."""
    dims = Dimensions.load(spark, folder)
    daily = read_table(spark, folder, "contents_daily")
    batch = earliest_batch(daily) if extract_date is None else daily.where(F.col("extract_date") == extract_date)
    return content_creation_fact(read_table(spark, folder, "contents_historical"), batch, dims).table


# ---------------------------------------------------------------- subscription facts


def resolve_subscription(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Account version valid on the plan's start day and the plan's key."""
    with_account = point_in_time_lookup(
        rows, dims.account, "account_id", "account_id", "account_key", F.col("start_date"), "account_key"
    )
    return key_lookup(with_account, dims.subscription, "subscription_id", "subscription_id", "subscription_key",
                      "subscription_key")


def snapshot_seed(hist: DataFrame, dims: Dimensions) -> DataFrame:
    """Every historical plan start stamped with the extract's largest start day."""
    seed_day = hist.agg(F.max("start_date")).scalar()
    resolved = resolve_subscription(hist, dims)
    return resolved.select("account_key", "subscription_key", date_key(seed_day).alias("date_key")).distinct()


def snapshot_fact(hist: DataFrame, daily: DataFrame | None, dims: Dimensions) -> DataFrame:
    """The snapshot fact: the seed, then daily plan starts above the high-water mark."""
    fact = snapshot_seed(hist, dims)
    if daily is not None:
        candidates = daily.withColumn("date_key", date_key("start_date"))
        mark = date_key(hist.agg(F.max("start_date")).scalar())
        added = resolve_subscription(above_high_water(candidates, mark), dims)
        fact = fact.unionByName(added.select(*SUBSCRIPTION_FACT_KEYS))
    return fact.distinct()


def _plan_feeds(spark, folder):
    return (
        read_table(spark, folder, "accounts_subscription_historical"),
        read_table(spark, folder, "accounts_subscription_daily"),
    )


def build_fact_subscription_snapshot_from(spark: SparkSession, folder: str, dims: Dimensions | None = None) -> DataFrame:
    dims = dims or Dimensions.load(spark, folder, content=False)
    hist, daily = _plan_feeds(spark, folder)
    return snapshot_fact(hist, daily, dims)


def build_fact_subscription_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription snapshot fact after the seed and every daily batch."""
    built = build_fact_subscription_snapshot_from(spark, folder)
    return store_built(spark, "fact_subscription_snapshot", built, by=["date_key"])


def subscription_snapshot_seed(spark: SparkSession, folder: str) -> DataFrame:
    """The seed of the snapshot fact."""
    dims = Dimensions.load(spark, folder, content=False)
    return snapshot_seed(_plan_feeds(spark, folder)[0], dims)


def subscription_snapshot_append(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """The snapshot seed plus one daily batch above the high-water mark."""
    dims = Dimensions.load(spark, folder, content=False)
    hist, daily = _plan_feeds(spark, folder)
    batch = earliest_batch(daily) if extract_date is None else daily.where(F.col("extract_date") == extract_date)
    return snapshot_fact(hist, batch, dims)


def first_seen_load(hist: DataFrame, dims: Dimensions) -> DataFrame:
    """Every historical plan start with a start day, at its own day."""
    rows = hist.where(F.col("start_date").isNotNull())
    resolved = resolve_subscription(rows, dims)
    return resolved.select("account_key", "subscription_key", date_key("start_date").alias("date_key")).distinct()


def first_seen_fact(hist: DataFrame, daily: DataFrame | None, dims: Dimensions, by: str = "surrogate") -> DataFrame:
    """The first-seen fact: the historical load, then daily starts of accounts not yet present.

    ``by='surrogate'`` tests the resolved account version, so a new version of
    a known account counts as unseen; ``by='natural'`` tests the account id.
    """
    fact = first_seen_load(hist, dims)
    if daily is None:
        return fact
    resolved = resolve_subscription(daily, dims).withColumn("date_key", date_key("start_date"))
    if by == "surrogate":
        added = first_seen(resolved, fact.select("account_key").distinct(), "account_key")
    elif by == "natural":
        added = _first_seen_by_account(resolved, fact, dims.account)
    else:
        raise ValueError(f"by must be 'surrogate' or 'natural', not {by!r}")
    return fact.unionByName(added.select(*SUBSCRIPTION_FACT_KEYS)).distinct()


def _first_seen_by_account(resolved: DataFrame, loaded: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Rows of accounts whose natural id has no fact row when their batch comes.

    An account id enters the fact with its first batch in which a row resolves
    to one of its versions; rows of that batch and earlier ones pass. Rows
    with a NULL id, or an id without versions, always pass.
    """
    versions = dim_account.where(F.col("account_id").isNotNull()).select(
        F.col("account_key").alias("_vkey"), F.col("account_id").alias("_vid")
    )
    ids = versions.select(F.col("_vid").alias("account_id")).distinct()
    loaded_ids = loaded.join(versions, F.col("account_key") == F.col("_vkey")).select(
        F.col("_vid").alias("account_id")
    ).distinct()
    entered = (
        resolved.where(F.col("account_key") != UNKNOWN_KEY)
        .join(ids, "account_id", "left_semi")
        .groupBy("account_id")
        .agg(F.min("extract_date").alias("_entered"))
    )
    tracked = resolved.join(ids, "account_id", "left_semi").join(loaded_ids, "account_id", "left_anti")
    tracked = tracked.join(entered, "account_id", "left").where(
        F.col("_entered").isNull() | (F.col("extract_date") <= F.col("_entered"))
    ).drop("_entered")
    untracked = resolved.join(ids, "account_id", "left_anti")
    return tracked.unionByName(untracked)


def build_fact_subscription_start_from(spark: SparkSession, folder: str, dims: Dimensions | None = None) -> DataFrame:
    dims = dims or Dimensions.load(spark, folder, content=False)
    hist, daily = _plan_feeds(spark, folder)
    return first_seen_fact(hist, daily, dims)


def build_fact_subscription_start(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen subscription fact after the historical load and every daily batch."""
    built = build_fact_subscription_start_from(spark, folder)
    return store_built(spark, "fact_subscription_start", built, by=["date_key"])


def subscription_first_seen_load(spark: SparkSession, folder: str) -> DataFrame:
    """Historical load of the first-seen subscription fact."""
    dims = Dimensions.load(spark, folder, content=False)
    return first_seen_load(_plan_feeds(spark, folder)[0], dims)


def _first_seen_one_batch(spark, folder, extract_date, by):
    dims = Dimensions.load(spark, folder, content=False)
    hist, daily = _plan_feeds(spark, folder)
    batch = earliest_batch(daily) if extract_date is None else daily.where(F.col("extract_date") == extract_date)
    return first_seen_fact(hist, batch, dims, by=by)


def subscription_first_seen_append(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """The first-seen load plus one daily batch, tested by resolved account version."""
    return _first_seen_one_batch(spark, folder, extract_date, "surrogate")


def subscription_first_seen_append_by_account(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """The first-seen load plus one daily batch, tested by natural account id."""
    return _first_seen_one_batch(spark, folder, extract_date, "natural")


def point_in_time_account_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each historical content row with the account version valid on its creation day."""
    dims = Dimensions.load(spark, folder, content=False)
    contents = read_table(spark, folder, "contents_historical").select("content_id", "account_id", "created_at")
    return point_in_time_lookup(
        contents, dims.account, "account_id", "account_id", "account_key", F.col("created_at"), "account_key"
    )


def subscription_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each historical plan-start row with its plan's key."""
    dims = Dimensions.load(spark, folder, content=False)
    rows = read_table(spark, folder, "accounts_subscription_historical")
    return key_lookup(rows, dims.subscription, "subscription_id", "subscription_id", "subscription_key",
                      "subscription_key")


# ---------------------------------------------------------------- plan changers


def count_changers(fact: DataFrame, entity: str, value: str) -> DataFrame:
    """Number of entities seen with more than one distinct value; one row."""
    changers = fact.groupBy(entity).agg(F.countDistinct(value).alias("_values")).where(F.col("_values") > 1)
    return changers.agg(F.count(F.lit(1)).cast("bigint").alias("plan_changers"))


def build_dim_date(
    spark: SparkSession, folder: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Store the calendar dimension, and next to it the fact date keys that it lacks, counted by fact table."""
    calendar, dims = date_dimension(spark, start, end), Dimensions.load(spark, folder)
    built = {
        "fact_content_creation": build_fact_content_creation_from(spark, folder, dims).table,
        "fact_subscription_snapshot": build_fact_subscription_snapshot_from(spark, folder, dims),
        "fact_subscription_start": build_fact_subscription_start_from(spark, folder, dims),
    }
    missing = [
        fact.groupBy(F.lit(name).alias("fact_table"), "date_key").agg(F.count("*").alias("fact_rows"))
        .join(calendar, "date_key", "left_anti")
        for name, fact in built.items()
    ]
    return store_built(spark, "dim_date", calendar, missing[0].unionByName(missing[1]).unionByName(missing[2]))


def count_plan_changers(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts changed plan, counted by account version over the snapshot fact."""
    return count_changers(build_fact_subscription_snapshot_from(spark, folder), "account_key", "subscription_key")


def count_plan_changers_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts changed plan, counted by natural account id over the snapshot fact."""
    dims = Dimensions.load(spark, folder, content=False)
    fact = build_fact_subscription_snapshot_from(spark, folder, dims)
    ids = dims.account.where(F.col("account_id").isNotNull()).select("account_key", "account_id")
    return count_changers(fact.join(ids, "account_key", "inner"), "account_id", "subscription_key")


__all__ = [name for name in dir() if not name.startswith("_")]
del model
