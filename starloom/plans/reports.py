"""Reports over the model: content counts, plan activity, quotas and approximations."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.keys import UNKNOWN_KEY, date_key
from starloom.operators.analysis import dense_top_ranks, first_of_sequence_changes, preview
from starloom.operators.calendar import date_dimension
from starloom.operators.classify import fit, predict, tokens
from starloom.plans.dimensions import build_dim_account_from, build_dim_content, build_dim_content_from, build_dim_subscription_from
from starloom.plans.facts import Dimensions, build_fact_content_creation_from, build_fact_subscription_snapshot_from
from starloom.plans.history import first_publications, plan_starts, plans_on_days
from starloom.session import new_run_dir
from starloom.sources.feeds import read_table
from starloom.sources.tables import ModelStore, store_built


def _year_month(date_key_col: str = "date_key"):
    return (F.col(date_key_col) / 100).cast("int")


def contents_created_by_month_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Contents created per month and content type, by the version each fact row records."""
    dims = Dimensions.load(spark, folder)
    fact = build_fact_content_creation_from(spark, folder, dims).table
    types = dims.content.select("content_key", "content_type")
    return (
        fact.join(types, "content_key", "left")
        .groupBy(_year_month().alias("year_month"), F.coalesce("content_type", F.lit(UNKNOWN_KEY)).alias("content_type"))
        .agg(F.count(F.lit(1)).alias("contents"))
    )


def active_plan_accounts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts per plan on each snapshot day."""
    dims = Dimensions.load(spark, folder, content=False)
    fact = build_fact_subscription_snapshot_from(spark, folder, dims)
    plans = dims.subscription.select("subscription_key", "subscription_id")
    return (
        fact.join(plans, "subscription_key", "left")
        .groupBy("date_key", F.coalesce("subscription_id", F.lit(-1)).cast("bigint").alias("subscription_id"))
        .agg(F.countDistinct("account_key").alias("accounts"))
    )


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between plans over each account's sequence of plan starts."""
    moves = first_of_sequence_changes(
        plan_starts(spark, folder), "account_id", ["start_date", "subscription_id"], "subscription_id"
    )
    return moves.groupBy(
        F.col("from_value").alias("from_subscription_id"), F.col("to_value").alias("to_subscription_id")
    ).agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("account_id").alias("accounts"))


def current_plan_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's plan now: its latest plan start, ties to the greatest plan id."""
    latest = plan_starts(spark, folder).groupBy("account_id").agg(
        F.max(F.struct("start_date", "subscription_id")).alias("s")
    )
    names = build_dim_subscription_from(spark, folder).table.where(F.col("subscription_id") >= 0).select(
        "subscription_id", "subscription_name"
    )
    return latest.select("account_id", F.col("s.subscription_id").alias("subscription_id"),
                         F.col("s.start_date").alias("start_date")).join(names, "subscription_id", "left").select(
        "account_id", "subscription_id", "start_date", "subscription_name"
    )


def daily_plan_snapshot(starts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every account's plan in effect on every day of a range, carried forward between starts.

    Each start is valid until the day before the account's next start, so a
    start covers a run of days; the range is then produced by one
    ``sequence`` per start instead of a join against a calendar.
    """
    per_day = starts.groupBy("account_id", "start_date").agg(F.max("subscription_id").alias("subscription_id"))
    w = Window.partitionBy("account_id").orderBy("start_date")
    runs = per_day.select(
        "account_id",
        "subscription_id",
        F.greatest(F.col("start_date"), F.lit(first)).alias("run_from"),
        F.least(F.coalesce(F.date_sub(F.lead("start_date").over(w), 1), F.lit(last)), F.lit(last)).alias("run_to"),
    ).where(F.col("run_from") <= F.col("run_to"))
    days = runs.select("account_id", "subscription_id", F.explode(F.sequence("run_from", "run_to")).alias("d"))
    return days.select(date_key("d").alias("date_key"), "account_id", "subscription_id")


def daily_plan_snapshot_filled(
    spark: SparkSession, folder: str, first: dt.date | str = "2024-12-31", last: dt.date | str = "2025-01-30"
) -> DataFrame:
    """The true daily snapshot: every account's plan on every day of the range."""
    first_d = dt.date.fromisoformat(first) if isinstance(first, str) else first
    last_d = dt.date.fromisoformat(last) if isinstance(last, str) else last
    snapshot = daily_plan_snapshot(plan_starts(spark, folder), first_d, last_d)
    return write_by_day(spark, snapshot, "daily-plan-snapshot")


def write_by_day(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Store a table partitioned by ``date_key`` in a new shared folder and read it back."""
    store = ModelStore(spark, new_run_dir(spark, purpose))
    path = store.stage("snapshot", df, ["date_key"])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def quota_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that created more contents in a month than their plan's quota allows."""
    created = first_publications(spark, folder).where("account_id IS NOT NULL")
    month = F.date_format("created_at", "yyyyMM").cast("int").alias("year_month")
    monthly = created.groupBy("account_id", month, F.last_day("created_at").alias("day")).agg(F.count("*").alias("contents"))
    # The plan in force in a month is that of the month's last day.
    in_force = monthly.join(plans_on_days(monthly, plan_starts(spark, folder)), ["account_id", "day"])
    quotas = build_dim_subscription_from(spark, folder).table.where(F.col("subscription_id") >= 0).select(
        "subscription_id", "max_contents_per_month"
    )
    return (
        in_force.join(quotas, "subscription_id", "inner")
        .where(F.col("contents") > F.col("max_contents_per_month"))
        .select("account_id", "year_month", "subscription_id", "max_contents_per_month", "contents")
    )


def dim_account_as_of(spark: SparkSession, folder: str, day: dt.date | str = "2025-01-10") -> DataFrame:
    """Every account as it was on ``day``."""
    d = F.lit(day).cast("date")
    return build_dim_account_from(spark, folder).table.where(
        F.col("account_id").isNotNull() & (F.col("valid_from") <= d) & (d <= F.col("valid_to"))
    ).select("account_id", "account_key", "account_name", "email", "valid_from", "valid_to")


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every account version opened by a daily batch, with the values it replaced."""
    dim = build_dim_account_from(spark, folder).table.where(F.col("account_id").isNotNull())
    day = F.datediff("valid_from", F.lit("1900-01-01").cast("date"))
    earlier = Window.partitionBy("account_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    previous = F.max_by(F.struct("account_name", "email"), F.struct("valid_from", "valid_to", "account_key"))
    logged = dim.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("_earlier"),
        previous.over(earlier).alias("_old"),
    ).where(F.col("valid_from") > F.lit("1900-01-01").cast("date"))
    return logged.select(
        "account_key",
        "account_id",
        F.when(F.col("_earlier") == 0, "insert").otherwise("update").alias("change_kind"),
        "valid_from",
        F.when(F.col("_earlier") > 0, F.col("_old.account_name")).alias("old_account_name"),
        F.when(F.col("_earlier") > 0, F.col("_old.email")).alias("old_email"),
        F.col("account_name").alias("new_account_name"),
        F.col("email").alias("new_email"),
    )


def content_duration_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current contents per category: how many, and their average and total duration."""
    current = build_dim_content_from(spark, folder).table.where(F.col("is_current") & F.col("content_id").isNotNull())
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("contents"),
        F.avg("duration").cast("double").alias("avg_duration"),
        F.sum("duration").cast("bigint").alias("total_duration"),
    )


def duplicate_accounts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by several accounts once case and surrounding blanks are ignored."""
    current = build_dim_account_from(spark, folder).table.where(F.col("is_current") & F.col("account_id").isNotNull())
    normalized = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    ids = current.select(normalized.alias("email_normalized"), "account_id").distinct()
    return ids.groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("account_id")).alias("account_ids")
    ).where(F.col("accounts") > 1)


def weekend_content_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each content type's creations that fall on weekends."""
    dims = Dimensions.load(spark, folder)
    fact = build_fact_content_creation_from(spark, folder, dims).table
    types = dims.content.select("content_key", "content_type")
    # The calendar has a fixed 7,670 rows, so broadcasting it is safe at any scale.
    calendar = F.broadcast(date_dimension(spark).select("date_key", "is_weekend"))
    joined = fact.join(types, "content_key", "left").join(calendar, "date_key", "left")
    return joined.groupBy(F.coalesce("content_type", F.lit(UNKNOWN_KEY)).alias("content_type")).agg(
        F.count(F.lit(1)).alias("contents"),
        F.sum(F.coalesce(F.col("is_weekend"), F.lit(False)).cast("bigint")).alias("weekend_contents"),
    ).select("content_type", "contents", "weekend_contents",
             (F.col("weekend_contents") / F.col("contents")).cast("double").alias("weekend_share"))


def top_publishers_by_month(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The accounts with the most contents in each month, top three ranks with ties."""
    dims = Dimensions.load(spark, folder)
    fact = build_fact_content_creation_from(spark, folder, dims).table
    ids = dims.account.where(F.col("account_id").isNotNull()).select("account_key", "account_id")
    counts = (
        fact.where(F.col("account_key") != UNKNOWN_KEY)
        .join(ids, "account_key", "inner")
        .groupBy(_year_month().alias("year_month"), "account_id")
        .agg(F.count(F.lit(1)).alias("contents"))
    )
    ranked = dense_top_ranks(counts, "year_month", "account_id", "contents", top)
    return ranked.select("year_month", "account_id", "contents", F.col("rank").alias("publisher_rank"))


def _content_rows(spark, folder, cols):
    return read_table(spark, folder, "contents_historical").select(*cols).unionByName(
        read_table(spark, folder, "contents_daily").select(*cols)
    )


def approx_distinct_publishers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct publishing accounts per month from mergeable HLL sketches.

    Each task folds its rows into a sketch of 2^14 registers and sketches
    merge across the shuffle, so memory per month is fixed whatever the
    number of accounts; small months stay exact in the sketch's list mode.
    """
    rows = _content_rows(spark, folder, ["account_id", "created_at"]).where(
        F.col("account_id").isNotNull() & F.col("created_at").isNotNull()
    )
    return rows.groupBy(F.date_format("created_at", "yyyyMM").cast("int").alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).cast("double").alias("publishers_estimate")
    )


def approx_duration_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of current content durations per type, from KLL sketches.

    A KLL sketch with k = 2000 keeps a group's values exactly until it holds
    more than k of them and then bounds the rank error well under 1% of n.
    """
    current = build_dim_content_from(spark, folder).table.where(
        F.col("is_current") & F.col("content_id").isNotNull() & F.col("duration").isNotNull()
    )
    sketches = current.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("contents"),
        F.kll_sketch_agg_bigint(F.col("duration").cast("bigint"), 2000).alias("_k"),
    )
    return sketches.select(
        "content_type",
        "contents",
        F.kll_sketch_get_quantile_bigint("_k", F.lit(0.5)).cast("int").alias("p50"),
        F.kll_sketch_get_quantile_bigint("_k", F.lit(0.9)).cast("int").alias("p90"),
    )


def approx_heavy_publishers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Accounts publishing at least ``share`` of all content rows, from a frequent-items sketch.

    At most 1 / share accounts can reach the share, so the sketch returns a few
    more than that and tracks a hundred times as many per task, which keeps its
    count error below 4% of the threshold. Accounts are kept when
    the estimate reaches 95% of the threshold, which keeps every account at
    or above it and none below 90% of it.
    """
    returned = math.ceil(1.2 / share) + 1
    rows = _content_rows(spark, folder, ["account_id"]).where(F.col("account_id").isNotNull())
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(account_id, {returned}, {100 * returned})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(share * 0.95) * F.col("n")).select(
        F.col("t.item").cast("bigint").alias("account_id"), F.col("t.count").cast("double").alias("contents_estimate")
    )


def preview_table(spark: SparkSession, folder: str, table: str = "accounts_historical", n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table with all columns sorted ascending, NULLs first."""
    return preview(read_table(spark, folder, table), n)


def _category_features(df: DataFrame) -> DataFrame:
    """Words of title and description, plus the content type and a logarithmic duration band as features."""
    band = F.when(F.col("duration").isNull(), F.lit("duration:none")).otherwise(
        F.concat(F.lit("duration:"), F.floor(4 * F.log2(F.greatest(F.col("duration"), F.lit(0)) + 1)).cast("string"))
    )
    kind = F.concat(F.lit("type:"), F.lower(F.trim(F.coalesce("content_type", F.lit("")))))
    return df.select("*", F.concat(tokens("title", "description"), F.array(kind, band)).alias("features"))


def described_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Current content versions with the features of their published texts, or else of their own; stored once."""
    current = build_dim_content(spark, folder).where(F.col("is_current") & F.col("content_id").isNotNull())
    published = read_table(spark, folder, "content_texts").groupBy("content_id").agg(
        F.max(F.struct("title", "description")).alias("published"))
    texts = {c: F.when(F.col("published").isNull(), F.col(c)).otherwise(F.col(f"published.{c}")) for c in ("title", "description")}
    featured = _category_features(current.join(published, "content_id", "left").withColumns(texts))
    return store_built(spark, "described_contents", featured.select("content_key", "content_id", "content_type", "category", "features"))


def impute_content_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of current contents that lack one, learned from those that have one.

    Features are the words of the published texts, the content type and the
    duration.
    """
    contents = described_contents(spark, folder)
    guessed = predict(fit(contents, "features", "category"), contents.where("category IS NULL"), "category")
    return guessed.select("content_key", "content_id", "content_type", F.col("category").alias("imputed_category"), "confidence")
