"""How many accounts have changed plan, kept current batch by batch.

An account has changed plan exactly when the least and the greatest plan key
seen with it differ. These two keys per account are all that a batch needs to
know of the fact before it. It adds new ranges for the accounts that it names;
an account's keys are the least and the greatest of all its ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.keys import date_key
from starloom.operators.facts import above_high_water
from starloom.plans.facts import Dimensions, resolve_subscription, snapshot_seed
from starloom.session import new_run_dir
from starloom.sources.feeds import read_table
from starloom.sources.tables import Epoch, ModelStore

RANGES = "plan_key_ranges"
SCHEMA = "account_key string, least string, greatest string"


def add_fact_rows(store: ModelStore, rows: DataFrame, day: dt.date | None = None) -> Epoch:
    """Take fact rows (account_key, subscription_key) into the stored ranges, as the batch of ``day`` or as the seed.

    A batch that the store records already changes nothing. The epoch's
    ``batches`` hold the counts after each batch.
    """
    epoch = store.latest()
    name = day.isoformat() if day else "seed"
    if name in epoch.batches:
        return epoch
    new = rows.groupBy("account_key").agg(F.min("subscription_key").alias("least"), F.max("subscription_key").alias("greatest"))
    known = store.read_paths(epoch.tables.get(RANGES, []), StructType.fromDDL(SCHEMA)).join(new.select("account_key"), "account_key", "left_semi")
    both = known.withColumn("stored", F.lit(True)).unionByName(new.withColumn("stored", F.lit(False)))
    changed_before = F.min(F.when(F.col("stored"), F.col("least"))) != F.max(F.when(F.col("stored"), F.col("greatest")))
    ranges = both.groupBy("account_key").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.coalesce(changed_before, F.lit(False)).alias("changed_before"), (~F.bool_or("stored")).alias("added"))
    measures = {"accounts": "count_if(added)", "changers": "count_if(least <> greatest AND NOT changed_before)"}
    written, seen = store.stage_measured(RANGES, ranges, measures, drop=["changed_before", "added"])
    last = epoch.batches[max(epoch.batches, key=lambda k: (k != "seed", k))] if epoch.batches else {"accounts": 0, "plan_changers": 0}
    nxt = epoch.copy()
    nxt.tables[RANGES] = nxt.tables.get(RANGES, []) + [written]
    nxt.batches[name] = {"accounts": last["accounts"] + seen["accounts"], "plan_changers": last["plan_changers"] + seen["changers"],
                         "new_plan_changers": seen["changers"]}
    return store.publish(nxt)


def plan_changers_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts in the snapshot fact, and those with more than one plan, after each daily batch."""
    dims = Dimensions.load(spark, folder)
    hist, daily = (read_table(spark, folder, f"accounts_subscription_{kind}") for kind in ("historical", "daily"))
    dates = sorted(r.extract_date for r in daily.select("extract_date").distinct().collect())
    mark = date_key(hist.agg(F.max("start_date")).scalar())
    passing = above_high_water(daily.withColumn("date_key", date_key("start_date")), mark)
    rows = resolve_subscription(passing, dims).select("account_key", "subscription_key", "extract_date")
    store = ModelStore(spark, new_run_dir(spark, "plan-changers"))
    rows = spark.read.schema(rows.schema).parquet(store.stage("snapshot_rows", rows, ["extract_date"]))
    epoch = add_fact_rows(store, snapshot_seed(hist, dims))
    for day in dates:
        epoch = add_fact_rows(store, rows.where(F.col("extract_date") == F.lit(day)), day)
    counts = [(day, *(epoch.batches[day.isoformat()][c] for c in ("accounts", "plan_changers", "new_plan_changers"))) for day in dates]
    return spark.createDataFrame(counts, "extract_date date, accounts bigint, plan_changers bigint, new_plan_changers bigint")
