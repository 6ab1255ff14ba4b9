"""Fact builds against the plain-Python reading of their rules."""

import datetime as dt
from collections import Counter

import pytest

from starloom.plans import facts
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def as_set(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got)), "fact rows must be distinct"
    return set(got)


def test_content_creation_fact(spark, folder):
    assert as_set(facts.build_fact_content_creation(spark, folder)) == brute.fact_content_creation(folder)


def test_content_creation_first_batch(spark, folder):
    assert as_set(facts.high_water_append_content_creation(spark, folder)) == brute.fact_content_creation(
        folder, only_first=True)
    assert as_set(facts.content_creation_events(spark, folder)) == brute.fact_content_creation(
        folder, with_daily=False)


def test_snapshot_fact(spark, folder):
    assert as_set(facts.build_fact_subscription_snapshot(spark, folder)) == brute.subscription_facts(folder)
    assert as_set(facts.subscription_snapshot_append(spark, folder)) == brute.subscription_facts(
        folder, only_first=True)


def test_first_seen_fact(spark, folder):
    assert as_set(facts.build_fact_subscription_start(spark, folder)) == brute.subscription_facts(folder, "start")
    assert as_set(facts.subscription_first_seen_append(spark, folder)) == brute.subscription_facts(
        folder, "start", only_first=True)
    assert as_set(facts.subscription_first_seen_append_by_account(spark, folder)) == brute.subscription_facts(
        folder, "start", only_first=True, by="natural")


def test_plan_changers(spark, folder):
    fact = brute.subscription_facts(folder)
    assert facts.count_plan_changers(spark, folder).collect()[0][0] == brute.plan_changers(fact)
    key_to_id = {r[0]: r[1] for r in brute.dim_account(folder) if r[1] is not None}
    assert facts.count_plan_changers_by_account(spark, folder).collect()[0][0] == brute.plan_changers(fact, key_to_id)


def test_lookups_keep_row_counts(spark, folder):
    n = len(brute.rows(folder, "contents_historical"))
    assert facts.point_in_time_account_lookup(spark, folder).count() == n
    n = len(brute.rows(folder, "accounts_subscription_historical"))
    assert facts.subscription_key_lookup(spark, folder).count() == n


def test_calendar_dimension_reports_missing_days(spark, small):
    assert facts.build_dim_date(spark, small).count() == 7670
    short = facts.build_dim_date(spark, small, start=dt.date(2025, 1, 1), end=dt.date(2025, 1, 7))
    assert [r.date_key for r in short.orderBy("date_key").collect()] == list(range(20250101, 20250108))
    root = short.inputFiles()[0].rsplit("/dim_date/", 1)[0]
    missing = spark.read.parquet(f"{root}/dim_date_quarantine/*").collect()
    assert missing and all(not 20250101 <= r.date_key <= 20250107 and r.fact_rows > 0 for r in missing)
