"""Dimension builds against the plain-Python reading of their rules."""

from collections import Counter

import pytest

from starloom.plans import dimensions
from tests import brute


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dim_subscription(spark, folder):
    assert bag(dimensions.build_dim_subscription(spark, folder)) == Counter(brute.dim_subscription(folder))


def test_plan_upserts_of_first_batch(spark, folder):
    first = min(r["extract_date"] for r in brute.rows(folder, "subscriptions_daily"))
    assert bag(dimensions.scd1_upsert_subscriptions(spark, folder)) == Counter(
        brute.dim_subscription(folder, only=first))
    assert bag(dimensions.scd1_upsert_subscriptions_keep_keys(spark, folder)) == Counter(
        brute.dim_subscription(folder, only=first, rekey=False))


def test_dim_account(spark, folder):
    assert bag(dimensions.build_dim_account(spark, folder)) == Counter(brute.dim_account(folder))


def test_account_batch_and_backfill(spark, folder):
    first = min(r["extract_date"] for r in brute.rows(folder, "accounts_daily"))
    assert bag(dimensions.scd2_apply_accounts_batch(spark, folder)) == Counter(brute.dim_account(folder, only=first))
    import datetime as dt
    cutoff = dt.date(2025, 1, 15)
    assert bag(dimensions.rebuild_account_history_as_of(spark, folder, cutoff)) == Counter(
        brute.dim_account(folder, through=cutoff))


def test_dim_content(spark, folder):
    assert bag(dimensions.build_dim_content(spark, folder)) == Counter(brute.dim_content(folder))


def test_content_first_batch(spark, folder):
    assert bag(dimensions.scd_hybrid_apply_contents(spark, folder)) == Counter(
        brute.dim_content(folder, only_first=True))


def test_classify_first_batch(spark, folder):
    versions = brute.content_initial(folder)
    _, batch = next(iter(brute.content_batches(folder)))
    flags = {}
    brute.apply_content_batch(versions, batch, flags)
    expected = Counter((k, *v) for k, v in flags.items())
    assert bag(dimensions.classify_content_changes(spark, folder)) == expected


def test_dim_product(spark, folder):
    assert bag(dimensions.build_dim_product(spark, folder)) == Counter(brute.dim_product(folder))
