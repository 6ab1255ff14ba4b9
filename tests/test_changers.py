"""Plan changers kept per batch, against a count over all rows; the fact rows are made up for the test."""

import datetime as dt
import random

import pytest

from starloom.plans.changers import add_fact_rows, plan_changers_by_batch
from starloom.plans.facts import count_plan_changers
from starloom.sources.tables import ModelStore


@pytest.mark.parametrize("parts", [1, 7])
def test_each_batch_gives_the_count_of_a_full_scan(spark, scratch, parts):
    rng, seen = random.Random(parts), {}
    for k, day in enumerate([None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]):
        rows = [(rng.choice(["NA", *"abcdefghij"[: 3 * k + 2]]), rng.choice("pqr")) for _ in range(6 * (k != 2))]
        before = sum(len(p) > 1 for p in seen.values())
        for account, plan in rows:
            seen.setdefault(account, set()).add(plan)
        changers = sum(len(p) > 1 for p in seen.values())
        table = spark.createDataFrame(rows, "account_key string, subscription_key string")
        for _ in range(2):  # a batch applied twice, by a run that resumes, changes nothing
            epoch = add_fact_rows(ModelStore(spark, f"{scratch}/ranges", parts), table, day)
        counts = epoch.batches[day.isoformat() if day else "seed"]
        assert counts == {"accounts": len(seen), "plan_changers": changers, "new_plan_changers": changers - before}


def test_last_batch_agrees_with_the_whole_fact(spark, small):
    rows = plan_changers_by_batch(spark, small).orderBy("extract_date").collect()
    assert len(rows) == 30 and rows[-1].plan_changers == count_plan_changers(spark, small).first()[0]
    assert all(b.plan_changers == a.plan_changers + b.new_plan_changers and b.accounts >= a.accounts for a, b in zip(rows, rows[1:]))


def test_a_batch_writes_only_its_own_accounts(spark, scratch):
    store = ModelStore(spark, f"{scratch}/appended")
    schema = "account_key string, subscription_key string"
    add_fact_rows(store, spark.createDataFrame([(f"a{k}", "p") for k in range(100)], schema))
    epoch = add_fact_rows(store, spark.createDataFrame([("a7", "q")], schema), dt.date(2025, 1, 1))
    written = spark.read.parquet(epoch.tables["plan_key_ranges"][-1])
    assert [tuple(r) for r in written.collect()] == [("a7", "p", "q")]
