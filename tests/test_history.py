"""Plans, cohorts and the catalogue through time, against plain versions over rows made up for the test."""

import calendar
import datetime as dt
import random
from starloom.plans.dimensions import build_dim_content
from starloom.plans.facts import build_fact_content_creation
from starloom.plans.reports import quota_overruns
from starloom.sources.tables import store_built

DAY = dt.date(2024, 1, 1)


def days_after(n):
    return DAY + dt.timedelta(days=n)


def made_up_starts(rng):
    rows = [(rng.randint(1, 12), rng.randint(1, 4), days_after(rng.randint(0, 40))) for _ in range(90)]
    return rows + rows[:5]


def plan_of(starts, account, day):
    known = [(d, p) for a, p, d in starts if a == account and d <= day]
    return max(known)[1] if known else None


def test_a_partitioned_table_can_be_stored_once(spark):
    rows = spark.createDataFrame([(1, 202401, "a"), (2, 202401, None), (3, 202402, "c")], "id int, year_month int, title string")
    stored = store_built(spark, "monthly_rows", rows, by=["year_month"], like=rows.select("year_month"))
    assert stored.columns == rows.columns and sorted(stored.collect()) == sorted(rows.collect())
    assert all("/monthly_rows/" in path and "/year_month=" in path for path in stored.inputFiles())
