"""Plain CSV tables, update-from joins and backdated first versions."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators.scd2 import scd2_apply, versioned_load
from starloom.operators.update import update_from


def test_update_from(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, name string, n int")
    source = spark.createDataFrame([(1, "A"), (3, "C")], "id int, new_name string")
    out = update_from(target, source, ["id"], {"name": "new_name"}, where=F.col("n") < 25)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", 10), (2, "b", 20), (3, "c", 30)]


def test_new_keys_can_be_backdated(spark):
    ddl = "account_id bigint, account_name string, email string, created_at timestamp_ntz, updated_at timestamp_ntz"
    t = dt.datetime(2025, 1, 2, 10)
    hist = spark.createDataFrame([(1, "Uno", "u@example.com", t, t)], ddl)
    dim = versioned_load(hist, "account_key", ["account_id", "account_name", "email", "created_at", "updated_at"])
    batch = spark.createDataFrame([(2, "Dos", "d@example.com", t, t, dt.date(2025, 1, 2))],
                                  ddl + ", extract_date date")
    cols = ["account_id", "account_name", "email", "created_at", "updated_at"]
    plain = scd2_apply(dim, batch, "account_id", "account_key", ["account_name", "email"], cols).dim
    back = scd2_apply(dim, batch, "account_id", "account_key", ["account_name", "email"], cols,
                      new_keys_from=dt.date(1900, 1, 1)).dim
    assert plain.where("account_id = 2").first().valid_from == dt.date(2025, 1, 2)
    assert back.where("account_id = 2").first().valid_from == dt.date(1900, 1, 1)
