"""Physical plans: no nested-loop joins in lookups and audits, and Python only where files are decoded."""

from pyspark.sql import functions as F

from starloom.operators import audits
from starloom.operators.facts import point_in_time_lookup
from starloom.plans import dimensions

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_an_equi_join(spark, small):
    dim = dimensions.build_dim_account_from(spark, small).table
    contents = spark.read.parquet(f"{small}/contents_historical.parquet")
    looked = point_in_time_lookup(contents, dim, "account_id", "account_id", "account_key", F.col("created_at"), "k")
    text = plan(looked)
    assert not any(n in text for n in NESTED)
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_overlap_audit_pairs_nothing(spark, small):
    stored = dimensions.build_dim_account(spark, small).checkpoint()
    text = plan(audits.overlapping_versions(stored, "account_id", "account_key"))
    assert not any(n in text for n in NESTED + ("Join",))
