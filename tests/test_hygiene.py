"""Batch hygiene: which rows of a feed apply, and which rows are compared for it."""

from starloom.operators.hygiene import clean_batches


def test_only_rows_of_repeated_keys_are_compared(spark):
    # Made-up rows: a key that stands once, an exact repeat, a conflict, a missing value, and keys that are NULL.
    rows = [(1, "a", "x"), (2, "b", "x"), (2, "b", "x"), (3, "c", "x"), (3, "d", "x"), (4, None, "x"), (None, "e", "x"), (None, "f", "x")]
    feed = spark.createDataFrame(rows, "id bigint, name string, note string")
    cleaned = clean_batches(feed, "id", ["name"], "feed", batch=None)
    assert sorted(map(tuple, cleaned.rows.collect())) == [(1, "a", "x"), (2, "b", "x")]
    assert {(r.id, r.conflict) for r in cleaned.judged.collect()} == {(1, False), (2, False), (3, True), (4, False), (None, True)}
    assert {(r.entity_id, r.reason) for r in cleaned.quarantine.collect()} == {(3, "conflicting_key"), (4, "null_required")}
    plan = cleaned.rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan  # keys that stand once pass by the aggregation
