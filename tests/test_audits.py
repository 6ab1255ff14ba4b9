"""Audits find planted faults and nothing on clean versions."""

import datetime as dt
import random

from starloom.operators import audits

D = dt.date
OPEN = D(9999, 12, 31)
START = D(1900, 1, 1)
DDL = "account_key string, account_id bigint, valid_from date, valid_to date, is_current boolean"

VERSIONS = [
    ("a1", 1, START, D(2025, 1, 1), False), ("a2", 1, D(2025, 1, 1), OPEN, True),      # share one day
    ("b1", 2, START, D(2025, 1, 1), False), ("b2", 2, D(2025, 1, 2), OPEN, True),      # adjacent: fine
    ("c1", 3, START, D(2025, 1, 1), True),                                             # current but closed
    ("d1", 4, START, None, True),                                                      # current, no end
    ("e1", 5, START, D(2025, 1, 1), False), ("e2", 5, D(2025, 1, 5), OPEN, True),      # gap of three days
    ("f1", 6, START, OPEN, True), ("f2", 6, D(2025, 1, 3), OPEN, True),                # two current, overlap
    ("g1", 7, START, D(2025, 1, 4), False), ("g2", 7, D(2025, 1, 5), D(2025, 1, 4), False),
    ("g3", 7, D(2025, 1, 5), OPEN, True),                                              # empty version: fine
    ("h1", 8, START, OPEN, True), ("h2", 8, D(2025, 1, 10), D(2025, 1, 3), False),     # empty inside another
    ("na", None, START, OPEN, True),
]


def dim(spark, rows=VERSIONS):
    return spark.createDataFrame(rows, DDL)


def test_overlaps(spark):
    found = {r.account_key for r in audits.overlapping_versions(dim(spark), "account_id", "account_key").collect()}
    assert found == {"a1", "a2", "f1", "f2", "h1", "h2"}


def brute_overlaps(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[1] is not None and a[1] == b[1] and a[0] != b[0] and a[2] <= b[3] and b[2] <= a[3]:
                out.add(a[0])
    return out


def test_overlaps_match_pairwise_check_on_random_versions(spark):
    rng = random.Random(11)
    rows = []
    for entity in range(60):
        for v in range(rng.randint(1, 5)):
            start = D(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
            end = start + dt.timedelta(days=rng.randint(-3, 10))
            rows.append((f"k{entity}-{v}", entity, start, end, False))
    found = {r.account_key for r in audits.overlapping_versions(dim(spark, rows), "account_id", "account_key").collect()}
    assert found == brute_overlaps(rows)


def test_open_ended(spark):
    found = {r.account_key for r in audits.current_not_open_ended(dim(spark)).collect()}
    assert found == {"c1", "d1"}


def test_gaps(spark):
    gaps = [tuple(r) for r in audits.version_gaps(dim(spark), "account_id", "account_key").collect()]
    assert gaps == [(5, D(2025, 1, 2), D(2025, 1, 4))]


def test_current_counts(spark):
    found = {(r.account_id, r.current_versions) for r in audits.current_version_counts(dim(spark), "account_id").collect()}
    assert found == {(6, 2)}


def test_primary_and_foreign_keys(spark):
    fact = spark.createDataFrame([("a1", 1), ("zz", 1), ("zz", 2), (None, 3)], "account_key string, n int")
    orphans = [tuple(r) for r in audits.check_foreign_key(fact, "account_key", dim(spark), "account_key").collect()]
    assert orphans == [("zz", 2)]
    dup = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z"), (None, "w")], "id int, v string")
    found = {(r.id, r.occurrences, r.distinct_rows) for r in audits.check_primary_key(dup, ["id"]).collect()}
    assert found == {(1, 2, 1), (2, 2, 2), (None, 1, 1)}


def test_changers_count_once_per_account(spark):
    from starloom.plans.facts import count_changers
    fact = spark.createDataFrame([("a", "p1"), ("a", "p2"), ("a", "p1"), ("b", "p1"), ("b", "p1")], "k string, p string")
    assert count_changers(fact, "k", "p").first().plan_changers == 1


def test_key_collisions_ignore_missing_keys(spark):
    # Made-up parts: ('1', '23') and ('12', '3') hash alike without a separator.
    rows = spark.createDataFrame([(1, "1", "23"), (12, "12", "3"), (5, None, "x"), (6, None, "y")],
                                 "id bigint, a string, b string")
    from starloom.functions.keys import surrogate_key
    keyed = rows.withColumn("k", surrogate_key(["a", "b"]))
    found = [(r.combinations, list(r.ids)) for r in audits.key_collisions(keyed, "k", ["a", "b"], "a").collect()]
    assert found == [(2, ["1", "12"])]


def test_repeated_key_is_no_second_version(spark):
    """Two rows of one key share days but are one version; another key makes an overlap."""
    rows = [(1, "a", "2025-01-01", "2025-01-31"), (1, "a", "2025-01-01", "2025-01-31"),
            (2, "b", "2025-01-01", "2025-01-31"), (2, "c", "2025-01-15", "2025-02-10")]
    dim = spark.createDataFrame(rows, "id int, k string, f string, t string").selectExpr(
        "id", "k", "date(f) AS valid_from", "date(t) AS valid_to")
    assert {r.k for r in audits.overlapping_versions(dim, "id", "k").collect()} == {"b", "c"}
