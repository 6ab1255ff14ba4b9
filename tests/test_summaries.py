"""The creation cube, feed profiles and the repaired creation fact, against plain versions over rows made up for the test."""

import datetime as dt
import random

from starloom.plans import profiles


def test_profile_counts_every_column_of_every_batch(spark):
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    at = dt.datetime(2024, 5, 6, 7, 8, 9)
    long = "x" * 100
    whole = spark.createDataFrame(
        [(9, "b", at, 2.5), (10, "B", at.replace(microsecond=500000), -0.25), (10, None, None, None), (10, long, at, 3.5), (10, long + "y", at, 3.5)],
        "id bigint, name string, at timestamp_ntz, minutes double")
    daily = spark.createDataFrame([(1, day), (1, day), (None, day)], "id bigint, extract_date date")
    absent = spark.createDataFrame([("é", other)], "name string, extract_date date")
    empty = whole.where("false").select("id")
    rows = profiles.profile({"whole": whole, "empty": empty}, {"daily": daily, "absent": absent}).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(found) and found == {
        ("whole", None, "id"): (5, 0, 2, "9", "10"),
        ("whole", None, "name"): (5, 1, 4, "B", long + "y"),
        ("whole", None, "at"): (5, 1, 2, "2024-05-06 07:08:09", "2024-05-06 07:08:09.500000"),
        ("whole", None, "minutes"): (5, 1, 3, "0", "4"),
        ("empty", None, "id"): (0, 0, 0, None, None),
        ("daily", day, "id"): (3, 1, 1, "1", "1"),
        ("daily", other, "id"): (0, 0, 0, None, None),
        ("absent", day, "name"): (0, 0, 0, None, None),
        ("absent", other, "name"): (1, 0, 1, "é", "é"),
    }
