"""Hand-built content cases for the hybrid dimension; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import dimensions

CONTENT = ("content_id bigint, account_id bigint, title string, description string, content_type string, "
           "created_at timestamp_ntz, updated_at timestamp_ntz")
ATTR = "content_id bigint, attribute_name string, string_value string, decimal_value double, created_at timestamp_ntz"
T0 = dt.datetime(2024, 6, 1, 9)


def day(n, hour=10):
    return dt.datetime(2025, 1, n, hour)


def build(spark, hist, attrs, daily, daily_attrs):
    return dimensions.content_dimension(
        spark,
        spark.createDataFrame(hist, CONTENT),
        spark.createDataFrame(attrs, ATTR),
        spark.createDataFrame(daily, CONTENT + ", extract_date date"),
        spark.createDataFrame(daily_attrs, ATTR + ", extract_date date"),
    )[0]


def base_attrs(cid, category="música", minutes=30.0):
    return [(cid, "Categoría", category, None, T0), (cid, "Duración", None, minutes, T0)]


def versions(built, cid):
    return sorted((r for r in built.table.where(F.col("content_id") == cid).collect()), key=lambda r: r.valid_from)


def test_type1_change_rewrites_every_version(spark):
    hist = [(1, 7, "T", "d", "video", T0, T0)]
    daily = [(1, 7, None, None, "articulo", T0, day(2), dt.date(2025, 1, 2)),
             (1, 7, "T2", None, None, T0, day(5), dt.date(2025, 1, 5))]
    built = build(spark, hist, base_attrs(1), daily, [])
    vs = versions(built, 1)
    assert [v.content_type for v in vs] == ["video", "articulo"]
    assert all(v.title == "T2" and v.updated_at == day(5) for v in vs)
    assert vs[0].valid_to == dt.date(2025, 1, 1) and vs[1].valid_from == dt.date(2025, 1, 2)
    assert vs[1].created_at == T0


def test_type2_changes_on_two_days_give_adjacent_versions_and_distinct_keys(spark):
    hist = [(2, 7, "T", "d", "video", T0, T0)]
    daily = [(2, 7, None, None, "articulo", T0, day(2), dt.date(2025, 1, 2)),
             (2, 7, None, None, "video", T0, day(4), dt.date(2025, 1, 4)),
             (2, 7, None, None, "articulo", T0, day(6), dt.date(2025, 1, 6))]
    vs = versions(build(spark, hist, base_attrs(2), daily, []), 2)
    assert [(v.valid_from, v.valid_to, v.is_current) for v in vs] == [
        (dt.date(1900, 1, 1), dt.date(2025, 1, 1), False),
        (dt.date(2025, 1, 2), dt.date(2025, 1, 3), False),
        (dt.date(2025, 1, 4), dt.date(2025, 1, 5), False),
        (dt.date(2025, 1, 6), dt.date(9999, 12, 31), True),
    ]
    assert len({v.content_key for v in vs}) == 4


def test_attribute_changes_apply_even_when_a_value_decreases(spark):
    hist = [(3, 7, "T", "d", "video", T0, T0), (4, 7, "T", "d", "video", T0, T0)]
    attrs = base_attrs(3) + base_attrs(4, category=None)
    daily_attrs = [(3, "Categoría", "música", None, day(3), dt.date(2025, 1, 3)),
                   (3, "Duración", None, 20.0, day(3), dt.date(2025, 1, 3)),
                   (4, "Categoría", "música", None, day(3), dt.date(2025, 1, 3))]
    built = build(spark, hist, attrs, [], daily_attrs)
    three, four = versions(built, 3), versions(built, 4)
    assert [v.duration for v in three] == [30, 20] and three[1].updated_at == day(3)
    assert [v.category for v in four] == [None, "música"]


def test_attributes_of_an_unknown_content_are_quarantined(spark):
    daily_attrs = [(9, "Categoría", "arte", None, day(3), dt.date(2025, 1, 3))]
    built = build(spark, [(5, 7, "T", "d", "video", T0, T0)], base_attrs(5), [], daily_attrs)
    assert built.table.where(F.col("content_id") == 9).count() == 0
    reasons = {r.reason for r in built.quarantine.where(F.col("entity_id") == 9).collect()}
    assert reasons == {"missing_required"}


def test_new_content_and_backdated_change(spark):
    hist = [(6, 7, "T", "d", "video", T0, T0)]
    daily = [(8, 7, "N", None, "podcast", day(2, 8), day(2, 8), dt.date(2025, 1, 2)),
             (6, 7, None, None, "curso", T0, day(6), dt.date(2025, 1, 6)),
             (6, 7, None, None, "imagen", T0, day(4), dt.date(2025, 1, 7))]
    built = build(spark, hist, base_attrs(6), daily, [])
    new = versions(built, 8)
    assert [(v.valid_from, v.created_at, v.category) for v in new] == [(dt.date(2025, 1, 2), day(2, 8), None)]
    assert [v.content_type for v in versions(built, 6)] == ["video", "curso"]
    late = built.quarantine.where(F.col("entity_id") == 6).collect()
    assert [r.reason for r in late] == ["before_current_version"]
