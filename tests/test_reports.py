"""Reports over the built model, checked against plain-Python versions of their rules."""

import math
from collections import Counter, defaultdict

import pytest

from starloom.plans import reports
from tests import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_top_publishers(spark, folder):
    fact = brute.fact_content_creation(folder)
    key_to_id = {r[0]: r[1] for r in brute.dim_account(folder) if r[1] is not None}
    counts = Counter((dk // 100, key_to_id[a]) for _, a, dk in fact if a != "NA")
    by_month = defaultdict(list)
    for (ym, acc), n in counts.items():
        by_month[ym].append((acc, n))
    expected = set()
    for ym, rows in by_month.items():
        for acc, n in rows:
            rank = 1 + sum(1 for _, m in rows if m > n)
            if rank <= 3:
                expected.add((ym, acc, n, rank))
    got = {tuple(r) for r in reports.top_publishers_by_month(spark, folder).collect()}
    assert got == expected


def test_contents_by_month_and_type(spark, folder):
    fact = brute.fact_content_creation(folder)
    types = {r[0]: r[4] for r in brute.dim_content(folder)}
    expected = Counter((dk // 100, types[c]) for c, _, dk in fact)
    got = {(r.year_month, r.content_type): r.contents for r in
           reports.contents_created_by_month_and_type(spark, folder).collect()}
    assert got == dict(expected)


def test_change_log(spark, folder):
    versions = defaultdict(list)
    for r in brute.dim_account(folder):
        if r[1] is not None:
            versions[r[1]].append(r)
    expected = set()
    for acc, vs in versions.items():
        for v in vs:
            if v[6] <= brute.WORLD_START:
                continue
            earlier = [w for w in vs if w[6] < v[6]]
            if earlier:
                old = max(earlier, key=lambda w: (w[6], w[7], w[0]))
                expected.add((v[0], acc, "update", v[6], old[2], old[3], v[2], v[3]))
            else:
                expected.add((v[0], acc, "insert", v[6], None, None, v[2], v[3]))
    assert {tuple(r) for r in reports.dimension_change_log(spark, folder).collect()} == expected


def test_duplicate_emails(spark, folder):
    owners = defaultdict(set)
    for r in brute.dim_account(folder):
        if r[1] is not None and r[8]:
            owners[r[3].strip().lower()].add(r[1])
    expected = {(e, len(ids), tuple(sorted(ids))) for e, ids in owners.items() if len(ids) > 1}
    got = {(r.email_normalized, r.accounts, tuple(r.account_ids)) for r in
           reports.duplicate_accounts_by_email(spark, folder).collect()}
    assert got == expected


def test_duration_by_category(spark, folder):
    groups = defaultdict(list)
    for r in brute.dim_content(folder):
        if r[1] is not None and r[11]:
            groups[r[5]].append(r[6])
    got = {r.category: r for r in reports.content_duration_by_category(spark, folder).collect()}
    assert set(got) == set(groups)
    for cat, durations in groups.items():
        known = [d for d in durations if d is not None]
        assert got[cat].contents == len(durations)
        assert got[cat].total_duration == (sum(known) if known else None)
        if known:
            assert math.isclose(got[cat].avg_duration, sum(known) / len(known))


def test_approximations_meet_their_bounds(spark, folder):
    rows = brute.rows(folder, "contents_historical") + brute.rows(folder, "contents_daily")
    months = defaultdict(set)
    for r in rows:
        if r["account_id"] is not None and r["created_at"] is not None:
            months[int(r["created_at"].strftime("%Y%m"))].add(r["account_id"])
    for r in reports.approx_distinct_publishers_by_month(spark, folder).collect():
        exact = len(months[r.year_month])
        assert (r.publishers_estimate == exact) if exact < 100 else abs(r.publishers_estimate - exact) <= 0.05 * exact

    per_account = Counter(r["account_id"] for r in rows if r["account_id"] is not None)
    n = sum(per_account.values())
    got = {r.account_id: r.contents_estimate for r in reports.approx_heavy_publishers(spark, folder).collect()}
    assert {a for a, f in per_account.items() if f >= 0.01 * n} <= set(got)
    assert all(per_account[a] >= 0.009 * n and abs(est - per_account[a]) <= 0.001 * n for a, est in got.items())

    durations = defaultdict(list)
    for r in brute.dim_content(folder):
        if r[1] is not None and r[11] and r[6] is not None:
            durations[r[4]].append(r[6])
    for r in reports.approx_duration_quantiles_by_type(spark, folder).collect():
        values = sorted(durations[r.content_type])
        assert r.contents == len(values)
        for q, got_value in ((0.5, r.p50), (0.9, r.p90)):
            target = values[math.ceil(q * len(values)) - 1]
            if len(values) < 100:
                assert got_value == target
            else:
                lo = values.index(got_value) + 1
                hi = len(values) - values[::-1].index(got_value)
                assert lo - 0.01 * len(values) <= q * len(values) <= hi + 0.01 * len(values)


def test_as_of_and_weekend_share(spark, folder):
    import datetime as dt
    day = dt.date(2025, 1, 10)
    expected = {r[1] for r in brute.dim_account(folder) if r[1] is not None and r[6] <= day <= r[7]}
    got = [r.account_id for r in reports.dim_account_as_of(spark, folder, day).collect()]
    assert sorted(got) == sorted(expected)
    shares = reports.weekend_content_share(spark, folder).collect()
    assert sum(r.contents for r in shares) == len(brute.fact_content_creation(folder))
    assert all(0 <= r.weekend_share <= 1 for r in shares)
