"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from tests.compare import duck
from versionwatch.plans import logs


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


def test_distinct_users_within_five_percent(spark, data_dir, con):
    got = {r[0]: r[1] for r in logs.approx_distinct_users_per_version(spark, data_dir).collect()}
    exact = dict(con.sql(
        "SELECT client_application_id, count(DISTINCT user_name) FROM sessions "
        "WHERE client_application_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_daily_distinct_ips_within_five_percent(spark, data_dir, con):
    got = {r[0]: r[1] for r in logs.approx_daily_distinct_ips(spark, data_dir).collect()}
    exact = dict(con.sql(
        "SELECT CAST(timezone('UTC', event_timestamp) AS DATE), count(DISTINCT client_ip) FROM logins GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_top_client_versions(spark, data_dir, con):
    got = {r[0]: r[1] for r in logs.approx_top_client_versions(spark, data_dir).collect()}
    exact = dict(con.sql(
        "SELECT client_application_id, count(DISTINCT session_id) FROM sessions "
        "WHERE client_application_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for key, value in got.items():
        assert abs(value - exact[key]) <= 0.005 * total, key
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[min(20, len(ranked)) - 1]
    for key, n in exact.items():
        if n > twentieth + 0.01 * total:
            assert key in got, key


def test_sessions_per_user_quantiles(spark, data_dir, con):
    got = {r[0]: (r[1], r[2], r[3]) for r in logs.approx_sessions_per_user_quantiles(spark, data_dir).collect()}
    rows = con.sql(
        "SELECT NULLIF(regexp_extract(client_application_id, '(\\D+)\\s\\d+', 1), '') AS app, user_name, "
        "count(DISTINCT session_id) FROM sessions GROUP BY 1, 2 HAVING app IS NOT NULL"
    ).fetchall()
    per_app: dict[str, list[int]] = {}
    for app, _, c in rows:
        per_app.setdefault(app, []).append(c)
    assert set(got) == set(per_app)
    for app, counts in per_app.items():
        counts.sort()
        n = len(counts)
        for q, value in zip((0.5, 0.9, 0.99), got[app]):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, c in enumerate(counts) if c == value]
            assert positions and min(abs(p - target) for p in positions) <= slack, (app, q)


def test_sampled_sessions_are_a_per_client_sample(spark, data_dir, con):
    rows = logs.sampled_sessions(spark, data_dir).collect()
    per_app: dict = {}
    for r in rows:
        per_app.setdefault(r.app_name, []).append(r.session_id)
    sizes = dict(con.sql(
        "SELECT NULLIF(regexp_extract(client_application_id, '(\\D+)\\s\\d+', 1), ''), count(DISTINCT session_id) "
        "FROM sessions GROUP BY 1"
    ).fetchall())
    assert set(per_app) == set(sizes)
    for app, ids in per_app.items():
        assert len(ids) == len(set(ids)) == min(5, sizes[app])
    again = {(r.app_name, r.session_id) for r in logs.sampled_sessions(spark, data_dir).collect()}
    assert again == {(r.app_name, r.session_id) for r in rows}
