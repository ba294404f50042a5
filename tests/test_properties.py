"""Property tests of the version comparison and the idempotent merge."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from versionwatch.functions.columns import below_version, client_name, version_part
from versionwatch.operators.merge import merge_inventory
from versionwatch.schemas import INVENTORY_COLUMNS, INVENTORY_SCHEMA

parts = st.integers(min_value=0, max_value=30)
triples = st.tuples(parts, parts, parts)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(triples, triples), min_size=30, max_size=60))
def test_below_version_is_tuple_order(spark, pairs):
    rows = [(*a, *b) for a, b in pairs]
    df = spark.createDataFrame(rows, "a long, b long, c long, x long, y long, z long")
    got = [r[0] for r in df.select(below_version("a", "b", "c", "x", "y", "z")).collect()]
    assert got == [a < b for a, b in pairs]


def test_version_parts_and_names(spark):
    # Made-up client ids and versions covering the odd forms logs contain.
    rows = [
        ("JDBC 3.13.9", "3.13.9", "JDBC", 3, 13, 9),
        ("JDBC  3.13.14", "03.13.014", "JDBC ", 3, 13, 14),
        ("Log4j 2.1", "2.1", "j", 2, 1, None),
        ("Go v1.6", "1.6.9-beta", None, 1, 6, None),
        ("C API 1.0.20240301120000", "1.0.20240301120000", "C API", 1, 0, 20240301120000),
        (None, "", None, None, None, None),
        ("CLI", "1.2.3.4", None, 1, 2, 3),
    ]
    df = spark.createDataFrame(
        rows, "cid string, v string, name string, a long, b long, c long"
    )
    out = df.select(
        client_name("cid").alias("n"), *[version_part("v", i).alias(f"p{i}") for i in (1, 2, 3)]
    ).collect()
    assert [tuple(r) for r in out] == [(r[2], r[3], r[4], r[5]) for r in rows]


keys = st.sampled_from(["a", "b", None])
inventory_rows = st.lists(
    st.tuples(keys, keys, keys, keys, keys, keys, st.integers(min_value=1, max_value=28)),
    min_size=1,
    max_size=12,
)


def _frame(spark, rows):
    full = [
        (cid, None, ver, dt.date(2024, 5, day), os_, tool, user, ip, None, None, None)
        for cid, ver, os_, tool, user, ip, day in rows
    ]
    return spark.createDataFrame(full, INVENTORY_SCHEMA)


def _unique_grain(rows):
    seen = {}
    for r in rows:
        key = r[:6]
        seen[key] = max(seen.get(key, r), r, key=lambda x: x[6])
    return list(seen.values())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(inventory_rows, inventory_rows, st.sampled_from([0, 1000]))
def test_idempotent_merge_twice_equals_once(spark, base, delta, limit):
    # limit 0 forces the shuffle joins, 1000 the broadcast ones.
    inv = _frame(spark, _unique_grain(base))
    dl = _frame(spark, _unique_grain(delta))
    once = merge_inventory(inv, dl, idempotent=True, broadcast_limit=limit).select(INVENTORY_COLUMNS)
    twice = merge_inventory(once, dl, idempotent=True, broadcast_limit=limit).select(INVENTORY_COLUMNS)
    rows_once = sorted(map(tuple, once.collect()), key=str)
    assert rows_once == sorted(map(tuple, twice.collect()), key=str)
    # Every stored row survives, never with an earlier date.
    merged = {tuple(r[c] for c in ("client_app_id", "app_version", "os", "tool", "user_name", "ip_address")): r.last_seen for r in once.collect()}
    for r in inv.collect():
        key = (r.client_app_id, r.app_version, r.os, r.tool, r.user_name, r.ip_address)
        assert merged[key] >= r.last_seen


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(inventory_rows, inventory_rows, st.sampled_from([0, 1000]))
def test_default_merge_counts_rows(spark, base, delta, limit):
    inv = _frame(spark, base)
    dl = _frame(spark, delta)
    merged = merge_inventory(inv, dl, idempotent=False, broadcast_limit=limit)
    actions = [r.last_action for r in merged.select("last_action").collect()]
    assert actions.count("kept") + actions.count("updated") == len(base)
    inserted = sum(
        1 for d in delta
        if not any(None not in (d[0], d[2], d[3], d[5]) and (d[0], d[2], d[3], d[5]) == (b[0], b[2], b[3], b[5]) for b in base)
    )
    assert actions.count("inserted") == inserted
    assert merged.filter(F.col("last_action") == "inserted").count() == inserted


def test_upgrade_events_across_days_match_brute_force(spark):
    import random

    from versionwatch.operators.usage import upgrade_events

    # Made-up sessions: one account owns most of them, versions move back and forth,
    # and some rows are repeated copies.
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        user = "HOT" if i % 5 else f"u{i % 7}"
        created = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 3000))
        version = rnd.choice(["1.0.0", "1.1.0", "1.1.0", "2.0"])
        row = (i, created, user, f"JDBC {version}", version)
        rows.append(row)
        if i % 37 == 0:
            rows.append(row)
    df = spark.createDataFrame(
        rows, "session_id long, created_on timestamp, user_name string, "
        "client_application_id string, client_application_version string"
    )
    expected = set()
    by_user: dict = {}
    for sid, created, user, _, version in sorted(set(rows), key=lambda r: (r[2], r[1], r[0])):
        prev = by_user.get(user)
        if prev is not None and prev != version:
            expected.add((sid, user, "JDBC", prev, version, created))
        by_user[user] = version
    reuse = "spark.sql.exchange.reuse"
    for value in ("true", "false"):
        spark.conf.set(reuse, value)
        got = {tuple(r) for r in upgrade_events(df).collect()}
        spark.conf.unset(reuse)
        assert got == expected, value


def test_merge_paths_agree(spark, data_dir):
    from versionwatch.operators.inventory import build_inventory, session_delta
    from versionwatch.plans.jobs import AuditInputs

    inputs = AuditInputs.read(spark, data_dir)
    inv = build_inventory(inputs.sessions, inputs.logins, "2024-06-02 01:00:00")
    dl = session_delta(inputs.sessions, inputs.logins, "2024-06-01 23:00:00", "2024-06-09 01:00:00")
    for idempotent in (False, True):
        shuffled = merge_inventory(inv, dl, idempotent, broadcast_limit=0).collect()
        broadcast = merge_inventory(inv, dl, idempotent, broadcast_limit=10**6).collect()
        assert sorted(map(tuple, shuffled), key=str) == sorted(map(tuple, broadcast), key=str)
