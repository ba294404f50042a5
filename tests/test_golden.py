"""Golden cases worked out by hand: grading, bootstrap, refresh in both modes, gates."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import SLOTS, environment, ts, write_inputs
from versionwatch.functions.columns import keeps_client, with_client_fields
from versionwatch.operators.catalog import load_version_catalog, version_policy
from versionwatch.operators.grading import classify
from versionwatch.operators.snapshots import due_snapshots
from versionwatch.plans.jobs import AuditInputs, bootstrap, inventory_of, refresh
from versionwatch.sources import state as st

T0 = "2024-05-19 01:00:00"
T1 = "2024-05-26 01:00:00"

# slot -> (is_unknown_driver, is_deprecated); slots 12 and 13 are console/REST traffic.
EXPECTED_GRADES = {
    0: (False, True), 1: (False, False), 2: (False, True), 3: (False, True), 4: (False, False),
    5: (False, True), 6: (False, False), 7: (True, False), 8: (True, False), 9: (True, False),
    10: (True, False), 11: (False, None), 14: (True, False), 15: (True, False),
}

# Twelve sessions (login id, created_on, slot, OS, tool, user, client IP or None for no login).
SESSIONS = [
    (1, "2024-01-31 23:59:59", 2, "Linux", "etl", "u0", "10.0.0.9"),
    (2, "2024-02-01 00:00:00", 6, "Linux", "etl", "u1", "10.0.0.1"),
    (3, "2024-05-10 09:00:00", 0, "Linux", "etl", "u2", "10.0.0.2"),
    (4, "2024-05-01 09:00:00", 0, "Linux", "etl", "u2", "10.0.0.3"),
    (5, "2024-05-11 09:00:00", 4, "Linux", "etl", "u3", "10.0.0.4"),
    (6, "2024-05-12 09:00:00", 4, "Linux", "etl", "u3", None),
    (7, "2024-05-12 10:00:00", 2, "Linux", None, "u4", "10.0.0.5"),
    (8, "2024-05-18 22:59:59", 10, "Linux", "etl", "u5", "10.0.0.6"),
    (9, "2024-05-18 23:00:00", 1, None, "etl", "u6", "10.0.0.7"),
    (10, "2024-05-20 09:00:00", 0, "Linux", "etl", "u7", "10.0.0.3"),
    (11, "2024-05-21 09:00:00", 0, "Linux", "etl", "u2", "10.0.0.8"),
    (12, "2024-05-22 09:00:00", 12, "Linux", "etl", "u8", "10.0.0.9"),
]


def _inputs(spark, folder, until):
    sessions, logins = [], []
    for login, created, slot, os_name, tool, user, ip in SESSIONS:
        if ts(created) >= ts(until):
            continue
        cid, version = SLOTS[slot]
        sessions.append((100 + login, ts(created), user, login, cid, version, environment(os_name, tool)))
        if ip is not None:
            logins.append((login, ts(created), user, ip, "JDBC_DRIVER", "YES"))
    write_inputs(spark, folder, sessions, logins)
    return AuditInputs.read(spark, folder)


def _rows(df):
    return sorted(
        (r["client_app_id"], r["user_name"], r["ip_address"], r["last_seen"].isoformat()) for r in df.collect()
    )


def test_grading_cases(spark):
    folder = tempfile.mkdtemp(prefix="grading-")
    write_inputs(spark, folder, [], [])
    inputs = AuditInputs.read(spark, folder)
    policy = version_policy(load_version_catalog(inputs.feed, T0), inputs.tracked)
    rows = [(slot, cid, ver, "Linux", "etl") for slot, (cid, ver) in SLOTS.items()]
    df = spark.createDataFrame(rows, "slot int, client_app_id string, app_version string, os string, tool string")
    kept = df.filter(keeps_client("client_app_id", "tool"))
    assert sorted(r.slot for r in kept.collect()) == sorted(EXPECTED_GRADES)
    inventory = with_client_fields(kept, "client_app_id", "app_version").withColumns(
        {"last_seen": F.lit(None).cast("date"), "user_name": F.col("slot").cast("string"), "ip_address": F.lit("ip")}
    )
    graded = {
        int(r.user_name): (r.is_unknown_driver, r.is_deprecated) for r in classify(inventory, policy).collect()
    }
    assert graded == EXPECTED_GRADES


def test_bootstrap_then_refresh(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    state = folder + "/state0"
    inputs = _inputs(spark, folder + "/at-t0", T0)
    assert bootstrap(inputs, state, T0)
    assert _rows(inventory_of(spark, state)) == [
        ("Go 1.7.0", "u1", "10.0.0.1", "2024-02-01"),
        ("JDBC 3.13.14", "u6", "10.0.0.7", "2024-05-18"),
        ("JDBC 3.13.9", "u2", "10.0.0.3", "2024-05-10"),
        ("Mystery 1.0.0", "u5", "10.0.0.6", "2024-05-18"),
    ]
    config = {r.conf_name: (r.conf_value, r.last_updated_date) for r in st.read_state(spark, state, "config").collect()}
    assert config["sessions_last_update"] == ("2024-05-19 01:00:00.000", dt.date(2024, 5, 19))

    later = _inputs(spark, folder + "/at-t1", T1)
    result = refresh(later, state, folder + "/default", T1)
    assert (result.rows_inserted, result.rows_updated, result.gap) == (2, 1, 7)
    assert _rows(inventory_of(spark, folder + "/default")) == [
        ("Go 1.7.0", "u1", "10.0.0.1", "2024-02-01"),
        ("JDBC 3.13.14", "u6", "10.0.0.7", "2024-05-18"),
        ("JDBC 3.13.14", "u6", "10.0.0.7", "2024-05-18"),
        ("JDBC 3.13.9", "u2", "10.0.0.3", "2024-05-20"),
        ("JDBC 3.13.9", "u2", "10.0.0.8", "2024-05-21"),
        ("Mystery 1.0.0", "u5", "10.0.0.6", "2024-05-18"),
    ]
    added = sorted(
        ((r.client_name, r.deprecated_count, r.supported_count)
         for r in st.read_state(spark, folder + "/default", "history_added").collect()),
        key=str,
    )
    assert added == sorted([("JDBC", 2, 2), ("Go", None, 1), ("JDBC", 2, 2), ("Go", 0, 1)], key=str)
    config = {r.conf_name: r.conf_value for r in st.read_state(spark, folder + "/default", "config").collect()}
    assert config["sessions_last_update"] == "2024-05-26"
    # The old state folder is untouched.
    assert len(_rows(inventory_of(spark, state))) == 4

    result = refresh(later, state, folder + "/repaired", T1, idempotent=True)
    assert (result.rows_inserted, result.rows_updated) == (2, 1)
    assert _rows(inventory_of(spark, folder + "/repaired")) == [
        ("Go 1.7.0", "u1", "10.0.0.1", "2024-02-01"),
        ("JDBC 3.13.14", "u6", "10.0.0.7", "2024-05-18"),
        ("JDBC 3.13.9", "u2", "10.0.0.3", "2024-05-10"),
        ("JDBC 3.13.9", "u2", "10.0.0.8", "2024-05-21"),
        ("JDBC 3.13.9", "u7", "10.0.0.3", "2024-05-20"),
        ("Mystery 1.0.0", "u5", "10.0.0.6", "2024-05-18"),
    ]
    added = sorted(
        (r.client_name, r.deprecated_count, r.supported_count)
        for r in st.read_state(spark, folder + "/repaired", "history_added").collect()
    )
    assert added == [("Go", 0, 1), ("JDBC", 3, 1)]

    # Repeating the repaired refresh on its own output changes no row.
    again = refresh(later, folder + "/repaired", folder + "/repaired-again", T1, idempotent=True)
    assert again.rows_inserted == 0
    assert _rows(inventory_of(spark, folder + "/repaired-again")) == _rows(inventory_of(spark, folder + "/repaired"))


def test_bootstrap_twice_keeps_inventory_and_checkpoint(spark):
    folder = tempfile.mkdtemp(prefix="rerun-")
    inputs = _inputs(spark, folder + "/in", T1)
    assert bootstrap(inputs, folder + "/state", T0)
    before = _rows(inventory_of(spark, folder + "/state"))
    assert not bootstrap(inputs, folder + "/state", T1)
    assert _rows(inventory_of(spark, folder + "/state")) == before
    config = {r.conf_name: r.conf_value for r in st.read_state(spark, folder + "/state", "config").collect()}
    assert config["sessions_last_update"] == "2024-05-19 01:00:00.000"
    catalog_dates = {r.eol_date for r in st.read_state(spark, folder + "/state", "catalog").collect()}
    assert catalog_dates == {dt.date(2024, 5, 26)}


def test_refresh_fails_without_checkpoint(spark):
    folder = tempfile.mkdtemp(prefix="nockpt-")
    inputs = _inputs(spark, folder + "/in", T0)
    bootstrap(inputs, folder + "/state", T0)
    broken = spark.createDataFrame([("sessions_last_update", "soon", None)], "conf_name string, conf_value string, last_updated_date date")
    st.replace_table(broken, folder + "/state", "config")
    with pytest.raises(ValueError):
        refresh(inputs, folder + "/state", folder + "/next", T1)


@pytest.mark.parametrize(
    "gap,changes,nullable,zero_filled",
    [(5, 0, False, False), (5, 2, False, False), (6, 1, True, False), (6, 2, True, False),
     (7, 1, True, False), (7, 2, True, True)],
)
def test_snapshot_gates(spark, gap, changes, nullable, zero_filled):
    classified = spark.createDataFrame(
        [("JDBC", "3.13.9", False, True)], "app_name string, app_version string, is_unknown_driver boolean, is_deprecated boolean"
    )
    rows = due_snapshots(classified, "2024-06-09", gap, changes)
    got = [] if rows is None else sorted(((r.deprecated_count, r.supported_count) for r in rows.collect()), key=str)
    expected = ([(1, None)] if nullable else []) + ([(1, 0)] if zero_filled else [])
    assert got == sorted(expected, key=str)


def test_only_whole_json_objects_count(spark):
    """Made-up environment texts, most of them deliberately malformed."""
    from versionwatch.functions.columns import environment, is_json_object

    texts = {
        '{"OS":"L","APPLICATION":"t"}': ("L", "t"), ' {"OS":"L"} ': ("L", None), "{}": (None, None),
        "{'OS':'L'}": False, '{"OS":"L"} garbage': False, '{"OS":"L"}{"OS":"M"}': False, '{"OS":"L"},{"OS":"M"}': False,
        '{"OS":"L"': False, '["a"]': False, "null": False, "": False, None: False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", is_json_object("t").alias("ok"), environment("t").alias("e")).collect():
        assert r.ok == (texts[r.t] is not False), r.t
        assert (r.e.OS, r.e.APPLICATION) == texts[r.t] if r.ok else r.e is None or (r.e.OS, r.e.APPLICATION) == (None, None), r.t


@pytest.mark.parametrize("value, date", [
    ("2024-06-02", "2024-06-02"), ("2024-06-02 01:30:00", "2024-06-02"), ("2024", None), ("12:30", None), ("soon", None), (None, None),
])
def test_checkpoint_needs_a_full_date(spark, value, date):
    from versionwatch.operators.config import last_refresh_date, read_checkpoint

    config = spark.createDataFrame([("sessions_last_update", value, None)], "conf_name string, conf_value string, last_updated_date date")
    assert last_refresh_date(config).first()[0] == date
    assert (read_checkpoint(config) is None) == (date is None)


def test_seed_tracked_clients(spark):
    from versionwatch.sources.tables import seed_tracked_clients

    rows = seed_tracked_clients(spark).collect()
    assert len(rows) == 16 and sum(r.is_supported for r in rows) == 10


def test_unknown_rows_are_never_deprecated(spark, data_dir):
    from versionwatch.plans.grading import classify_inventory

    df = classify_inventory(spark, data_dir)
    bad = df.filter("is_unknown_driver AND (is_deprecated IS NULL OR is_deprecated)").count()
    assert bad == 0
    assert df.filter("is_unknown_driver IS NULL").count() == 0


def test_published_views_scan_by_name(spark, data_dir):
    from versionwatch.plans.views import VIEWS, register_audit_views

    listed = {r.view_name: r.row_count for r in register_audit_views(spark, data_dir).collect()}
    assert set(listed) == set(VIEWS)
    assert spark.sql("SELECT count(*) FROM audit_classified").first()[0] == listed["audit_inventory"]
