"""Named queries of the inventory jobs: bootstrap, rebuild and the weekly refresh.

Each query runs its job in a fresh state folder below the session's shared checkpoint
folder and returns what the job stored, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versionwatch.functions.calendar import date_text, hours_before_hour
from versionwatch.operators.followup import inventory_differences
from versionwatch.operators.inventory import build_inventory, delta_sessions, session_delta
from versionwatch.operators.merge import merge_counts
from versionwatch.operators.reports import new_client_versions as new_versions_report
from versionwatch.plans import calendar as cal
from versionwatch.plans.jobs import (
    AuditInputs,
    WeeklyRefresh,
    bootstrap,
    deprecated_users_by_week as weekly_deprecated_users,
    inventory_of,
    refresh,
    replay,
    run_log,
    write_dashboard,
)
from versionwatch.session import new_run_dir
from versionwatch.sources import state as st
from versionwatch.sources.tables import scan_history

DASHBOARD_CLIENTS = ("JDBC", "PythonConnector", "PHP")


def _bootstrapped(spark: SparkSession, data_dir: str, as_of=cal.AUDIT_AT, history=None):
    inputs = AuditInputs.read(spark, data_dir)
    state = new_run_dir(spark, "state") + "/bootstrap"
    bootstrap(inputs, state, as_of, history=history)
    return inputs, state


def bootstrap_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """First build of the inventory: who used which client version, tool, OS and IP."""
    _, state = _bootstrapped(spark, data_dir)
    return inventory_of(spark, state)


def bootstrap_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second bootstrap a week later leaves inventory and checkpoint alone."""
    inputs, state = _bootstrapped(spark, data_dir)
    bootstrap(inputs, state, cal.NEXT_REFRESH_AT)
    return inventory_of(spark, state)


def rebuild_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the inventory at a later date, replacing the stored one."""
    inputs, state = _bootstrapped(spark, data_dir)
    bootstrap(inputs, state, cal.NEXT_REFRESH_AT, rebuild=True)
    return inventory_of(spark, state)


def _refreshed(spark, data_dir, as_of=cal.NEXT_REFRESH_AT, idempotent=False, history=None):
    inputs, state = _bootstrapped(spark, data_dir, history=history)
    nxt = state.rsplit("/", 1)[0] + "/refresh"
    result = refresh(inputs, state, nxt, as_of, idempotent)
    return nxt, result


def refresh_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory after the weekly refresh, with the long-standing merge rules."""
    nxt, _ = _refreshed(spark, data_dir)
    return inventory_of(spark, nxt)


def refresh_inventory_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory after the repaired, repeatable refresh."""
    nxt, _ = _refreshed(spark, data_dir, idempotent=True)
    return inventory_of(spark, nxt)


def refresh_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set the weekly refresh merges (checkpoint at the bootstrap time)."""
    inputs = AuditInputs.read(spark, data_dir)
    start = hours_before_hour(cal.AUDIT_AT, 2)
    return session_delta(inputs.sessions, inputs.logins, start, cal.NEXT_REFRESH_AT)


def refresh_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rows the weekly refresh appends, the doubled snapshot included."""
    nxt, _ = _refreshed(spark, data_dir)
    return st.read_state(spark, nxt, "history_added")


def refresh_history_rows_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single zero-filled snapshot of the repaired refresh over the stored history."""
    history = scan_history(spark, data_dir)
    nxt, _ = _refreshed(spark, data_dir, idempotent=True, history=history)
    return st.read_state(spark, nxt, "history_added")


def refresh_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted and updated by the weekly refresh, with the summary message."""
    nxt, _ = _refreshed(spark, data_dir)
    return merge_counts(st.read_merged(spark, nxt))


def refresh_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration after the weekly refresh."""
    nxt, _ = _refreshed(spark, data_dir)
    return st.read_state(spark, nxt, "config")


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh interrupted after writing its inventory, then run again, as one run."""
    inputs, state = _bootstrapped(spark, data_dir)
    nxt = state.rsplit("/", 1)[0] + "/refresh"
    first = WeeklyRefresh(inputs, state, nxt, cal.NEXT_REFRESH_AT)
    first.copy_dimensions()
    first.write_delta()
    first.write_inventory()
    refresh(inputs, state, nxt, cal.NEXT_REFRESH_AT)
    return inventory_of(spark, nxt)


def manual_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh run by hand mid-week: no snapshot is due."""
    nxt, _ = _refreshed(spark, data_dir, as_of=cal.MIDWEEK_REFRESH_AT)
    return inventory_of(spark, nxt)


def new_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids first seen in the weekly refresh's change set."""
    inputs = AuditInputs.read(spark, data_dir)
    inventory = build_inventory(inputs.sessions, inputs.logins, cal.AUDIT_AT)
    start = hours_before_hour(cal.AUDIT_AT, 2)
    sessions = delta_sessions(inputs.sessions, inputs.logins, start, cal.NEXT_REFRESH_AT)
    return new_versions_report(sessions, inventory)


def weekly_refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole period: bootstrap early, then every weekly refresh in order."""
    inputs = AuditInputs.read(spark, data_dir)
    root = new_run_dir(spark, "backfill")
    final = replay(inputs, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
    return inventory_of(spark, final)


def deprecated_users_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a deprecated client version in each weekly state of the backfill."""
    root = new_run_dir(spark, "backfill")
    replay(AuditInputs.read(spark, data_dir), root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
    return weekly_deprecated_users(spark, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of a backfill that stopped within a week and was started again."""
    inputs = AuditInputs.read(spark, data_dir)
    root = new_run_dir(spark, "backfill")
    complete = replay(inputs, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_COMPLETE_AT)
    stopped = WeeklyRefresh(inputs, complete, f"{root}/{date_text(cal.BACKFILL_STOPPED_AT)}", cal.BACKFILL_STOPPED_AT)
    stopped.copy_dimensions()
    stopped.write_delta()
    stopped.write_inventory()
    final = replay(inputs, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
    return st.read_state(spark, final, "history")


def client_dashboard(spark: SparkSession, data_dir: str, names=DASHBOARD_CLIENTS, deprecated_only: bool = False) -> DataFrame:
    """The dashboard of chosen clients after the weekly refresh; returns its detail report."""
    state, _ = _refreshed(spark, data_dir, history=scan_history(spark, data_dir))
    out = new_run_dir(spark, "dashboard")
    write_dashboard(spark, state, out, cal.NEXT_REFRESH_AT, names, deprecated_only)
    return spark.read.parquet(f"{out}/report")


def reconcile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the weekly merge lost, kept or misdated, compared with an inventory built from scratch."""
    inputs = AuditInputs.read(spark, data_dir)
    rebuilt = build_inventory(inputs.sessions, inputs.logins, cal.NEXT_REFRESH_AT)
    return inventory_differences(refresh_inventory(spark, data_dir), rebuilt)


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill audit trail: per weekly run, rows inserted and updated, history rows
    appended and the checkpoint left behind."""
    inputs = AuditInputs.read(spark, data_dir)
    root = new_run_dir(spark, "backfill")
    replay(inputs, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
    return run_log(spark, root, cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
