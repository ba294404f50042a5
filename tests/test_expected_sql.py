"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck
from versionwatch.plans import grading, inventory, logs
from versionwatch.plans import expected_sql as ref
from versionwatch.streaming import queries as streams

CASES = {
    "bootstrap_inventory": inventory.bootstrap_inventory,
    "bootstrap_rerun": inventory.bootstrap_rerun,
    "rebuild_inventory": inventory.rebuild_inventory,
    "classify_inventory": grading.classify_inventory,
    "load_version_catalog": grading.load_version_catalog,
    "version_policy": grading.version_policy,
    "graded_client_names": grading.graded_client_names,
    "catalog_is_stale": grading.catalog_is_stale,
    "last_refresh_date": grading.last_refresh_date,
    "history_latest_per_week": logs.history_latest_per_week,
    "deprecation_share_trend": logs.deprecation_share_trend,
    "week_over_week_change": logs.week_over_week_change,
    "catalog_history": grading.catalog_history,
    "catalog_threshold_changes": grading.catalog_threshold_changes,
    "regrade_between_catalogs": grading.regrade_between_catalogs,
    "vanished_client_versions": grading.vanished_client_versions,
    "shared_ip_users": logs.shared_ip_users,
    "login_failures_by_client_type": logs.login_failures_by_client_type,
    "client_version_distribution": logs.client_version_distribution,
    "upgrade_events": logs.upgrade_events,
    "latest_version_per_user": logs.latest_version_per_user,
    "session_log_quality": logs.session_log_quality,
    "unmatched_sessions": logs.unmatched_sessions,
    "duplicate_sessions": logs.duplicate_sessions,
    "quarantine_sessions": logs.quarantine_sessions,
    "merge_key_conflicts": grading.merge_key_conflicts,
    "os_tool_matrix": logs.os_tool_matrix,
    "rolling_7day_users": logs.rolling_7day_users,
    "user_client_matrix": logs.user_client_matrix,
    "refresh_inventory": inventory.refresh_inventory,
    "refresh_inventory_idempotent": inventory.refresh_inventory_idempotent,
    "refresh_delta": inventory.refresh_delta,
    "refresh_history_rows": inventory.refresh_history_rows,
    "refresh_history_rows_idempotent": inventory.refresh_history_rows_idempotent,
    "refresh_merge_counts": inventory.refresh_merge_counts,
    "refresh_checkpoint": inventory.refresh_checkpoint,
    "refresh_restart": inventory.refresh_restart,
    "manual_refresh": inventory.manual_refresh,
    "new_client_versions": inventory.new_client_versions,
    "session_report": grading.session_report,
    "deprecated_session_report": grading.deprecated_session_report,
    "recent_version_counts": grading.recent_version_counts,
    "daily_client_totals": grading.daily_client_totals,
    "deprecation_trend": logs.deprecation_trend,
    "support_tier": grading.support_tier,
    "deprecated_users": grading.deprecated_users,
    "deprecated_by_tool": grading.deprecated_by_tool,
    "deprecated_by_os": grading.deprecated_by_os,
    "deprecated_ip_addresses": grading.deprecated_ip_addresses,
    "top_deprecated_versions": grading.top_deprecated_versions,
    "stream_inventory": streams.stream_inventory,
    "stream_daily_client_counts": streams.stream_daily_client_counts,
    "stream_session_ips": streams.stream_session_ips,
    "stream_deprecated_alerts": streams.stream_deprecated_alerts,
    "stream_quarantine": streams.stream_quarantine,
    "stream_weekly_history": streams.stream_weekly_history,
    "shared_ip_user_groups": logs.shared_ip_user_groups,
    "login_failures_by_client_version": logs.login_failures_by_client_version,
    "upgrade_worklist": logs.upgrade_worklist,
    "weekly_deprecated_usage": logs.weekly_deprecated_usage,
    "threshold_followup": logs.threshold_followup,
    "reconcile_inventory": inventory.reconcile_inventory,
    "client_dashboard": inventory.client_dashboard,
    "hidden_deprecated_use": grading.hidden_deprecated_use,
    "rebuilt_weekly_history": logs.rebuilt_weekly_history,
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, con, name):
    sql = getattr(ref, name.upper() + "_SQL")
    problem = diff(CASES[name](spark, data_dir), con, sql)
    assert not problem, f"{name}: {problem}"
