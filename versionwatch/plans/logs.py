"""Named queries over the raw logs and the deprecation history.

They read whole tables: no time window, sample or row cap unless the query's purpose
is one (a top list or a sample).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.operators import approx, campaign, followup, graph, logs, snapshots, usage
from versionwatch.plans import calendar as cal
from versionwatch.plans.jobs import weekly_dates
from versionwatch.session import new_run_dir
from versionwatch.sources.tables import scan_history, scan_logins, scan_sessions, scan_tracked_clients, scan_version_feed

LOGIN_FIELDS = ("event_id", "event_timestamp", "user_name", "client_ip", "reported_client_type", "is_success")
TREND_CLIENTS = ["JDBC", "ODBC", "Go"]


def _sessions(spark, data_dir, columns=None):
    return scan_sessions(spark, data_dir, columns)


def _logins(spark, data_dir, columns=LOGIN_FIELDS):
    return scan_logins(spark, data_dir, columns)


def history_latest_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history cleaned to one row per week and client."""
    return snapshots.latest_per_week(scan_history(spark, data_dir))


def deprecation_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated share of known rows per client and week."""
    return snapshots.deprecation_share(history_latest_per_week(spark, data_dir))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes since each client's previous snapshot."""
    return snapshots.week_over_week(history_latest_per_week(spark, data_dir))


def deprecation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the watched clients, unchanged."""
    return snapshots.trend(scan_history(spark, data_dir), TREND_CLIENTS)


def shared_ip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by several accounts."""
    return logs.shared_ip_users(_logins(spark, data_dir))


def login_failures_by_client_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins per day and client type."""
    return logs.login_failures_by_client_type(_logins(spark, data_dir))


def client_version_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, accounts, first and last use per client id."""
    return logs.client_version_distribution(_sessions(spark, data_dir))


def upgrade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version change per account and client."""
    return usage.upgrade_events(_sessions(spark, data_dir))


def latest_version_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent version per account and client."""
    return usage.latest_version_per_user(_sessions(spark, data_dir))


def session_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the session log."""
    return logs.session_log_quality(_sessions(spark, data_dir), _logins(spark, data_dir, ("event_id",)))


def unmatched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions the login join loses, with the reason."""
    return logs.unmatched_sessions(_sessions(spark, data_dir), _logins(spark, data_dir, ("event_id",)))


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids delivered more than once."""
    return logs.duplicate_sessions(_sessions(spark, data_dir, ["session_id"]))


def quarantine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log: clean distinct sessions to one table, the rest aside with a reason."""
    out = new_run_dir(spark, "quarantine")
    sessions = _sessions(spark, data_dir)
    logs.write_checked(sessions, out)
    schema = sessions.select("session_id", F.lit("").alias("reason"), F.lit("").alias("state")).schema
    return spark.read.schema(schema).parquet(out).filter("state = 'quarantined'").select("session_id", "reason")


def os_tool_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tools per operating system by sessions and accounts."""
    return logs.os_tool_matrix(_sessions(spark, data_dir))


def rolling_7day_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts per client over a trailing seven-day window."""
    return usage.rolling_distinct_users(_sessions(spark, data_dir), 7)


def user_client_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: sessions and the client names it uses."""
    return usage.user_client_matrix(_sessions(spark, data_dir))


def shared_ip_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked directly or transitively by a shared address."""
    return graph.linked_account_groups(_logins(spark, data_dir, ("user_name", "client_ip")))


def approx_distinct_users_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per client id."""
    return approx.approx_distinct_users_per_version(_sessions(spark, data_dir))


def approx_top_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used client ids, estimated in one pass."""
    return approx.approx_top_client_versions(_sessions(spark, data_dir), 20)


def approx_daily_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per day."""
    return approx.approx_daily_distinct_ips(_logins(spark, data_dir))


def approx_sessions_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of sessions per account for each client."""
    return approx.approx_sessions_per_user_quantiles(_sessions(spark, data_dir))


def sampled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few random sessions per client name, with their raw environment text."""
    return approx.sampled_sessions(_sessions(spark, data_dir), per_client=5)


def _with_catalog(report, spark: SparkSession, data_dir: str) -> DataFrame:
    return report(_sessions(spark, data_dir), scan_version_feed(spark, data_dir), scan_tracked_clients(spark, data_dir))


def upgrade_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that have to upgrade now, and to which version."""
    return _with_catalog(followup.upgrade_worklist, spark, data_dir)


def weekly_deprecated_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of versions that were deprecated at the time, per week and client."""
    return _with_catalog(followup.weekly_deprecated_usage, spark, data_dir)


def threshold_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was below each new end-of-support threshold, and when they left the old versions."""
    return _with_catalog(followup.threshold_followup, spark, data_dir)


def login_failures_by_client_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins by the client version each account had last used."""
    return followup.login_failures_by_client_version(_sessions(spark, data_dir), _logins(spark, data_dir))


def tool_upgrade_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order of upgrading tools that rids the most accounts of deprecated versions at each step."""
    return campaign.tool_upgrade_order(upgrade_worklist(spark, data_dir))


def rebuilt_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly trend that a fresh audit every Sunday would show, stored as a history table."""
    inputs = _sessions(spark, data_dir), scan_logins(spark, data_dir), scan_version_feed(spark, data_dir), scan_tracked_clients(spark, data_dir)
    path = new_run_dir(spark, "rebuilt-history") + "/history"
    campaign.rebuilt_history(*inputs, weekly_dates(cal.TREND_FROM, cal.BACKFILL_LAST_REFRESH_AT)).write.parquet(path)
    return spark.read.parquet(path)
