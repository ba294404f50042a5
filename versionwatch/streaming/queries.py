"""Named streaming queries: each runs its stream until caught up and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versionwatch.functions.calendar import hours_before_hour
from versionwatch.operators.catalog import load_version_catalog, version_policy
from versionwatch.plans import calendar as cal
from versionwatch.plans.jobs import AuditInputs, bootstrap, inventory_of, policy_of, weekly_dates
from versionwatch.session import checkpointed, new_run_dir
from versionwatch.sources.tables import scan_logins, scan_tracked_clients, scan_version_feed
from versionwatch.streaming import monitors
from versionwatch.streaming.cases import CaseStream
from versionwatch.streaming.inventory import InventoryStream
from versionwatch.streaming.sources import session_table_stream


def _caught_up(spark: SparkSession, data_dir: str) -> tuple[InventoryStream, DataFrame, DataFrame]:
    """The streaming inventory after all sessions, with the bootstrap inventory and policy it started from."""
    inputs = AuditInputs.read(spark, data_dir)
    root = new_run_dir(spark, "stream-inventory")
    bootstrap(inputs, f"{root}/state", cal.AUDIT_AT)
    # The login log is read again for every micro-batch, so late logins are seen.
    job = InventoryStream(
        spark, lambda: scan_logins(spark, data_dir), root, since=hours_before_hour(cal.AUDIT_AT, 2)
    )
    job.run_until_caught_up(session_table_stream(spark, data_dir))
    return job, inventory_of(spark, f"{root}/state"), policy_of(spark, f"{root}/state")


def stream_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold streamed sessions into the bootstrap inventory with the idempotent merge."""
    job, base, _ = _caught_up(spark, data_dir)
    return job.compact(base)


def stream_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly deprecation history kept by the streaming inventory, late sessions included."""
    job, base, policy = _caught_up(spark, data_dir)
    job.compact(base)
    return job.write_history(base, policy, weekly_dates(cal.NEXT_REFRESH_AT, cal.BACKFILL_LAST_REFRESH_AT))


def stream_daily_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and accounts per day and client name, kept by a stateful stream."""
    root = new_run_dir(spark, "stream-daily")
    monitors.run_daily_client_counts(session_table_stream(spark, data_dir), root)
    return monitors.daily_client_counts(spark, root)


def stream_session_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed session with its login's IP address."""
    root = new_run_dir(spark, "stream-ips")
    logins = scan_logins(spark, data_dir)
    monitors.run_session_ips(session_table_stream(spark, data_dir), logins, root)
    return spark.read.parquet(f"{root}/output")


def stream_deprecated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per account and client version seen on a deprecated version."""
    root = new_run_dir(spark, "stream-alerts")
    catalog = load_version_catalog(scan_version_feed(spark, data_dir), cal.AUDIT_AT)
    policy = checkpointed(version_policy(catalog, scan_tracked_clients(spark, data_dir)))
    monitors.run_deprecated_alerts(session_table_stream(spark, data_dir), policy, root)
    return monitors.deprecated_alerts(spark, root)


def stream_upgrade_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """A case for every installation that fell below its end-of-support threshold."""
    job = CaseStream(spark, new_run_dir(spark, "stream-cases"))
    job.run_until_caught_up(session_table_stream(spark, data_dir))
    return job.write_cases(scan_version_feed(spark, data_dir), scan_tracked_clients(spark, data_dir))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sessions of the stream with their reason."""
    root = new_run_dir(spark, "stream-quarantine")
    monitors.run_quarantine(session_table_stream(spark, data_dir), root)
    return monitors.quarantined(spark, root)
