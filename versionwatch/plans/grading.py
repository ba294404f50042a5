"""Named queries over the catalog, the policy and the graded inventory.

The inventory is the bootstrap inventory at the audit date, computed lazily from the
logs: these reports store nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versionwatch.functions.calendar import months_back
from versionwatch.operators import catalog as cat
from versionwatch.operators import campaign, grading, reports
from versionwatch.operators.config import last_refresh_date as checkpoint_date
from versionwatch.operators.inventory import build_inventory
from versionwatch.plans import calendar as cal
from versionwatch.sources.tables import (
    scan_config,
    scan_logins,
    scan_sessions,
    scan_tracked_clients,
    scan_version_feed,
)

WATCHED_CLIENTS = ["JDBC", "ODBC", "Go"]


def audit_policy(spark: SparkSession, data_dir: str, as_of=cal.AUDIT_AT) -> DataFrame:
    """The version policy loaded at ``as_of`` from the stored feed and tracked clients."""
    catalog = cat.load_version_catalog(scan_version_feed(spark, data_dir), as_of)
    return cat.version_policy(catalog, scan_tracked_clients(spark, data_dir))


def audit_inventory(spark: SparkSession, data_dir: str, as_of=cal.AUDIT_AT) -> DataFrame:
    """The bootstrap inventory at ``as_of``, computed lazily from the logs."""
    return build_inventory(scan_sessions(spark, data_dir), scan_logins(spark, data_dir), as_of)


def audit_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory at the audit date graded against the policy loaded then."""
    return grading.classify(audit_inventory(spark, data_dir), audit_policy(spark, data_dir))


def load_version_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog loaded at the audit date from the latest parsable feed download."""
    return cat.load_version_catalog(scan_version_feed(spark, data_dir), cal.AUDIT_AT)


def version_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog joined to tracked clients, threshold split into integer parts."""
    return audit_policy(spark, data_dir)


def graded_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client names the audit grades, for the reports' name filter."""
    return cat.graded_client_names(audit_policy(spark, data_dir))


def catalog_is_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the catalog loaded at the audit date is older than a check a week later."""
    return cat.catalog_is_stale(audit_policy(spark, data_dir), cal.NEXT_REFRESH_AT)


def last_refresh_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of the refresh checkpoint, as text."""
    return checkpoint_date(scan_config(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable download of the version feed, flattened."""
    return cat.catalog_history(scan_version_feed(spark, data_dir))


def catalog_threshold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-support threshold changes between consecutive downloads."""
    return cat.threshold_changes(scan_version_feed(spark, data_dir))


def classify_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bootstrap inventory graded against the policy loaded at the audit date."""
    return audit_classified(spark, data_dir)


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail report of every graded row, unknown rows included."""
    return reports.session_report(audit_classified(spark, data_dir))


def deprecated_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail report of the rows below the end-of-support threshold."""
    return reports.session_report(audit_classified(spark, data_dir), deprecated_only=True)


def recent_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known rows per client version and last-seen day over the last seven days."""
    return reports.recent_version_counts(audit_classified(spark, data_dir), cal.AUDIT_AT, days=cal.RECENT_DAYS)


def daily_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the recent version counts per month-day, client name and client id."""
    return reports.daily_client_totals(recent_version_counts(spark, data_dir))


def support_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory row placed in one support tier."""
    return grading.support_tier(audit_inventory(spark, data_dir), audit_policy(spark, data_dir))


def deprecated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts still on a deprecated client version."""
    return reports.deprecated_users(audit_classified(spark, data_dir))


def deprecated_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per tool."""
    return reports.verdict_counts_by(audit_classified(spark, data_dir), "tool")


def deprecated_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per operating system."""
    return reports.verdict_counts_by(audit_classified(spark, data_dir), "os")


def deprecated_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses deprecated client versions connect from."""
    return reports.deprecated_ip_addresses(audit_classified(spark, data_dir))


def top_deprecated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten deprecated client ids used by the most accounts."""
    return reports.top_deprecated_versions(audit_classified(spark, data_dir), 10)


def regrade_between_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose verdict changes between an older and a newer catalog download."""
    feed = scan_version_feed(spark, data_dir)
    tracked = scan_tracked_clients(spark, data_dir)
    old = cat.version_policy(
        cat.flatten_version_feed(cat.download_fetched_on(feed, cal.OLDER_CATALOG_ON), cal.AUDIT_AT), tracked
    )
    new = cat.version_policy(
        cat.flatten_version_feed(cat.download_fetched_on(feed, cal.NEWER_CATALOG_ON), cal.AUDIT_AT), tracked
    )
    return grading.regrade(audit_inventory(spark, data_dir), old, new)


def vanished_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids nobody has used for thirty days."""
    return reports.vanished_client_versions(audit_inventory(spark, data_dir), cal.AUDIT_AT, cal.VANISHED_DAYS)


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that share the weekly refresh's merge key."""
    return reports.merge_key_conflicts(audit_inventory(spark, data_dir))


def hidden_deprecated_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated versions in use that no row of the inventory shows."""
    inventory, policy = audit_inventory(spark, data_dir), audit_policy(spark, data_dir)
    return campaign.hidden_deprecated_use(scan_sessions(spark, data_dir), inventory, policy, months_back(cal.AUDIT_AT, 3), cal.AUDIT_AT)
