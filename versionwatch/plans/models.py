"""Named model queries: forecasts and risk scores learned from the audit's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.functions.calendar import ts_literal
from versionwatch.operators import models, snapshots, usage
from versionwatch.operators.grading import classify
from versionwatch.operators.reports import only_deprecated
from versionwatch.plans import calendar as cal
from versionwatch.plans.grading import audit_inventory, audit_policy
from versionwatch.sources.tables import scan_history, scan_logins, scan_sessions

# Logins before this instant train the failure model; later attempts are scored.
RISK_SPLIT_AT = "2024-06-01 00:00:00"
LOGIN_FIELDS = ("event_id", "event_timestamp", "user_name", "client_ip", "reported_client_type", "is_success")


def deprecated_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's deprecated and supported counts per client from the cleaned history."""
    return models.count_forecast(snapshots.latest_per_week(scan_history(spark, data_dir)))


def login_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure risk of each login attempt from the split date on."""
    return models.failure_risk(scan_logins(spark, data_dir, LOGIN_FIELDS), RISK_SPLIT_AT)


def unusual_user_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins from an address an established account never used before."""
    return models.unusual_addresses(scan_logins(spark, data_dir, LOGIN_FIELDS))


def upgrade_propensity(spark: SparkSession, data_dir: str, as_of=cal.AUDIT_AT) -> DataFrame:
    """Thirty-day upgrade probability of every deprecated inventory row at the audit date."""
    sessions = scan_sessions(spark, data_dir).filter(F.col("created_on") < ts_literal(as_of))
    events = usage.upgrade_events(sessions)
    named = usage.named_sessions(sessions)
    use = named.groupBy("user_name", "app_name").agg(
        F.min(F.to_date("created_on")).alias("first_day"), F.max(F.to_date("created_on")).alias("last_day")
    )
    deprecated = only_deprecated(classify(audit_inventory(spark, data_dir, as_of), audit_policy(spark, data_dir, as_of)))
    return models.upgrade_propensity(events, use, deprecated, horizon_days=30)
