"""Reports over the graded inventory.

All of them aggregate or filter the classified inventory, which is far smaller than the
session log; aggregates use Spark's partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.calendar import as_datetime, date_literal
from versionwatch.functions.columns import client_name

REPORT_COLUMNS = [
    "is_deprecated",
    "app_name",
    "app_version",
    "last_seen",
    "user_name",
    "os",
    "tool",
    "ip_address",
]


def only_clients(df: DataFrame, names=(), column: str = "app_name") -> DataFrame:
    """Rows whose client name is one of ``names`` (exact text); no names means all rows."""
    names = list(names or [])
    return df.filter(F.col(column).isin(names)) if names else df


def only_known(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("is_unknown_driver"))


def only_deprecated(classified: DataFrame) -> DataFrame:
    """Rows whose verdict is true; false and NULL verdicts are left out."""
    return classified.filter(F.col("is_deprecated"))


def seen_within(classified: DataFrame, as_of, days: int) -> DataFrame:
    """Rows last seen at most ``days`` days before the date of ``as_of`` (no upper bound)."""
    start = as_datetime(as_of).date() - dt.timedelta(days=days)
    return classified.filter(F.col("last_seen") >= date_literal(start))


def session_report(classified: DataFrame, names=(), deprecated_only: bool = False) -> DataFrame:
    """The detail report: verdict, client, version, last use, user, OS, tool and IP."""
    df = only_clients(classified, names)
    if deprecated_only:
        df = only_deprecated(df)
    return df.select(REPORT_COLUMNS)


def recent_version_counts(classified: DataFrame, as_of, names=(), days: int = 7) -> DataFrame:
    """Known rows per (client id, name, version, last-seen day, verdict) over ``days`` days."""
    df = seen_within(only_known(only_clients(classified, names)), as_of, days)
    keys = ["client_app_id", "app_name", "app_version", "last_seen", "is_deprecated"]
    return df.groupBy(keys).agg(F.count(F.lit(1)).alias("driver_count"))


def daily_client_totals(version_counts: DataFrame) -> DataFrame:
    """Sum of ``driver_count`` per (month-day, client name, client id)."""
    month_day = F.date_format("last_seen", "MM-dd").alias("month_day")
    return version_counts.groupBy(month_day, "app_name", "client_app_id").agg(
        F.sum("driver_count").cast("long").alias("total_drivers")
    )


def verdict_counts_by(classified: DataFrame, column: str) -> DataFrame:
    """Per value of ``column``: deprecated, supported, undetermined and unknown rows."""
    unknown = F.col("is_unknown_driver")
    dep = F.col("is_deprecated")
    return classified.groupBy(column).agg(
        F.count_if(dep.eqNullSafe(F.lit(True))).cast("long").alias("deprecated"),
        F.count_if((~unknown) & dep.eqNullSafe(F.lit(False))).cast("long").alias("supported"),
        F.count_if((~unknown) & dep.isNull()).cast("long").alias("undetermined"),
        F.count_if(unknown).cast("long").alias("unknown"),
    )


def deprecated_users(classified: DataFrame) -> DataFrame:
    """Accounts on a deprecated client version, the clients involved and the last date."""
    return (
        only_deprecated(classified)
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("deprecated_rows"),
            F.array_sort(F.collect_set("app_name")).alias("client_names"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def deprecated_ip_addresses(classified: DataFrame) -> DataFrame:
    """Addresses that deprecated client versions connect from."""
    df = only_deprecated(classified).filter(F.col("ip_address").isNotNull())
    return df.groupBy("ip_address").agg(
        F.count_distinct("user_name").alias("users"),
        F.count(F.lit(1)).alias("deprecated_rows"),
        F.array_sort(F.collect_set("app_name")).alias("client_names"),
    )


def top_deprecated_versions(classified: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` deprecated client ids with the most distinct accounts, ranked.

    Ties go to the smaller id. Spark plans the ordered limit as a top-k per task, and
    only the ``n`` survivors are numbered.
    """
    users = only_deprecated(classified).groupBy("client_app_id").agg(
        F.count_distinct("user_name").alias("users")
    )
    order = [F.col("users").desc(), F.col("client_app_id").asc()]
    top = users.orderBy(*order).limit(n)
    place = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select("client_app_id", "users", place.alias("place"))


def vanished_client_versions(inventory: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Client ids whose latest ``last_seen`` is more than ``days`` days before ``as_of``."""
    cutoff = as_datetime(as_of).date() - dt.timedelta(days=days)
    latest = inventory.groupBy("client_app_id", "app_name").agg(F.max("last_seen").alias("last_seen"))
    return latest.filter(F.col("last_seen") < date_literal(cutoff))


def merge_key_conflicts(inventory: DataFrame) -> DataFrame:
    """Merge keys (client id, os, tool, IP) shared by several stored rows."""
    keys = ["client_app_id", "os", "tool", "ip_address"]
    complete = inventory
    for k in keys:
        complete = complete.filter(F.col(k).isNotNull())
    grouped = complete.groupBy(keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct("app_version").alias("versions"),
    )
    return grouped.filter(F.col("row_count") > 1)


def new_client_versions(delta_sessions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Client ids in a change set that no stored inventory row has (exact text)."""
    known = inventory.select(F.col("client_app_id").alias("client_application_id")).distinct()
    fresh = delta_sessions.join(known, "client_application_id", "left_anti")
    return fresh.groupBy("client_application_id").agg(
        F.min(F.to_date("created_on")).alias("first_seen"),
        F.count_distinct("user_name").alias("users"),
    ).select(
        F.col("client_application_id").alias("client_app_id"),
        client_name("client_application_id").alias("app_name"),
        "first_seen",
        "users",
    )
