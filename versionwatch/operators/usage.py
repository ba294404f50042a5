"""How accounts use client versions over time: upgrades, latest versions, active users.

Accounts are heavily skewed (one service account can own a large share of all
sessions), so nothing here sorts or collects all of one account's sessions in one task:
ordered comparisons run inside days and are stitched across days with a small summary; latest-per-group uses ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.columns import client_name, is_excluded_client
from versionwatch.operators.logs import distinct_sessions


def named_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a client name and a version (repeated rows kept)."""
    return sessions.withColumn("app_name", client_name("client_application_id")).filter(
        F.col("app_name").isNotNull() & F.col("client_application_version").isNotNull()
    )


def upgrade_events(sessions: DataFrame) -> DataFrame:
    """Every change of version per (account, client) in session order.

    Sessions are ordered by ``created_on`` and ``session_id`` and compared within days, so
    that even an account with a large share of all sessions is spread over many tasks. The first
    session of a day is compared with the account's last one on an earlier day, taken from
    a summary with one row per account, client and day. The day follows from the row itself, so
    both uses of the log agree however they are computed.

    Repeated session rows need no deduplication: copies are identical, tie in the order
    and so never differ from the session before them.
    """
    group = ["user_name", "app_name"]
    ranged = named_sessions(sessions).select(
        "session_id",
        "user_name",
        "app_name",
        F.col("client_application_version").alias("version"),
        "created_on",
        F.unix_date(F.to_date("created_on")).alias("bucket"),
    )
    in_bucket = Window.partitionBy(*group, "bucket").orderBy("created_on", "session_id")
    ranged = ranged.withColumn("prev_version", F.lag("version").over(in_bucket))

    order_key = F.struct("created_on", "session_id")
    summary = ranged.groupBy(*group, "bucket").agg(F.max_by("version", order_key).alias("last_version"))
    across = Window.partitionBy(*group).orderBy("bucket")
    summary = summary.select(
        *group, "bucket", F.lag("last_version").over(across).alias("carried_version")
    )
    joined = ranged.join(summary, group + ["bucket"], "left")
    previous = F.coalesce(F.col("prev_version"), F.col("carried_version"))
    changed = joined.filter(previous.isNotNull() & (F.col("version") != previous))
    return changed.select(
        "session_id",
        "user_name",
        "app_name",
        previous.alias("from_version"),
        F.col("version").alias("to_version"),
        F.col("created_on").alias("changed_at"),
    )


def latest_version_per_user(sessions: DataFrame) -> DataFrame:
    """The version of each (account, client)'s latest session; a later session id wins ties."""
    s = sessions.withColumn("app_name", client_name("client_application_id")).filter(
        F.col("app_name").isNotNull() & F.col("client_application_version").isNotNull()
    )
    order_key = F.struct("created_on", "session_id")
    return s.groupBy("user_name", "app_name").agg(
        F.max_by("client_application_version", order_key).alias("version"),
        F.max("created_on").alias("last_session_at"),
    )


def rolling_distinct_users(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Distinct accounts per client name over a trailing ``days``-day window, per active day.

    Each (client, day, account) is spread to the ``days`` days whose window contains it,
    kept only where the client was used that day, and then counted: a fully
    distributed aggregate with no window over a client's whole history.
    """
    s = sessions.withColumn("app_name", client_name("client_application_id")).filter(
        F.col("app_name").isNotNull()
        & ~F.coalesce(is_excluded_client("client_application_id", F.lit("")), F.lit(False))
    )
    active = s.select("app_name", F.to_date("created_on").alias("day"), "user_name").distinct()
    spread = active.select(
        "app_name",
        "user_name",
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("session_date"),
    )
    days_used = active.select("app_name", F.col("day").alias("session_date")).distinct()
    covered = spread.join(days_used, ["app_name", "session_date"], "left_semi")
    return covered.groupBy("session_date", "app_name").agg(
        F.count_distinct("user_name").alias("users_7d")
    )


def user_client_matrix(sessions: DataFrame) -> DataFrame:
    """Per account: distinct sessions and the sorted distinct client names it uses."""
    unique = distinct_sessions(sessions, ["user_name", "client_application_id"])
    names = unique.withColumn("app_name", client_name("client_application_id"))
    grouped = names.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.array_sort(F.collect_set("app_name")).alias("clients"),
    )
    return grouped.withColumn("client_count", F.size("clients").cast("long"))
