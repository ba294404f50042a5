"""Health and shape of the raw session and login logs.

The session export repeats some rows exactly (same ``session_id``, identical row). Every
"distinct sessions" measure below deduplicates on ``session_id`` with an aggregate, which
Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.functions.columns import (
    client_name,
    is_excluded_client,
    is_json_object,
    version_part,
    with_environment_struct,
)
from versionwatch.operators.inventory import kept_groups, parsed_sessions, tool_kept

SESSION_FIELDS = [
    "created_on",
    "user_name",
    "login_event_id",
    "client_application_id",
    "client_application_version",
    "client_environment",
]

QUALITY_ISSUES = [
    "repeated_rows",
    "null_client_id",
    "no_client_name",
    "bad_version",
    "bad_environment",
    "no_tool",
    "no_os",
    "excluded_client",
    "null_login_id",
    "login_not_found",
]

QUARANTINE_REASONS = ["null_client_id", "bad_environment", "null_login_id"]


def distinct_sessions(sessions: DataFrame, fields=SESSION_FIELDS, with_copies: bool = False) -> DataFrame:
    """One row per ``session_id``, optionally with its number of ``copies``.

    Rows equal in ``session_id`` are exact copies, so deduplicating on the selected
    columns keeps one row per session. Grouping on all of them plans as a hash
    aggregate (no sort) that combines copies map-side.
    """
    keys = ["session_id"] + list(fields)
    if with_copies:
        return sessions.groupBy(keys).agg(F.count(F.lit(1)).alias("copies"))
    return sessions.select(keys).distinct()


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Session ids delivered more than once, with their number of copies."""
    copies = sessions.groupBy("session_id").agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter(F.col("copies") > 1)


def _join_logins(sessions: DataFrame, logins: DataFrame, how: str) -> DataFrame:
    """Join sessions to the ids of the login log (``_login_id``).

    Sessions without a login id match nothing; they are dealt by their session id, so they do
    not meet in one task.
    """
    ids = logins.filter("event_id IS NOT NULL").select(F.col("event_id").alias("_login_id")).distinct()
    dealt = sessions.withColumn("_key", F.coalesce("login_event_id", "session_id"))
    same = (F.col("_key") == F.col("_login_id")) & F.col("login_event_id").isNotNull()
    return dealt.join(ids, same, how).drop("_key")


def with_login_found(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``login_found``: the session's login id names a row of the login log."""
    joined = _join_logins(sessions, logins, "left")
    return joined.withColumn("login_found", F.col("_login_id").isNotNull()).drop("_login_id")


def session_log_quality(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Ten defect counts of the session log; a session may count under several.

    Each row is judged where it is read: only its flags and a hash that tells copies from
    other rows are shuffled, not its texts.
    """
    env = F.col("env")  # parsed once per row
    cid = F.col("client_application_id")
    version = F.col("client_application_version")
    bad_version = version.isNull()
    for i in (1, 2, 3):
        bad_version = bad_version | version_part(version, i).isNull()
    checks = {
        "null_client_id": cid.isNull(),
        "no_client_name": cid.isNotNull() & client_name(cid).isNull(),
        "bad_version": bad_version,
        "bad_environment": env.isNull(),
        "no_tool": env["APPLICATION"].isNull(),
        "no_os": env["OS"].isNull(),
        "excluded_client": F.coalesce(is_excluded_client(cid, env["APPLICATION"]), F.lit(False)),
        "null_login_id": F.col("login_event_id").isNull(),
    }
    judged = with_environment_struct(sessions, "env").select(
        "session_id",
        "login_event_id",
        F.xxhash64(*SESSION_FIELDS).alias("row_hash"),
        *[cond.alias(name) for name, cond in checks.items()],
    )
    unique = distinct_sessions(judged, judged.columns[1:], with_copies=True)
    not_found = F.col("login_event_id").isNotNull() & ~F.col("login_found")
    counted = with_login_found(unique, logins).agg(
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        *[F.count_if(name).cast("long").alias(name) for name in checks],
        F.count_if(not_found).cast("long").alias("login_not_found"),
    )
    stack = ", ".join(f"'{name}', {name}" for name in QUALITY_ISSUES)
    return counted.selectExpr(f"stack({len(QUALITY_ISSUES)}, {stack}) as (issue, sessions)").select(
        "issue", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")
    )


def unmatched_sessions(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Distinct sessions the login join loses: no login id, or one the login log lacks."""
    unique = distinct_sessions(sessions, ["created_on", "user_name", "login_event_id"])
    lost = _join_logins(unique, logins, "left_anti")
    reason = F.when(F.col("login_event_id").isNull(), "no_login_id").otherwise("login_not_found")
    return lost.select("session_id", "created_on", "user_name", "login_event_id", reason.alias("reason"))


def quarantine_reason() -> "F.Column":
    """The first failing check of a session, or NULL for a clean one."""
    return (
        F.when(F.col("client_application_id").isNull(), "null_client_id")
        .when(~is_json_object("client_environment"), "bad_environment")
        .when(F.col("login_event_id").isNull(), "null_login_id")
    )


def with_quarantine_reason(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("reason", quarantine_reason())


def write_checked(sessions: DataFrame, path: str) -> None:
    """Write each distinct session once: to ``path/state=clean`` or, with its ``reason``, to
    ``path/state=quarantined``."""
    checked = with_quarantine_reason(distinct_sessions(sessions))
    state = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    checked.withColumn("state", state).write.partitionBy("state").parquet(path)


def client_version_distribution(sessions: DataFrame) -> DataFrame:
    """Per client id: distinct sessions and accounts, first and last use."""
    unique = distinct_sessions(sessions, ["client_application_id", "user_name", "created_on"])
    return unique.groupBy("client_application_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_name").alias("users"),
        F.min("created_on").alias("first_seen"),
        F.max("created_on").alias("last_seen"),
    )


def os_tool_matrix(sessions: DataFrame) -> DataFrame:
    """Sessions and accounts per (os, tool), console and REST traffic dropped."""
    unique = kept_groups(parsed_sessions(sessions).groupBy("session_id", "user_name", "os", "tool").agg(tool_kept()))
    return unique.groupBy("os", "tool").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_name").alias("users")
    )


def shared_ip_users(logins: DataFrame) -> DataFrame:
    """Addresses used by two or more accounts, with login volume and time range.

    The distinct count is planned as an aggregate on (address, account) first, so a
    gateway address shared by many accounts is reduced map-side.
    """
    df = logins.filter(F.col("client_ip").isNotNull())
    grouped = df.groupBy("client_ip").agg(
        F.count_distinct("user_name").alias("users"),
        F.count(F.lit(1)).alias("login_count"),
        F.min("event_timestamp").alias("first_login"),
        F.max("event_timestamp").alias("last_login"),
    )
    return grouped.filter(F.col("users") >= 2)


def login_failures_by_client_type(logins: DataFrame) -> DataFrame:
    """Failed logins per UTC day and reported client type, with the accounts that failed."""
    failed = logins.filter(F.col("is_success") == "NO")
    return failed.groupBy(
        F.to_date("event_timestamp").alias("login_date"), "reported_client_type"
    ).agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("user_name").alias("users"))
