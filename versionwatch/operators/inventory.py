"""Reduce the session log to the client inventory, and build a refresh's change set.

The inventory has one row per (client id, version, OS, tool, user) seen in the look-back
window: the latest date it was seen and the IP address of the group's highest login.
Parsing of names and versions runs after the aggregation, on far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.functions.calendar import as_datetime, months_back, ts_literal
from versionwatch.functions.columns import (
    is_excluded_id,
    is_excluded_tool,
    keeps_client,
    with_client_fields,
    with_environment,
    with_environment_struct,
)
from versionwatch.operators.dimensions import BROADCAST_ROW_LIMIT, broadcast_if_small
from versionwatch.schemas import INVENTORY_COLUMNS
from versionwatch.session import checkpointed

SESSION_KEYS = [
    "client_application_id",
    "client_application_version",
    "os",
    "tool",
    "user_name",
]
# What change sets are made of; a staged log keeps nothing else.
STAGED_COLUMNS = [*SESSION_KEYS, "login_event_id", "created_on"]


def created_between(sessions: DataFrame, start, end) -> DataFrame:
    """Sessions with ``start <= created_on < end``; both bounds reach the Parquet scan."""
    cond = F.col("created_on") >= ts_literal(start)
    if end is not None:
        cond = cond & (F.col("created_on") < ts_literal(end))
    return sessions.filter(cond)


def recent_months(sessions: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Sessions at most ``months`` month boundaries old and created before ``as_of``."""
    return created_between(sessions, months_back(as_of, months), as_of)


def exclude_clients(sessions: DataFrame) -> DataFrame:
    """Drop console and REST traffic, and rows whose client id or tool is NULL.

    Needs the ``tool`` column (see ``with_environment``).
    """
    return sessions.filter(keeps_client("client_application_id", "tool"))


def audited_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``os`` and ``tool`` and drop console, REST and tool-less sessions."""
    return exclude_clients(with_environment(sessions))


def parsed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of named, non-REST client ids with ``os`` and ``tool`` parsed once.

    The id check is cheap and reaches the scan; the tool check is left to the grouping
    that follows (see ``tool_kept``), so the environment JSON is parsed once per row
    instead of once in a filter and again in the projection.
    """
    kept = sessions.filter(~is_excluded_id("client_application_id"))
    parsed = with_environment_struct(kept, "_env")
    return parsed.select(
        "*", F.col("_env.OS").alias("os"), F.col("_env.APPLICATION").alias("tool")
    ).drop("_env", "client_environment")


def parsed_by_environment(sessions: DataFrame) -> DataFrame:
    """``parsed_sessions`` of a large log, with each distinct environment text parsed once.

    Most sessions share their environment with others, and parsing is the dearest step. When there are
    too many texts to broadcast, each row is parsed.
    """
    kept = sessions.filter(~is_excluded_id("client_application_id"))
    texts = checkpointed(kept.select("client_environment").distinct().limit(BROADCAST_ROW_LIMIT + 1))
    side = broadcast_if_small(texts)
    if side is texts:
        return parsed_sessions(sessions)
    return kept.join(with_environment(side), "client_environment", "left").drop("client_environment")


def tool_kept() -> "F.Column":
    """Aggregate carrying the tool check through a grouping keyed on the tool.

    The tool is a grouping key, so every group is kept or dropped whole;
    ``kept_groups`` applies the check after the aggregate.
    """
    return F.min(F.coalesce(~is_excluded_tool("tool"), F.lit(False))).alias("_tool_kept")


def kept_groups(grouped: DataFrame) -> DataFrame:
    """The groups that pass the check ``tool_kept`` carried along."""
    return grouped.filter(F.col("_tool_kept")).drop("_tool_kept")


def to_inventory(df: DataFrame, *also: str) -> DataFrame:
    """Rename grouped session columns to inventory names and derive name and version parts.

    The columns ``also`` are kept as they are.
    """
    df = df.withColumnsRenamed(
        {
            "client_application_id": "client_app_id",
            "client_application_version": "app_version",
            "client_ip": "ip_address",
        }
    )
    return with_client_fields(df, "client_app_id", "app_version").select(*INVENTORY_COLUMNS, *also)


def latest_per_client(sessions: DataFrame) -> DataFrame:
    """One row per (client id, version, os, tool, user): highest login id and latest date.

    Takes ``parsed_sessions`` output and drops the groups of web-console tools. The two
    maxima are independent; NULL keys group together. Spark aggregates partially before
    the shuffle, so a hot account sends one row per task, not all its sessions.
    """
    grouped = sessions.groupBy(SESSION_KEYS).agg(
        F.max("login_event_id").alias("m_login_event_id"),
        F.max(F.to_date("created_on")).alias("last_seen"),
        tool_kept(),
    )
    return kept_groups(grouped)


def logins_within(logins: DataFrame, sessions: DataFrame) -> DataFrame:
    """The logins whose ids lie between the smallest and largest that ``sessions`` name.

    Login ids grow with time, so with these bounds the scan skips the rest of the login log. Finding them
    reads one column of the sessions.
    """
    low, high = sessions.agg(F.min("login_event_id"), F.max("login_event_id")).first()
    return logins.filter(F.lit(False) if low is None else F.col("event_id").between(low, high))


def attach_latest_ip(grouped: DataFrame, logins: DataFrame) -> DataFrame:
    """The IP address of each group's highest login; a group without that login is dropped."""
    return grouped.join(logins, grouped["m_login_event_id"] == logins["event_id"], "inner")


def build_inventory(sessions: DataFrame, logins: DataFrame, as_of, months: int = 3) -> DataFrame:
    """The bootstrap inventory at ``as_of`` from the last ``months`` month boundaries."""
    recent = recent_months(sessions, as_of, months)
    # Reduced by the unparsed environment first, so that fewer texts are parsed.
    latest = recent.groupBy(
        "client_application_id", "client_application_version", "client_environment", "user_name"
    ).agg(F.max("login_event_id").alias("login_event_id"), F.max("created_on").alias("created_on"))
    grouped = latest_per_client(parsed_sessions(latest))
    return to_inventory(attach_latest_ip(grouped, logins_within(logins, recent)))


def session_delta(sessions: DataFrame, logins: DataFrame, start, end) -> DataFrame:
    """The change set of a refresh: sessions in [start, end) with their own login's IP.

    One row per (client id, version, os, tool, user, IP) with the latest date. Sessions
    are first reduced per login id, since many sessions share one login, so the join
    with the login log moves far fewer rows; the result is the same as joining every
    session and then grouping.
    """
    return delta_of_parsed(parsed_sessions(created_between(sessions, start, end)), logins)


def per_login_groups(parsed: DataFrame) -> DataFrame:
    """Parsed sessions reduced per (client id, version, os, tool, user, login id).

    ``last_seen`` is the latest date and ``first_at`` the earliest time; web-console tools
    are dropped here.
    """
    return kept_groups(
        parsed.groupBy(SESSION_KEYS + ["login_event_id"]).agg(
            F.max(F.to_date("created_on")).alias("last_seen"),
            F.min("created_on").alias("first_at"),
            tool_kept(),
        )
    )


def delta_of_groups(per_login: DataFrame, logins: DataFrame, *also: str, keep_waiting: bool = False) -> DataFrame:
    """The change set of per-login groups: each joined to its login's IP, then grouped.

    ``also`` may name ``first_at``, the earliest time of each row's sessions. With ``keep_waiting`` the groups
    whose login is missing from ``logins`` stay, one row each: they name it in ``login_event_id``, which is NULL
    in the rows of the change set.
    """
    if not keep_waiting:
        return to_inventory(latest_per_client_ip(attach_session_ip(per_login, logins)), *also)
    joined = attach_session_ip(per_login.filter(F.col("login_event_id").isNotNull()), logins, "left")
    missing = F.when(F.col("event_id").isNull(), F.col("login_event_id"))
    rows = latest_per_client_ip(joined.withColumn("login_event_id", missing), "login_event_id")
    return to_inventory(rows, *also, "login_event_id")


def delta_of_parsed(parsed: DataFrame, logins: DataFrame) -> DataFrame:
    """The change set of sessions already passed through ``parsed_sessions``."""
    return delta_of_groups(per_login_groups(parsed), logins_within(logins, parsed))


def _week(column) -> "F.Column":
    return F.to_date(F.date_trunc("week", column))


def stage_parsed_sessions(sessions: DataFrame, start, end, path: str) -> None:
    """Store sessions created from ``start`` to before ``end``, parsed once and partitioned by week.

    A backfill replays many weekly windows; each then reads only the one or two weeks it
    spans from the staged table instead of scanning and parsing the whole log again.
    """
    parsed = parsed_by_environment(created_between(sessions, start, end)).select(
        *STAGED_COLUMNS, _week(F.col("created_on")).alias("week")
    )
    # No shuffle: a log is written in order of time, so a task holds few weeks. Range
    # partitioning would parse the log again to find its limits.
    parsed.write.partitionBy("week").mode("overwrite").parquet(path)


def staged_between(staged: DataFrame, start, end) -> DataFrame:
    """Rows of a staged table in [start, end): week partitions pruned, then exact times."""
    weeks = (F.col("week") >= _week(ts_literal(start))) & (F.col("week") <= _week(ts_literal(end)))
    return created_between(staged.filter(weeks), start, end).drop("week")


def deltas_of_windows(staged: DataFrame, logins: DataFrame, windows) -> DataFrame:
    """The change sets of several refreshes, computed together from one scan of a staged table.

    ``windows`` lists the (start, end) of each; ``run`` numbers them from 1. A session in two
    windows belongs to both change sets.
    """
    starts, ends = ([as_datetime(bound) for bound in bounds] for bounds in zip(*windows))
    spans = [
        F.struct(F.lit(run).alias("run"), ts_literal(start).alias("_start"), ts_literal(end).alias("_end"))
        for run, (start, end) in enumerate(zip(starts, ends), 1)
    ]
    runs = staged.sparkSession.range(1).select(F.inline(F.array(*spans)))
    within = (F.col("created_on") >= F.col("_start")) & (F.col("created_on") < F.col("_end"))
    kept = staged_between(staged.filter(~is_excluded_tool("tool")), min(starts), max(ends))
    sessions = kept.join(F.broadcast(runs), within).select(*SESSION_KEYS, "login_event_id", "created_on", "run")
    # Login ids are unique, so the logins can be hashed instead of sorting both logs.
    joined = attach_session_ip(sessions, logins_within(logins, staged).hint("shuffle_hash"))
    grouped = joined.groupBy(*SESSION_KEYS, "client_ip", "run").agg(F.max(F.to_date("created_on")).alias("last_seen"))
    return to_inventory(grouped, "run")


def attach_session_ip(sessions: DataFrame, logins: DataFrame, how: str = "inner") -> DataFrame:
    """Each session (or per-login group of sessions) with its own login's IP address.

    By default an inner join: a session whose login is missing is lost, as the weekly refresh
    always did. Logins are never filtered by time, only by the range of ids in hand (``logins_within``).
    """
    return sessions.join(logins, sessions["login_event_id"] == logins["event_id"], how)


def latest_per_client_ip(joined: DataFrame, *also: str) -> DataFrame:
    """One row per (client id, version, os, tool, user, IP, ``also``) with the latest date and the earliest time."""
    return joined.groupBy(*SESSION_KEYS, "client_ip", *also).agg(
        F.max("last_seen").alias("last_seen"), F.min("first_at").alias("first_at")
    )



def delta_sessions(sessions: DataFrame, logins: DataFrame, start, end) -> DataFrame:
    """The individual sessions a refresh's change set is made of (those with a login)."""
    recent = audited_sessions(created_between(sessions, start, end))
    return recent.join(
        logins.select("event_id"), recent["login_event_id"] == F.col("event_id"), "left_semi"
    )
