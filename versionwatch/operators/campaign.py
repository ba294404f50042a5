"""What an upgrade campaign has to know: use that the audit misses, the trend as it was, the order of tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.functions.calendar import as_datetime, date_text, months_back, ts_literal, weekly_run_after
from versionwatch.functions.columns import is_excluded_tool, with_client_fields
from versionwatch.operators.catalog import policies_over_time
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.operators.grading import deprecated, grade, unknown_driver
from versionwatch.operators.inventory import (
    SESSION_KEYS,
    created_between,
    kept_groups,
    logins_within,
    parsed_sessions,
    tool_kept,
)
from versionwatch.schemas import HISTORY_COLUMNS
from versionwatch.session import checkpointed


def hidden_deprecated_use(sessions: DataFrame, inventory: DataFrame, policy: DataFrame, start, end) -> DataFrame:
    """Deprecated versions used between ``start`` and ``end`` of which ``inventory`` has no row.

    The inventory loses sessions that name no tool (``lost_by_tool``) and groups of sessions whose
    latest login is missing from the login log (``lost_by_login``). Sessions are graded before they are
    shuffled, since few are deprecated, and repeated ones count once.
    """
    named = with_client_fields(parsed_sessions(created_between(sessions, start, end)), "client_application_id", "client_application_version")
    old = grade(named, policy).filter("is_deprecated")
    fields = ["user_name", "app_name", F.col("client_application_version").alias("version"), "created_on", "session_id"]
    once = old.groupBy(*fields).agg(F.any_value("tool").alias("tool"))
    kept = once.filter(F.col("tool").isNull() | ~is_excluded_tool("tool"))
    used = kept.groupBy("user_name", "app_name", "version").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("created_on").alias("last_session_at"),
        F.count_if(F.col("tool").isNull()).alias("lost_by_tool"),
        F.count_if(F.col("tool").isNotNull()).alias("lost_by_login"),
    )
    shown = inventory.select(F.col("user_name").alias("u"), F.col("app_name").alias("a"), F.col("app_version").alias("v")).distinct()
    same = F.col("user_name").eqNullSafe(F.col("u")) & (F.col("app_name") == F.col("a")) & (F.col("version") == F.col("v"))
    return used.join(shown, same, "left_anti")


def rebuilt_history(sessions: DataFrame, logins: DataFrame, feed: DataFrame, tracked: DataFrame, runs, months: int = 3) -> DataFrame:
    """The deprecation counts that an inventory built from scratch at each of the weekly ``runs`` would give.

    Each run looks back ``months`` month boundaries and grades by the catalog of its time. The log is read
    once: one grouping finds the latest login that each run sees of a client, and only what a run
    needs to grade it is repeated for the runs.
    """
    times = sorted(set(map(as_datetime, runs)))
    parsed = parsed_sessions(created_between(sessions, months_back(times[0], months), times[-1]))
    dated = parsed.withColumns(
        {"first_run": weekly_run_after(F.col("created_on")), "month": F.to_date(F.date_trunc("month", "created_on"))}
    )
    latest, weeks = [], []
    for number, run in enumerate(times, 1):
        week, since = (F.lit(date_text(day)).cast("date") for day in (run, months_back(run, months)))
        looks_back = (F.col("first_run") <= week) & (F.col("month") >= since)
        latest.append(F.max(F.when(looks_back, F.col("login_event_id"))).alias(f"login_{number}"))
        login = F.col(f"login_{number}").alias("login_event_id")
        weeks.append(F.struct(week.alias("week_of"), ts_literal(run).alias("run_at"), login))
    groups = kept_groups(dated.groupBy(SESSION_KEYS).agg(*latest, tool_kept()))
    seen = groups.select("client_application_id", "client_application_version", F.inline(F.array(*weeks)))
    ids = logins_within(logins, parsed).select(F.col("event_id").alias("login_event_id")).distinct()
    # The ids are unique and short, so they are hashed: sorting would hold and spill the rows of all runs.
    rows = seen.filter(F.col("login_event_id").isNotNull()).join(ids.hint("shuffle_hash"), "login_event_id", "left_semi")
    named = with_client_fields(rows, "client_application_id", "client_application_version").alias("r")
    policy = broadcast_if_small(policies_over_time(feed, tracked)).alias("p")
    in_force = (F.col("run_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("run_at") < F.col("valid_to")))
    graded = named.join(policy, (F.col("r.app_name") == F.col("p.app_name")) & in_force).drop(F.col("p.app_name"))
    known = graded.withColumn("unknown", unknown_driver()).filter("NOT unknown").withColumn("old", deprecated(F.lit(False)))
    counts = known.groupBy("week_of", F.col("app_name").alias("client_name")).agg(
        F.count_if("old").alias("deprecated_count"), F.count_if(~F.col("old")).alias("supported_count")
    )
    return counts.select(list(HISTORY_COLUMNS))


def tool_upgrade_order(worklist: DataFrame) -> DataFrame:
    """In which order to upgrade the tools of ``worklist``, so that each step finishes the most accounts.

    An account is finished once all its tools are upgraded. Of equal tools the one that more accounts wait
    for comes first, then the smaller name. Accounts are reduced to the sets of tools they wait for;
    every step is one small job over these sets.
    """
    tools = worklist.select("user_name", F.explode("tools").alias("tool"))
    waiting = tools.groupBy("user_name").agg(F.sort_array(F.collect_set("tool")).alias("tools"))
    sets = checkpointed(waiting.groupBy("tools").agg(F.count(F.lit(1)).alias("accounts")))
    left = sets.agg(F.coalesce(F.sum("accounts"), F.lit(0))).first()[0]
    steps, upgraded = [], []
    while left:
        # Of an account with one tool missing, only that tool is among those not yet upgraded.
        rest = F.array_except("tools", F.array(*map(F.lit, upgraded)).cast("array<string>"))
        each = sets.select("accounts", F.size(rest).alias("missing"), F.explode("tools").alias("tool")).filter(~F.col("tool").isin(upgraded))
        done = F.sum(F.when(F.col("missing") == 1, F.col("accounts")).otherwise(0))
        counts = each.groupBy("tool").agg(done.alias("done"), F.sum("accounts").alias("accounts"))
        row = counts.orderBy(F.desc("done"), F.desc("accounts"), "tool").first()
        left -= row.done
        upgraded.append(row.tool)
        steps.append((len(upgraded), row.tool, row.accounts, row.done, left))
    schema = "step long, tool string, accounts long, accounts_done long, accounts_left long"
    return worklist.sparkSession.createDataFrame(steps, schema)
