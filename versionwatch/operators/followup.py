"""Follow-up on deprecated clients: who has to upgrade, who did, and what old versions cost.

Unlike the inventory reports these read the session log itself, so that the order of an account's
sessions and the thresholds of the time count. One account can own a large share of the
log: sessions are aggregated map-side or compared within days, never in one task per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.calendar import weekly_run_after
from versionwatch.functions.columns import below_version, version_part, with_client_fields
from versionwatch.operators.catalog import policies_over_time, threshold_changes
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.operators.grading import deprecated, grade, unknown_driver
from versionwatch.operators.inventory import audited_sessions, kept_groups, parsed_sessions, tool_kept
from versionwatch.operators.logs import distinct_sessions

_VERSION = ["ver_a", "ver_b", "ver_c"]


def upgrade_worklist(sessions: DataFrame, feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Accounts whose latest session with a client is on a deprecated version.

    One row per account and client: that version, the one the newest catalog recommends, the
    time of the session and the tools seen with the version. Repeated sessions change nothing,
    since every step is a maximum or a set.
    """
    last = F.max(F.struct("created_on", "session_id")).alias("last")
    keys = ["client_application_id", "client_application_version", "tool", "user_name"]
    used = kept_groups(parsed_sessions(sessions).groupBy(keys).agg(last, tool_kept()))
    used = with_client_fields(used, "client_application_id", "client_application_version").dropna(subset=["app_name", *_VERSION])
    versions = used.groupBy("user_name", "app_name", F.col("client_application_version").alias("version"), *_VERSION).agg(
        F.max("last").alias("last"), F.sort_array(F.collect_set("tool")).alias("tools")
    )
    latest = versions.groupBy("user_name", "app_name").agg(F.max_by(F.struct("version", *_VERSION, "last", "tools"), "last").alias("l"))
    policy = policies_over_time(feed, tracked).filter("valid_to IS NULL")
    graded = grade(latest.select("user_name", "app_name", "l.*"), policy)
    found = graded.groupBy("user_name", "app_name", "version", F.col("last.created_on").alias("last_session_at"), "tools").agg(
        F.max("recommended_version").alias("recommended_version"), F.bool_or("is_deprecated").alias("is_deprecated")
    )
    return found.filter("is_deprecated").select("user_name", "app_name", "version", "recommended_version", "last_session_at", "tools")


def weekly_deprecated_usage(sessions: DataFrame, feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """Sessions and accounts per week and client, in all and on versions deprecated at the time.

    Each session is graded by the catalog in force when it was opened, so a newer catalog never
    changes earlier weeks. A week ends on Sunday at 01:00, when the weekly refresh runs.
    """
    fields = ["created_on", "user_name", "client_application_id", "client_application_version"]
    unique = distinct_sessions(audited_sessions(sessions), fields)
    named = with_client_fields(unique, "client_application_id", "client_application_version").alias("s")
    policy = broadcast_if_small(policies_over_time(feed, tracked)).alias("p")
    in_force = (F.col("created_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("created_on") < F.col("valid_to")))
    joined = named.join(policy, (F.col("s.app_name") == F.col("p.app_name")) & in_force).drop(F.col("p.app_name"))
    known = joined.withColumn("unknown", unknown_driver()).filter("NOT unknown")
    week = weekly_run_after(F.col("created_on"))
    old = F.coalesce(deprecated(F.col("unknown")), F.lit(False))
    # A catalog that names a client twice must not count its sessions twice.
    graded = known.select("session_id", "app_name", "user_name", week.alias("week_of"), old.alias("old"))
    once = graded.groupBy("session_id", "app_name", "user_name", "week_of").agg(F.max("old").alias("old"))
    per_user = once.groupBy("week_of", "app_name", "user_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("old").alias("n_old"))
    return per_user.groupBy("week_of", "app_name").agg(
        F.sum("n").alias("sessions"),
        F.count("user_name").alias("users"),
        F.sum("n_old").alias("deprecated_sessions"),
        F.count(F.when(F.col("n_old") > 0, F.col("user_name"))).alias("deprecated_users"),
    )


def _with_next_session(sessions: DataFrame) -> DataFrame:
    """Add ``next_at``: when the account's next session with the client was opened.

    Found within days; the last session of a day takes the first one of the next active day from a
    summary with one row per account, client and day.
    """
    group = ["user_name", "app_name"]
    dated = sessions.withColumn("day", F.unix_date(F.to_date("created_on")))
    within = Window.partitionBy(*group, "day").orderBy("created_on", "session_id")
    dated = dated.withColumn("next_at", F.lead("created_on").over(within))
    firsts = dated.groupBy(*group, "day").agg(F.min("created_on").alias("first_at"))
    firsts = firsts.withColumn("later_at", F.lead("first_at").over(Window.partitionBy(*group).orderBy("day")))
    a, b = dated.alias("a"), firsts.alias("b")
    same = F.col("a.user_name").eqNullSafe(F.col("b.user_name"))
    for key in ("app_name", "day"):
        same = same & (F.col(f"a.{key}") == F.col(f"b.{key}"))
    return a.join(b, same, "left").select("a.*", "later_at").withColumn("next_at", F.coalesce("next_at", "later_at"))


def threshold_followup(sessions: DataFrame, feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """For each change of an end-of-support threshold, the accounts it caught below.

    An account is caught if its last session with the client before the change was below the new
    threshold. ``last_below_at`` is its last session below, and ``upgraded_at`` the one after that,
    NULL for an account that has not moved yet.
    """
    named = with_client_fields(sessions, "client_application_id", "client_application_version").dropna(subset=["app_name", *_VERSION])
    unique = distinct_sessions(named, ["created_on", "user_name", "app_name", "client_application_version", *_VERSION])
    limits = {f"new_{s}": version_part("new_threshold", i) for i, s in enumerate("abc", start=1)}
    changes = threshold_changes(feed).join(tracked.filter("is_supported").select("app_name"), "app_name", "left_semi")
    changes = changes.select("app_name", "changed_at", "new_threshold").distinct().withColumns(limits)
    compared = _with_next_session(unique).join(broadcast_if_small(changes), "app_name")
    compared = compared.withColumn("below", F.coalesce(below_version(*_VERSION, *limits), F.lit(False)))
    order = F.struct("created_on", "session_id")
    earlier = F.when(F.col("created_on") < F.col("changed_at"), order)
    below = F.when(F.col("below"), order)
    # max_by skips rows whose order is NULL.
    found = compared.groupBy("app_name", "changed_at", "new_threshold", "user_name").agg(
        F.max_by(F.struct("client_application_version", "below"), earlier).alias("before"),
        F.max(below)["created_on"].alias("last_below_at"),
        F.max_by("next_at", below).alias("upgraded_at"),
    )
    return found.filter("before.below").select(
        "app_name", "changed_at", "user_name", F.col("before.client_application_version").alias("version_before"), "last_below_at", "upgraded_at"
    )


def login_failures_by_client_version(sessions: DataFrame, logins: DataFrame) -> DataFrame:
    """Login attempts and failures by the client that the account had last used before.

    A failed login opens no session, so each attempt is put down to the account's latest earlier
    session. Both logs are merged in time order within days; what an account used on earlier days
    comes from a summary with one row per account and day.
    """
    used = sessions.filter("user_name IS NOT NULL AND created_on IS NOT NULL").select(
        "user_name", F.col("created_on").alias("at"), "session_id", F.struct("client_application_id").alias("client"), F.lit(None).cast("string").alias("is_success")
    )
    tried = logins.select(
        "user_name", F.col("event_timestamp").alias("at"), F.lit(None).cast("long").alias("session_id"), F.lit(None).cast(used.schema["client"].dataType).alias("client"),
        F.coalesce("is_success", F.lit("")).alias("is_success"),
    )
    # Rows without a session id sort first, so a session opened at the time of the attempt is not earlier.
    events = used.unionByName(tried).withColumn("day", F.unix_date(F.to_date("at")))
    within = Window.partitionBy("user_name", "day").orderBy("at", F.asc_nulls_first("session_id"))
    events = events.withColumn("last_client", F.last("client", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    days = events.groupBy("user_name", "day").agg(F.max_by("client", F.when(F.col("client").isNotNull(), F.struct("at", "session_id"))).alias("day_client"))
    before = Window.partitionBy("user_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_name", "day", F.last("day_client", ignorenulls=True).over(before).alias("carried"))
    attempts = events.filter("is_success IS NOT NULL").join(days.filter("carried IS NOT NULL"), ["user_name", "day"], "left")
    client = F.coalesce("last_client", "carried")["client_application_id"]
    failed = F.col("is_success") == "NO"
    per_user = attempts.groupBy(client.alias("client_app_id"), "user_name").agg(F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("n_failed"))
    return per_user.groupBy("client_app_id").agg(
        F.sum("n").alias("attempts"), F.sum("n_failed").alias("failures"), F.count(F.when(F.col("n_failed") > 0, F.col("user_name"))).alias("failed_users")
    )


def inventory_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Where two inventories disagree on when a client, tool and account were last seen.

    ``status``: ``missing`` from or ``extra`` in the stored one, or its date is ``stale`` or ``ahead``.
    IP addresses are ignored. Both are stacked and grouped once, which also matches NULL keys.
    """
    keys = ["client_app_id", "app_version", "os", "tool", "user_name"]
    stacked = stored.select(*keys, "last_seen", F.lit(True).alias("kept")).unionByName(rebuilt.select(*keys, "last_seen", F.lit(False).alias("kept")))
    side = lambda kept: F.max(F.when(F.col("kept") == kept, F.col("last_seen")))
    both = stacked.groupBy(keys).agg(side(True).alias("stored_last_seen"), side(False).alias("rebuilt_last_seen"), F.bool_or("kept").alias("in_stored"), F.bool_and("kept").alias("only_stored"))
    status = (
        F.when(~F.col("in_stored"), "missing")
        .when(F.col("only_stored"), "extra")
        .when(F.col("stored_last_seen") < F.col("rebuilt_last_seen"), "stale")
        .when(F.col("stored_last_seen") > F.col("rebuilt_last_seen"), "ahead")
    )
    return both.withColumn("status", status).filter("status IS NOT NULL").select(*keys, "stored_last_seen", "rebuilt_last_seen", "status")
