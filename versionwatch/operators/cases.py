"""Upgrade cases: when an installation fell below its end-of-support threshold, and when it got out.

An installation is a client on one operating system, used by one account from one tool. At any time it has
the version of its latest session, graded by the latest catalog. A case lasts while that is deprecated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.columns import with_client_fields
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.operators.grading import deprecated, unknown_driver
from versionwatch.operators.inventory import kept_groups, parsed_sessions, tool_kept

INSTALLATION = ["user_name", "app_name", "os", "tool"]
_PARTS = ["ver_a", "ver_b", "ver_c"]


def installed_versions(sessions: DataFrame) -> DataFrame:
    """The version each installation has from each time on at which it has a session.

    Of sessions at one time the one with the largest id counts, which ``session_id`` keeps. Sessions of
    console and REST clients, without a tool or without a complete version are left out.
    """
    keys = ["user_name", "client_application_id", "client_application_version", "os", "tool", "created_on"]
    used = kept_groups(parsed_sessions(sessions).groupBy(keys).agg(F.max("session_id").alias("session_id"), tool_kept()))
    named = with_client_fields(used, "client_application_id", "client_application_version").dropna(subset=["app_name", *_PARTS])
    return latest_at_each_time(named.withColumnRenamed("client_application_version", "version"))


def latest_at_each_time(versions: DataFrame) -> DataFrame:
    """``versions`` with one row per installation and time."""
    found = versions.groupBy(*INSTALLATION, "created_on").agg(F.max(F.struct("session_id", "version", *_PARTS)).alias("l"))
    return found.select(*INSTALLATION, "created_on", "l.*")


def upgrade_cases(versions: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per case of the installations in ``versions`` (one row per time), by the catalogs of each time.

    ``policies`` holds the thresholds with the time they were in force. A case begins or ends by a
    ``session`` at that time, else by a new ``catalog``; an open one has no end. Sessions are first reduced, within
    days, to those that change the version, so that only changes are put in order per installation.
    """
    policies = policies.select("app_name", "valid_from", "valid_to", "is_supported", "near_end_of_support_version", "eol_a", "eol_b", "eol_c")
    downloads = broadcast_if_small(policies.select(F.col("valid_from").alias("created_on"), F.lit(True).alias("at_download")).distinct())
    within = Window.partitionBy(*INSTALLATION, F.to_date("created_on")).orderBy("created_on")
    marked = versions.join(downloads, "created_on", "left").withColumn("before", F.lag("version").over(within))
    changes = marked.filter("before IS NULL OR before != version OR at_download")
    ordered = Window.partitionBy(*INSTALLATION).orderBy("created_on")
    lasting = changes.withColumn("next_at", F.lead("created_on").over(ordered)).alias("v")
    overlap = (F.col("next_at").isNull() | (F.col("valid_from") < F.col("next_at"))) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("created_on")))
    graded = lasting.join(broadcast_if_small(policies).alias("p"), (F.col("v.app_name") == F.col("p.app_name")) & overlap).drop(F.col("p.app_name"))
    spans = graded.filter(deprecated(unknown_driver())).select(
        *INSTALLATION,
        "version",
        F.greatest("created_on", "valid_from").alias("start"),
        F.least("next_at", "valid_to").alias("end"),  # NULL only if both are
        (F.col("created_on") >= F.col("valid_from")).alias("by_session"),
        F.coalesce(F.col("next_at") <= F.coalesce("valid_to", "next_at"), F.lit(False)).alias("ended_by_session"),
    ).distinct()
    by_start = Window.partitionBy(*INSTALLATION).orderBy("start")
    first = ~F.lag("end").over(by_start).eqNullSafe(F.col("start"))
    numbered = spans.withColumn("first", first).withColumn("case", F.count_if("first").over(by_start))
    name = lambda by_session: F.when(by_session, "session").otherwise("catalog")
    cases = numbered.groupBy(*INSTALLATION, "case").agg(
        F.min("start").alias("opened_at"), F.min_by("by_session", "start").alias("opened"), F.max(F.struct("start", "end", "ended_by_session", "version")).alias("last")
    )
    return cases.select(
        *INSTALLATION,
        "opened_at",
        name(F.col("opened")).alias("opened_by"),
        F.col("last.end").alias("closed_at"),
        F.when(F.col("last.end").isNotNull(), name(F.col("last.ended_by_session"))).alias("closed_by"),
        F.col("last.version").alias("version"),
    )
