"""Weekly deprecation snapshots and the history they form.

A snapshot counts known inventory rows per client, split by verdict: ``deprecated_count``
(below the end-of-support threshold) and ``supported_count`` (known and not below). A
NULL verdict counts on neither side. These are inventory rows, not sessions or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.calendar import date_literal
from versionwatch.operators.grading import grade
from versionwatch.schemas import HISTORY_COLUMNS


def status_counts(classified: DataFrame) -> DataFrame:
    """Known rows counted per (client name, verdict), as ``rcount``."""
    return (
        classified.filter(~F.col("is_unknown_driver"))
        .groupBy("app_name", "is_deprecated")
        .agg(F.count("app_version").alias("rcount"))
    )


VERSION_COLUMNS = ["app_name", "app_version", "ver_a", "ver_b", "ver_c"]


def graded_counts(inventory: DataFrame, policy: DataFrame) -> DataFrame:
    """``status_counts`` of an inventory that is not graded yet; each version is graded once, not each row."""
    return graded_version_counts(inventory.groupBy(VERSION_COLUMNS).agg(F.count("app_version").alias("n")), policy)


def graded_version_counts(versions: DataFrame, policy: DataFrame, *also: str) -> DataFrame:
    """``status_counts`` from the number ``n`` of rows per client version, kept apart by the columns ``also``."""
    known = grade(versions, policy).filter(~F.col("is_unknown_driver"))
    return known.groupBy("app_name", "is_deprecated", *also).agg(F.sum("n").alias("rcount"))


def _snapshot(counts: DataFrame, as_of, zero_filled: bool) -> DataFrame:
    def side(flag: bool):
        hit = F.col("is_deprecated") == F.lit(flag)
        total = F.sum(F.when(hit, F.col("rcount")))
        return F.coalesce(total, F.lit(0)) if zero_filled else total

    pivot = counts.groupBy("app_name").agg(
        side(True).cast("long").alias("deprecated_count"),
        side(False).cast("long").alias("supported_count"),
    )
    return pivot.select(
        date_literal(as_of).alias("week_of"),
        F.col("app_name").alias("client_name"),
        "deprecated_count",
        "supported_count",
    )


def snapshot_nullable(counts: DataFrame, as_of) -> DataFrame:
    """History rows dated ``as_of``; a verdict side without rows is NULL."""
    return _snapshot(counts, as_of, zero_filled=False)


def snapshot_zero_filled(counts: DataFrame, as_of) -> DataFrame:
    """History rows dated ``as_of``; a verdict side without rows is 0."""
    return _snapshot(counts, as_of, zero_filled=True)


def due_snapshots(
    classified: DataFrame | None, as_of, gap: int, changes: int, counts: DataFrame | None = None
) -> DataFrame | None:
    """The history rows a default refresh appends, or ``None``.

    The nullable snapshot when the checkpoint is six or more days old, and also the
    zero-filled one when the run changed more than one row and the gap exceeds six days,
    so a regular weekly run writes both. ``counts`` may pass ``status_counts`` already
    computed, so that both snapshots read it once; ``classified`` is not needed then.
    """
    counts = status_counts(classified) if counts is None else counts
    parts = []
    if gap >= 6:
        parts.append(snapshot_nullable(counts, as_of))
    if changes > 1 and gap > 6:
        parts.append(snapshot_zero_filled(counts, as_of))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """History with ``rows`` appended as they are: no deduplication."""
    return history.select(list(HISTORY_COLUMNS)).unionByName(rows.select(list(HISTORY_COLUMNS)))


def replace_week_rows(history: DataFrame, rows: DataFrame) -> DataFrame:
    """History with ``rows`` replacing any existing row of the same week and client."""
    kept = history.join(
        rows.select("week_of", "client_name"), ["week_of", "client_name"], "left_anti"
    )
    return kept.select(list(HISTORY_COLUMNS)).unionByName(rows.select(list(HISTORY_COLUMNS)))


def latest_per_week(history: DataFrame) -> DataFrame:
    """One row per (week, client): the largest non-NULL count on each side, else 0.

    This merges the doubled snapshots of a week, one NULL-filled and one zero-filled,
    and identical repeats. ``snapshots`` is the number of rows merged.
    """
    return history.groupBy("week_of", "client_name").agg(
        F.coalesce(F.max("deprecated_count"), F.lit(0)).cast("long").alias("deprecated_count"),
        F.coalesce(F.max("supported_count"), F.lit(0)).cast("long").alias("supported_count"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def deprecation_share(weekly: DataFrame) -> DataFrame:
    """Deprecated share of known rows per client and week; NULL when both counts are 0."""
    total = F.col("deprecated_count") + F.col("supported_count")
    share = F.when(total != 0, F.col("deprecated_count").cast("double") / total)
    return weekly.select("week_of", "client_name", share.alias("deprecated_share"))


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Change of each count since the client's previous snapshot, whatever the gap.

    The history has one row per client and week, so each window partition is small.
    """
    w = Window.partitionBy("client_name").orderBy("week_of")
    prev = {c: F.lag(c).over(w) for c in ("week_of", "deprecated_count", "supported_count")}
    return weekly.select(
        "client_name",
        "week_of",
        prev["week_of"].alias("previous_week_of"),
        (F.col("deprecated_count") - prev["deprecated_count"]).alias("deprecated_change"),
        (F.col("supported_count") - prev["supported_count"]).alias("supported_change"),
    )


def trend(history: DataFrame, names=()) -> DataFrame:
    """History rows of the chosen clients (exact names), unchanged; no names means all."""
    names = list(names or [])
    if not names:
        return history.select(list(HISTORY_COLUMNS))
    return history.filter(F.col("client_name").isin(names)).select(list(HISTORY_COLUMNS))


def snapshots_over_time(graded: DataFrame, weeks) -> DataFrame:
    """The zero-filled snapshot of every date of ``weeks``, from rows that stay once they are there.

    ``graded`` holds each inventory row once, with ``present_from``, the first weekly run that sees it. Rows
    are counted by client and that date first, so only these few counts are repeated for the weeks.
    """
    counts = (
        graded.filter(~F.col("is_unknown_driver"))
        .groupBy("app_name", "present_from")
        .agg(F.count_if("is_deprecated").alias("old"), F.count_if(~F.col("is_deprecated")).alias("current"))
    )
    later = F.filter(F.array(*map(date_literal, weeks)), lambda week: week >= F.col("present_from"))
    return counts.select(F.explode(later).alias("week_of"), F.col("app_name").alias("client_name"), "old", "current").groupBy(
        "week_of", "client_name"
    ).agg(F.sum("old").alias("deprecated_count"), F.sum("current").alias("supported_count"))
