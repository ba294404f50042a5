"""The client version catalog: flatten the version feed and join it to tracked clients.

Every download of the feed is one JSON array with an object per client. A download
whose payload is NULL or is not a JSON array is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.calendar import date_literal, ts_literal
from versionwatch.functions.columns import with_version_parts
from versionwatch.schemas import CATALOG_COLUMNS, FEED_ELEMENT_SCHEMA, POLICY_COLUMNS

_RENAMES = {
    "clientAppId": "app_name",
    "clientId": "client_id",
    "recommendedVersion": "recommended_version",
    "minimumSupportedVersion": "minimum_version",
    "minimumNearingEndOfSupportVersion": "near_end_of_support_version",
}


def parsable_downloads(feed: DataFrame) -> DataFrame:
    """Downloads whose payload is a JSON array, with the array parsed as ``elements``."""
    return feed.filter(F.json_array_length("payload").isNotNull()).select(
        "fetched_at", F.from_json("payload", FEED_ELEMENT_SCHEMA).alias("elements")
    )


def flatten_downloads(downloads: DataFrame) -> DataFrame:
    """One row per array element: ``fetched_at`` and the five catalog strings."""
    flat = downloads.select("fetched_at", F.inline("elements"))
    return flat.withColumnsRenamed(_RENAMES)


def catalog_history(feed: DataFrame) -> DataFrame:
    """Every parsable download flattened, to see thresholds as they were at any time."""
    return flatten_downloads(parsable_downloads(feed)).select(
        "fetched_at", *[c for c in CATALOG_COLUMNS if c != "eol_date"]
    )


def download_at(feed: DataFrame, as_of) -> DataFrame:
    """The latest parsable download fetched at or before ``as_of``."""
    valid = parsable_downloads(feed).filter(F.col("fetched_at") <= ts_literal(as_of))
    latest = valid.agg(F.max("fetched_at").alias("fetched_at"))
    return valid.join(latest, "fetched_at", "left_semi")


def download_fetched_on(feed: DataFrame, day) -> DataFrame:
    """The parsable download(s) fetched on a given UTC date."""
    return parsable_downloads(feed).filter(F.to_date("fetched_at") == date_literal(day))


def flatten_version_feed(downloads: DataFrame, as_of) -> DataFrame:
    """Catalog rows of the given download(s), dated by the load date ``as_of``."""
    flat = flatten_downloads(downloads)
    return flat.withColumn("eol_date", date_literal(as_of)).select(CATALOG_COLUMNS)


def load_version_catalog(feed: DataFrame, as_of) -> DataFrame:
    """The catalog loaded at ``as_of``: one row per element of the latest parsable download."""
    return flatten_version_feed(download_at(feed, as_of), as_of)


def version_policy(catalog: DataFrame, tracked: DataFrame) -> DataFrame:
    """Catalog rows of tracked clients with the end-of-support threshold split into integers.

    An inner join on the exact name: a client missing on either side drops out.
    """
    joined = catalog.join(tracked.select("app_name", "is_supported"), "app_name", "inner")
    return with_version_parts(joined, "near_end_of_support_version", "eol").select(POLICY_COLUMNS)


def policies_over_time(feed: DataFrame, tracked: DataFrame) -> DataFrame:
    """The policy of every parsable download, in force from ``valid_from`` until ``valid_to``.

    ``valid_to`` is the time of the next download, NULL for the newest. Downloads are few (one row
    each), so numbering them in one window is cheap.
    """
    downloads = parsable_downloads(feed)
    later = F.lead("fetched_at").over(Window.orderBy("fetched_at"))
    spans = downloads.select("fetched_at").distinct().withColumn("valid_to", later)
    rows = flatten_downloads(downloads).join(spans, "fetched_at").join(tracked.select("app_name", "is_supported"), "app_name")
    return with_version_parts(rows, "near_end_of_support_version", "eol").withColumnRenamed("fetched_at", "valid_from")


def graded_client_names(policy: DataFrame) -> DataFrame:
    """Names of the policy rows that are graded; not deduplicated."""
    return policy.filter(F.col("is_supported")).select("app_name")


def catalog_is_stale(policy: DataFrame, check_date) -> DataFrame:
    """One row: is any policy row's ``eol_date`` before ``check_date``? Empty counts as fresh."""
    stale = F.datediff(date_literal(check_date), F.col("eol_date")) > 0
    return policy.agg(F.coalesce(F.bool_or(stale), F.lit(False)).alias("is_stale"))


def threshold_changes(feed: DataFrame) -> DataFrame:
    """Where a client's end-of-support threshold differs between consecutive downloads.

    The downloads (one row each, a small table) are numbered in time order; each
    download's rows are then joined to the previous download's rows on the client name.
    A value against NULL differs; NULL against NULL does not.
    """
    downloads = parsable_downloads(feed)
    order = Window.orderBy("fetched_at")
    numbered = downloads.select("fetched_at").withColumn(
        "previous_fetched_at", F.lag("fetched_at").over(order)
    )
    # A repeated array element is one client's threshold, stated twice.
    rows = flatten_downloads(downloads).select(
        "fetched_at", "app_name", F.col("near_end_of_support_version").alias("threshold")
    ).distinct()
    current = rows.join(numbered, "fetched_at")
    previous = rows.select(
        F.col("fetched_at").alias("previous_fetched_at"),
        "app_name",
        F.col("threshold").alias("old_threshold"),
    )
    pairs = current.join(previous, ["previous_fetched_at", "app_name"], "inner")
    return pairs.filter(~F.col("old_threshold").eqNullSafe(F.col("threshold"))).select(
        "app_name",
        F.col("fetched_at").alias("changed_at"),
        "old_threshold",
        F.col("threshold").alias("new_threshold"),
    )
