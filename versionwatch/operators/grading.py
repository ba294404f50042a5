"""Grade inventory rows against the version policy.

``is_unknown_driver``: the row cannot be graded (no client name, an incomplete version,
no policy row, an ungraded client or no threshold). ``is_deprecated``: a known row whose
(major, minor, patch) is strictly below the nearing-end-of-support threshold; equal is
not deprecated, and an incomplete threshold can leave the verdict NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionwatch.functions.columns import below_version, version_part
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.schemas import CLASSIFIED_COLUMNS, INVENTORY_GRAIN

_POLICY_FIELDS = [
    "app_name",
    "client_id",
    "is_supported",
    "near_end_of_support_version",
    "minimum_version",
    "recommended_version",
    "eol_a",
    "eol_b",
    "eol_c",
]


def unknown_driver(prefix: str = "") -> Column:
    """The row cannot be graded; policy columns are read with the given name prefix."""
    threshold = F.col(prefix + "near_end_of_support_version")
    return (
        F.col("app_name").isNull()
        | F.col("ver_a").isNull()
        | F.col("ver_b").isNull()
        | F.col("ver_c").isNull()
        | ~F.col(prefix + "is_supported")
        | threshold.isNull()
        | (threshold == "")
    )


def deprecated(unknown: Column, prefix: str = "") -> Column:
    """Known and strictly below the threshold; false when unknown (also when undecided)."""
    below = below_version(
        "ver_a", "ver_b", "ver_c", prefix + "eol_a", prefix + "eol_b", prefix + "eol_c"
    )
    return F.when(~unknown, below).otherwise(F.lit(False))


def attach_policy(inventory: DataFrame, policy: DataFrame) -> DataFrame:
    """Left join on the exact client name; the policy side is broadcast after a size check."""
    return inventory.join(broadcast_if_small(policy.select(_POLICY_FIELDS)), "app_name", "left")


def grade(inventory: DataFrame, policy: DataFrame) -> DataFrame:
    """Inventory rows with their policy columns and both verdicts."""
    joined = attach_policy(inventory, policy)
    return joined.withColumn("is_unknown_driver", unknown_driver()).withColumn(
        "is_deprecated", deprecated(F.col("is_unknown_driver"))
    )


def classify(inventory: DataFrame, policy: DataFrame) -> DataFrame:
    """The graded inventory: eleven columns, one row per inventory row and policy match."""
    return grade(inventory, policy).select(CLASSIFIED_COLUMNS)


def _below_named(version_column: str) -> Column:
    parts = [version_part(version_column, i) for i in (1, 2, 3)]
    return F.coalesce(below_version("ver_a", "ver_b", "ver_c", *parts), F.lit(False))


def support_tier(inventory: DataFrame, policy: DataFrame) -> DataFrame:
    """Place each graded row in one tier: unknown, unsupported, deprecated, outdated, current.

    "Below X" uses the deprecation rule against version X, and a NULL answer counts as
    not below.
    """
    graded = grade(inventory, policy)
    tier = (
        F.when(F.col("is_unknown_driver"), "unknown")
        .when(_below_named("minimum_version"), "unsupported")
        .when(F.coalesce(F.col("is_deprecated"), F.lit(False)), "deprecated")
        .when(_below_named("recommended_version"), "outdated")
        .otherwise("current")
    )
    return graded.select(*INVENTORY_GRAIN, "app_name", tier.alias("tier"))


def regrade(inventory: DataFrame, old_policy: DataFrame, new_policy: DataFrame) -> DataFrame:
    """Rows whose verdicts differ between two policies, NULL-safe.

    Both policies are broadcast and joined in one pass over the inventory, so the graded
    inventory is never joined to itself.
    """
    df = inventory
    for tag, policy in (("old", old_policy), ("new", new_policy)):
        prefix = f"{tag}_"
        # A repeated catalog element grades a row once.
        side = policy.select(
            "app_name", *[F.col(c).alias(prefix + c) for c in _POLICY_FIELDS if c != "app_name"]
        ).distinct()
        df = df.join(broadcast_if_small(side), "app_name", "left")
        df = df.withColumn(prefix + "unknown", unknown_driver(prefix))
        df = df.withColumn(prefix + "deprecated", deprecated(F.col(prefix + "unknown"), prefix))
    changed = ~F.col("old_unknown").eqNullSafe(F.col("new_unknown")) | ~F.col(
        "old_deprecated"
    ).eqNullSafe(F.col("new_deprecated"))
    return df.filter(changed).select(
        *INVENTORY_GRAIN, "old_unknown", "old_deprecated", "new_unknown", "new_deprecated"
    )
