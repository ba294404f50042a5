"""Fold a refresh's change set into the stored inventory.

Default rules, as the weekly refresh has always applied them: match on (client id, os,
tool, IP) with plain equality, so a NULL never matches; a matched stored row takes the
latest date among its matching change rows (it may move back) and keeps everything
else; every unmatched change row is inserted.

Idempotent rules: match on all six grain columns with NULL equal to NULL, keep the later
date, and insert the rest. Applying the same change set twice changes nothing.

The merged inventory carries ``last_action`` ('kept', 'updated' or 'inserted'), from which
the insert and update counts are read without another join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.dimensions import BROADCAST_ROW_LIMIT, broadcast_if_small
from versionwatch.operators.snapshots import VERSION_COLUMNS
from versionwatch.schemas import DELTA_GRAIN, INVENTORY_COLUMNS, MERGE_KEY


def _key_match(left_keys, right_keys, null_safe: bool):
    pairs = [
        F.col(a).eqNullSafe(F.col(b)) if null_safe else F.col(a) == F.col(b)
        for a, b in zip(left_keys, right_keys)
    ]
    return reduce(lambda x, y: x & y, pairs)


def merge_inventory(
    inventory: DataFrame,
    delta: DataFrame,
    idempotent: bool = False,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """The merged inventory with a ``last_action`` column.

    The change set is reduced to one row per merge key (its latest date). When that is
    small enough to broadcast (checked), the stored inventory is only scanned, never
    shuffled: updates are a broadcast left join, and inserts are the change rows whose
    key is not among the stored keys found by a broadcast semi-join. A larger change set
    falls back to shuffle joins on the key, with adaptive execution splitting skew.
    """
    keys = DELTA_GRAIN if idempotent else MERGE_KEY
    dkeys = [f"_d_{k}" for k in keys]
    inv = inventory.select(INVENTORY_COLUMNS)

    latest = delta.groupBy(keys).agg(F.max("last_seen").alias("_delta_seen"))
    latest = latest.select(*[F.col(k).alias(d) for k, d in zip(keys, dkeys)], "_delta_seen")
    side = broadcast_if_small(latest, broadcast_limit)
    small = side is not latest

    target = inv.join(side, _key_match(keys, dkeys, idempotent), "left")
    matched = F.col("_delta_seen").isNotNull()
    new_seen = F.greatest("last_seen", "_delta_seen") if idempotent else F.col("_delta_seen")
    target = target.withColumn(
        "last_action", F.when(matched, F.lit("updated")).otherwise(F.lit("kept"))
    ).withColumn("last_seen", F.when(matched, new_seen).otherwise(F.col("last_seen")))
    target = target.select(*INVENTORY_COLUMNS, "last_action")

    stored = inv.select(*[F.col(k).alias(d) for k, d in zip(keys, dkeys)])
    if small:
        # Only the stored keys the change set touches: a broadcast semi-join, then small.
        touched = side.select(*[F.col(d).alias(f"_t{d}") for d in dkeys])
        stored = stored.join(
            F.broadcast(touched), _key_match(dkeys, [f"_t{d}" for d in dkeys], idempotent), "left_semi"
        )
        stored = F.broadcast(stored.distinct())
    else:
        # Only existence matters, so the stored keys are deduplicated: many stored rows
        # can share one merge key, and the right side of an anti-join cannot be split.
        stored = stored.distinct()
    inserts = delta.select(INVENTORY_COLUMNS).join(
        stored, _key_match(keys, dkeys, idempotent), "left_anti"
    )
    inserts = inserts.select(*INVENTORY_COLUMNS, F.lit("inserted").alias("last_action"))
    return target.unionByName(inserts)


def merge_in_order(inventory: DataFrame, changes: DataFrame, runs: int) -> DataFrame:
    """Merge several change sets one after another by the default rules, in one pass.

    ``changes`` holds the change sets with their number ``run``, from 1 to ``runs``. By these rules a
    merge key enters the inventory once, with all rows of the first change set that has it; later
    ones only move its date. So each row is stored once, with the ``run`` that inserted it (0: it was
    there before) and, as ``seen_<run>``, the date that each change set has for its key. A row with a
    NULL in its key matches nothing: it is inserted each time and keeps its date.
    ``inventory_after`` reads the inventory that a run leaves.
    """
    stored = inventory.select(*INVENTORY_COLUMNS, F.lit(0).alias("run"))
    rows = stored.unionByName(changes.select(*INVENTORY_COLUMNS, "run"))
    seen = [F.max(F.when(F.col("run") == run, F.col("last_seen"))).alias(f"seen_{run}") for run in range(1, runs + 1)]
    dates = rows.dropna(subset=MERGE_KEY).groupBy(MERGE_KEY).agg(F.min("run").alias("_first"), *seen)
    # There is one row of dates per key, so they can be hashed: neither side is sorted by four long texts.
    joined = rows.join(dates.hint("shuffle_hash"), MERGE_KEY, "left")
    return joined.filter(F.col("_first").isNull() | (F.col("run") == F.col("_first"))).drop("_first")


def inventory_after(merged: DataFrame, run: int) -> DataFrame:
    """The inventory after change set ``run`` of ``merge_in_order``, with its ``last_action`` column."""
    dates = [F.when(F.col("run") < i, F.col(f"seen_{i}")) for i in range(run, 0, -1)]
    action = F.when(F.col("run") == run, "inserted").when(dates[0].isNotNull(), "updated").otherwise("kept")
    present = merged.filter(F.col("run") <= run).withColumn("last_action", action)
    return present.withColumn("last_seen", F.coalesce(*dates, "last_seen")).select(*INVENTORY_COLUMNS, "last_action")


def tallies_in_order(merged: DataFrame, runs: int) -> DataFrame:
    """What all runs of ``merge_in_order`` did, counted in one pass by client version and inserting ``run``.

    ``n`` counts the rows with a version, ``inserted`` all rows, and ``updated_<run>`` those that a later
    run dated anew. Rows stay once they are in, so the sums up to a run describe the inventory it left.
    """
    updated = [F.count(F.when(F.col("run") < i, F.col(f"seen_{i}"))).alias(f"updated_{i}") for i in range(1, runs + 1)]
    return merged.groupBy("run", *VERSION_COLUMNS).agg(
        F.count("app_version").alias("n"), F.count(F.lit(1)).alias("inserted"), *updated
    )


def merge_counts(merged: DataFrame) -> DataFrame:
    """One row: rows inserted, rows updated and the summary message.

    A matched row counts as updated even when its date did not change.
    """
    counts = merged.agg(
        F.count_if(F.col("last_action") == "inserted").cast("long").alias("rows_inserted"),
        F.count_if(F.col("last_action") == "updated").cast("long").alias("rows_updated"),
    )
    message = F.concat(
        F.col("rows_inserted").cast("string"),
        F.lit(" rows inserted, and "),
        F.col("rows_updated").cast("string"),
        F.lit(" rows updated in sessions."),
    )
    return counts.withColumn("message", message)
