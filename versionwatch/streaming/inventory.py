"""Keep the inventory and its weekly history current continuously.

Every micro-batch of sessions is reduced to a change set (joined to the login log and
grouped on the full six-column grain) and stored under its batch id; sessions whose
login has not landed yet are stored beside it. When the stream has caught up, the batches
that are new are folded into the changes kept so far, and sessions still waiting are joined to
the login log as it then is. A change says since when and until when its row was seen. Both are
an extreme per key, so nothing depends on batch boundaries, late or repeated rows, or replayed batches.

The inventory takes the changes by the idempotent merge: full grain, NULL equal to NULL, the
later ``last_seen`` wins. The history counts the rows there were at each weekly run, so a row
that arrives late corrects the weeks it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionwatch.functions.calendar import weekly_run_after
from versionwatch.operators.grading import grade
from versionwatch.operators.inventory import (
    SESSION_KEYS,
    created_between,
    delta_of_groups,
    logins_within,
    parsed_sessions,
    per_login_groups,
)
from versionwatch.operators.merge import merge_inventory
from versionwatch.operators.snapshots import snapshots_over_time
from versionwatch.schemas import DELTA_GRAIN, HISTORY_COLUMNS, INVENTORY_COLUMNS, INVENTORY_SCHEMA
from versionwatch.session import checkpointed, path_exists
from versionwatch.streaming.sources import batch_path, finished_batches, read_batches

_FIRST = T.StructField("first_at", T.TimestampType())
CHANGE_SCHEMA = T.StructType([*INVENTORY_SCHEMA.fields, _FIRST])
PENDING_SCHEMA = T.StructType(
    [
        *[T.StructField(name, T.StringType()) for name in SESSION_KEYS],
        T.StructField("login_event_id", T.LongType()),
        T.StructField("last_seen", T.DateType()),
        _FIRST,
    ]
)
_BATCH = T.StructField("batch_id", T.LongType())


def _extremes() -> list:
    return [F.max("last_seen").alias("last_seen"), F.min("first_at").alias("first_at")]


class InventoryStream:
    """Fold arriving sessions into a stored inventory.

    ``root`` holds ``progress`` (the stream checkpoint), ``deltas`` and ``pending`` (per micro-batch, its
    change set and its sessions without login), ``folded`` (all changes so far, one numbered folder
    per fold) and, once asked for, ``inventory`` and ``history``.

    ``logins`` is a DataFrame, or a function returning one, read again for every
    micro-batch and fold, so that logins landing after their sessions are seen
    however late they are. Sessions that wait are reduced to one row per login id and client.
    """

    def __init__(self, spark: SparkSession, logins, root: str, since=None):
        self.spark = spark
        self.logins = logins
        self.root = root.rstrip("/")
        self.since = since

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def pending(self) -> str:
        return f"{self.root}/pending"

    def current_logins(self) -> DataFrame:
        return self.logins() if callable(self.logins) else self.logins

    def _matched(self, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The change set of stored session groups whose login is known, and the groups without one.

        Both are taken from one stored join, so the login log is read once.
        """
        logins = logins_within(self.current_logins(), groups)
        rows = checkpointed(delta_of_groups(groups, logins, "first_at", keep_waiting=True))
        waits = F.col("login_event_id").isNotNull()
        unmatched = rows.filter(waits).withColumnsRenamed(
            {"client_app_id": "client_application_id", "app_version": "client_application_version"}
        )
        return rows.filter(~waits).drop("login_event_id"), unmatched.select(PENDING_SCHEMA.fieldNames())

    def fold_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's change set and the sessions without login; a replay rewrites both.

        The change set is written last and marks a finished batch.
        """
        parsed = parsed_sessions(batch if self.since is None else created_between(batch, self.since, None))
        groups = checkpointed(per_login_groups(parsed).select(PENDING_SCHEMA.fieldNames()))
        changes, unmatched = self._matched(groups)
        unmatched.write.mode("overwrite").parquet(batch_path(self.pending, batch_id))
        changes.write.mode("overwrite").parquet(batch_path(self.deltas, batch_id))

    def start(self, sessions: DataFrame, available_now: bool = True):
        writer = sessions.writeStream.foreachBatch(self.fold_batch).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_until_caught_up(self, sessions: DataFrame) -> None:
        query = self.start(sessions, available_now=True)
        query.awaitTermination()

    def _fold_folder(self) -> tuple[int, str | None]:
        """The number of finished folds and the folder of the latest."""
        number = 0
        while path_exists(self.spark, f"{self.root}/folded/{number}/batches/_SUCCESS"):
            number += 1
        return number, f"{self.root}/folded/{number - 1}" if number else None

    def _read_fold(self, folder: str | None, table: str, schema: T.StructType) -> DataFrame:
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/{table}")

    def fold(self) -> DataFrame:
        """Fold the batches that are new into the changes kept so far, each batch once; return the changes.

        The list of folded batches is written last, so an interrupted fold is simply done again.
        """
        number, folder = self._fold_folder()
        listed = self._read_fold(folder, "batches", T.StructType([_BATCH])).agg(F.max("batch_id")).first()[0]
        new = [i for i in finished_batches(self.spark, self.deltas) if listed is None or i > listed]
        waiting = self._read_fold(folder, "waiting", PENDING_SCHEMA)
        changes = self._read_fold(folder, "changes", CHANGE_SCHEMA)
        if new:
            bounds = F.col("batch_id").between(new[0], new[-1])
            pending = read_batches(self.spark, self.pending, T.StructType([*PENDING_SCHEMA.fields, _BATCH]))
            waiting = waiting.unionByName(pending.filter(bounds).drop("batch_id"))
            deltas = read_batches(self.spark, self.deltas, T.StructType([*CHANGE_SCHEMA.fields, _BATCH]))
            changes = changes.unionByName(deltas.filter(bounds).drop("batch_id"))
        waiting = waiting.groupBy(*SESSION_KEYS, "login_event_id").agg(*_extremes())
        late, unmatched = self._matched(checkpointed(waiting))
        others = [F.any_value(c).alias(c) for c in INVENTORY_COLUMNS if c not in (*DELTA_GRAIN, "last_seen")]
        folded = changes.unionByName(late).groupBy(DELTA_GRAIN).agg(*_extremes(), *others)
        target = f"{self.root}/folded/{number}"
        folded.select(CHANGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{target}/changes")
        unmatched.write.mode("overwrite").parquet(f"{target}/waiting")
        last = new[-1] if new else listed
        self.spark.createDataFrame([(last,)], T.StructType([_BATCH])).write.mode("overwrite").parquet(f"{target}/batches")
        return self._read_fold(target, "changes", CHANGE_SCHEMA)

    def compact(self, base: DataFrame) -> DataFrame:
        """Merge ``base`` with all changes and store the result."""
        merged = merge_inventory(base, self.fold().select(INVENTORY_COLUMNS), idempotent=True)
        merged.write.mode("overwrite").parquet(f"{self.root}/inventory")
        return self.spark.read.parquet(f"{self.root}/inventory").select(INVENTORY_COLUMNS)

    def write_history(self, base: DataFrame, policy: DataFrame, weeks) -> DataFrame:
        """Store the deprecation counts of every weekly run of ``weeks`` (their dates), by the changes folded last.

        A run counts the rows of ``base`` and those of sessions created before it, however late they came.
        """
        _, folder = self._fold_folder()
        changes = self._read_fold(folder, "changes", CHANGE_SCHEMA)
        dated = changes.withColumn("present_from", weekly_run_after(F.col("first_at"))).drop("first_at")
        always = base.select(INVENTORY_COLUMNS).withColumn("present_from", F.lit("0001-01-01").cast("date"))
        others = [F.any_value(c).alias(c) for c in INVENTORY_COLUMNS if c not in DELTA_GRAIN]
        rows = always.unionByName(dated).groupBy(DELTA_GRAIN).agg(F.min("present_from").alias("present_from"), *others)
        counts = snapshots_over_time(grade(rows, policy), weeks)
        counts.select(list(HISTORY_COLUMNS)).write.mode("overwrite").parquet(f"{self.root}/history")
        return self.spark.read.parquet(f"{self.root}/history")
