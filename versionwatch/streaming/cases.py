"""Keep upgrade cases from session files as they land.

Each micro-batch is reduced to the versions its installations had and stored under its batch id. When
the stream has caught up, the cases of the installations that have new sessions are worked out anew
from all their sessions, so late ones correct earlier cases; the others are carried over. A new catalog
download can touch any case, so then all are worked out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.operators.cases import INSTALLATION, installed_versions, latest_at_each_time, upgrade_cases
from versionwatch.operators.catalog import policies_over_time
from versionwatch.session import checkpointed, path_exists
from versionwatch.streaming.sources import batch_path, finished_batches, read_batches

VERSIONS_SCHEMA = (
    "user_name string, app_name string, os string, tool string, created_on timestamp, session_id long, version string, "
    "ver_a long, ver_b long, ver_c long, batch_id long"
)
CASES_SCHEMA = (
    "user_name string, app_name string, os string, tool string, opened_at timestamp, opened_by string, "
    "closed_at timestamp, closed_by string, version string"
)


class CaseStream:
    """``root`` holds ``progress``, ``versions`` (per micro-batch) and ``states``: numbered folders with all
    ``cases`` and, written last, what they were made of (``made_of``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        installed_versions(batch).write.mode("overwrite").parquet(batch_path(f"{self.root}/versions", batch_id))

    def run_until_caught_up(self, sessions: DataFrame) -> None:
        writer = sessions.writeStream.foreachBatch(self.store_batch).option("checkpointLocation", f"{self.root}/progress")
        writer.trigger(availableNow=True).start().awaitTermination()

    def write_cases(self, feed: DataFrame, tracked: DataFrame) -> DataFrame:
        """Bring the stored cases up to date with the batches so far and the given catalogs, and return them."""
        number = 0
        while path_exists(self.spark, f"{self.root}/states/{number}/made_of/_SUCCESS"):
            number += 1
        policies = checkpointed(policies_over_time(feed, tracked))
        catalogs = policies.agg(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0)), F.count(F.lit(1))).first()
        last = max(finished_batches(self.spark, f"{self.root}/versions"), default=-1)
        versions = read_batches(self.spark, f"{self.root}/versions", VERSIONS_SCHEMA)
        old = f"{self.root}/states/{number - 1}"
        made_of = self.spark.read.parquet(f"{old}/made_of").first() if number else None
        target = f"{self.root}/states/{number}"
        if made_of is None or (made_of.catalogs, made_of.n) != tuple(catalogs):
            cases = upgrade_cases(latest_at_each_time(versions), policies)
        else:
            touched = checkpointed(versions.filter(F.col("batch_id") > made_of.last_batch).select(INSTALLATION).distinct())
            same = lambda a, b: [a[key].eqNullSafe(b[key]) for key in INSTALLATION]
            anew = versions.join(touched, same(versions, touched), "left_semi")
            stored = self.spark.read.schema(CASES_SCHEMA).parquet(f"{old}/cases")
            carried = stored.join(touched, same(stored, touched), "left_anti")
            cases = carried.unionByName(upgrade_cases(latest_at_each_time(anew), policies))
        cases.write.mode("overwrite").parquet(f"{target}/cases")
        state = self.spark.createDataFrame([(last, *catalogs)], "last_batch long, catalogs long, n long")
        state.write.mode("overwrite").parquet(f"{target}/made_of")
        return self.spark.read.schema(CASES_SCHEMA).parquet(f"{target}/cases")
