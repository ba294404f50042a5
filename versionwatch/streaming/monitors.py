"""Streaming monitors over arriving sessions: daily counts, login IPs, alerts, quarantine.

Repeated session rows are removed with Spark's stateful ``dropDuplicates`` on
``session_id``; copies can arrive arbitrarily late, so that state has no watermark and
belongs in a disk-backed state store (RocksDB) on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionwatch.functions.columns import client_name, with_client_fields
from versionwatch.operators.grading import grade
from versionwatch.operators.inventory import audited_sessions
from versionwatch.operators.logs import quarantine_reason
from versionwatch.session import checkpointed
from versionwatch.streaming.sources import batch_path, read_batches


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# Daily counts ---------------------------------------------------------------------

DAILY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_daily_client_counts(sessions: DataFrame, root: str) -> None:
    """Keep per (day, client, account) session counts in streaming state.

    Deduplicated sessions are counted per (day, client name, account); each batch
    writes the counts it changed, which are absolute values from the state store. A
    late row simply updates the count of its own day.
    """
    counted = (
        sessions.dropDuplicates(["session_id"])
        .select(
            F.to_date("created_on").alias("session_date"),
            client_name("client_application_id").alias("app_name"),
            "user_name",
        )
        .groupBy("session_date", "app_name", "user_name")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{root}/counts", batch_id))

    _run(counted.writeStream.outputMode("update").foreachBatch(write), f"{root}/progress")


def daily_client_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and accounts per (day, client name) from the stored counts."""
    state = read_batches(spark, f"{root}/counts", DAILY_STATE_SCHEMA)
    latest = state.groupBy("session_date", "app_name", "user_name").agg(
        F.max("sessions").alias("sessions")
    )
    return latest.groupBy("session_date", "app_name").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
    )


# Session IPs ----------------------------------------------------------------------


def run_session_ips(sessions: DataFrame, logins: DataFrame, root: str) -> None:
    """Attach each distinct session to its login's IP; append-only Parquet output.

    The file sink records committed files in its own log, so each row lands once even
    when a batch is replayed.
    """
    ips = logins.select("event_id", "client_ip")
    joined = sessions.dropDuplicates(["session_id"]).join(
        ips, F.col("login_event_id") == F.col("event_id"), "inner"
    )
    out = joined.select("session_id", "created_on", "user_name", "client_application_id", "client_ip")
    _run(out.writeStream.format("parquet").option("path", f"{root}/output").outputMode("append"), f"{root}/progress")


# Deprecated-version alerts ------------------------------------------------------------

ALERT_KEY = ["user_name", "client_application_id", "client_application_version"]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("client_application_id", T.StringType()),
        T.StructField("client_application_version", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def deprecated_sessions(sessions: DataFrame, policy: DataFrame) -> DataFrame:
    """Sessions of named client libraries graded by the inventory rules; deprecated ones."""
    kept = audited_sessions(sessions)
    parts = with_client_fields(kept, "client_application_id", "client_application_version")
    graded = grade(parts, policy)
    return graded.filter(F.col("is_deprecated"))


def run_deprecated_alerts(sessions: DataFrame, policy: DataFrame, root: str) -> None:
    """Emit one alert per (account, client id, version) on its first deprecated session.

    The state store keeps the earliest session of each key and when that arrived, so no batch reads
    earlier output. A key that arrives for the first time is an alert; a late session earlier than
    an alert's ``first_seen`` is a correction. Both are keyed by batch id, so a replayed batch,
    which has its time again, rewrites the same rows.
    """
    now = F.current_timestamp()  # the same for all rows of a batch
    earliest = (
        deprecated_sessions(sessions, policy)
        .withColumn("arrived", now)
        .groupBy(ALERT_KEY)
        .agg(F.min("arrived").alias("alerted"), F.min(F.struct("created_on", "arrived")).alias("first"))
    )
    changed = earliest.filter(F.col("first.arrived") == now).select(
        *ALERT_KEY, F.col("first.created_on").alias("first_seen"), (F.col("alerted") == now).alias("is_new")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        found = checkpointed(batch)
        for table, part in (("alerts", F.col("is_new")), ("corrections", ~F.col("is_new"))):
            found.filter(part).drop("is_new").write.mode("overwrite").parquet(batch_path(f"{root}/{table}", batch_id))

    _run(changed.writeStream.outputMode("update").foreachBatch(write), f"{root}/progress")


def deprecated_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with its earliest ``first_seen`` after corrections."""
    alerts = read_batches(spark, f"{root}/alerts", ALERT_SCHEMA)
    fixes = read_batches(spark, f"{root}/corrections", ALERT_SCHEMA)
    return alerts.unionByName(fixes).groupBy(ALERT_KEY).agg(F.min("first_seen").alias("first_seen"))


# Quarantine ---------------------------------------------------------------------------

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_quarantine(sessions: DataFrame, root: str) -> None:
    """Split distinct arriving sessions into clean rows and quarantined rows with a reason."""
    checked = sessions.dropDuplicates(["session_id"]).withColumn("reason", quarantine_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = checkpointed(batch)
        stored.filter("reason IS NULL").drop("reason").write.mode("overwrite").parquet(
            batch_path(f"{root}/clean", batch_id)
        )
        stored.filter("reason IS NOT NULL").select("session_id", "reason").write.mode(
            "overwrite"
        ).parquet(batch_path(f"{root}/quarantined", batch_id))

    _run(checked.writeStream.foreachBatch(write), f"{root}/progress")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantined", QUARANTINE_SCHEMA).select("session_id", "reason")
