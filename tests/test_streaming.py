"""Streaming jobs give the batch answer whatever the micro-batch boundaries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, duck
from versionwatch.functions.calendar import hours_before_hour
from versionwatch.plans import calendar as cal
from versionwatch.plans import expected_sql as ref
from versionwatch.plans.jobs import AuditInputs, bootstrap, inventory_of, policy_of
from versionwatch.schemas import INVENTORY_SCHEMA, SESSIONS_SCHEMA
from versionwatch.streaming import monitors, queries
from versionwatch.streaming.inventory import CHANGE_SCHEMA, InventoryStream
from versionwatch.streaming.sources import finished_batches, session_stream


def _land_in_files(spark, data_dir, files):
    """The session log split into several files, so the stream sees several batches."""
    landing = tempfile.mkdtemp(prefix="landing-") + "/sessions"
    sessions = spark.read.parquet(f"{data_dir}/sessions.parquet").select(
        [f.name for f in SESSIONS_SCHEMA.fields]
    )
    sessions.withColumn("_k", F.monotonically_increasing_id()).repartitionByRange(files, "_k").drop(
        "_k"
    ).write.parquet(landing)
    return landing


def test_inventory_stream_in_many_batches(spark, data_dir):
    inputs = AuditInputs.read(spark, data_dir)
    root = tempfile.mkdtemp(prefix="stream-")
    bootstrap(inputs, f"{root}/state", cal.AUDIT_AT)
    landing = _land_in_files(spark, data_dir, 4)
    job = InventoryStream(spark, inputs.logins, root, since=hours_before_hour(cal.AUDIT_AT, 2))
    job.run_until_caught_up(session_stream(spark, landing, max_files_per_trigger=1))
    commits = [p for p in os.listdir(f"{root}/progress/commits") if p.isdigit()]
    assert len(commits) == 4
    result = job.compact(inventory_of(spark, f"{root}/state"))
    assert not diff(result, duck(data_dir), ref.STREAM_INVENTORY_SQL)


def test_history_corrects_earlier_weeks_and_reads_each_batch_once(spark, data_dir):
    """The log lands newest first in two goes, so the second one changes every week of the history."""
    inputs = AuditInputs.read(spark, data_dir)
    root = tempfile.mkdtemp(prefix="weekly-")
    bootstrap(inputs, f"{root}/state", cal.AUDIT_AT)
    base, policy = inventory_of(spark, f"{root}/state"), policy_of(spark, f"{root}/state")
    weeks = ["2024-06-09", "2024-06-16", "2024-06-23", "2024-06-30"]
    middle = F.lit("2024-06-14").cast("timestamp")
    histories = []
    for part in (F.col("created_on") >= middle, F.col("created_on") < middle):
        inputs.sessions.filter(part).repartition(2).write.mode("append").parquet(f"{root}/landing")
        job = InventoryStream(spark, inputs.logins, root, since=hours_before_hour(cal.AUDIT_AT, 2))
        job.run_until_caught_up(session_stream(spark, f"{root}/landing", max_files_per_trigger=1))
        folded = set(finished_batches(spark, job.deltas))
        job.compact(base)
        histories.append({(str(r.week_of), r.client_name): r.deprecated_count + r.supported_count for r in job.write_history(base, policy, weeks).collect()})
        # A batch that has been folded is not read again.
        for batch in folded:
            spark.createDataFrame([], CHANGE_SCHEMA).write.mode("overwrite").parquet(f"{job.deltas}/batch_id={batch}")
    assert not diff(job.compact(base), duck(data_dir), ref.STREAM_INVENTORY_SQL)
    assert not diff(job.write_history(base, policy, weeks), duck(data_dir), ref.STREAM_WEEKLY_HISTORY_SQL)
    assert any(histories[0].get(key, 0) < count for key, count in histories[1].items() if key[0] == weeks[0])


def test_replayed_batch_rewrites_the_same_output(spark, data_dir):
    inputs = AuditInputs.read(spark, data_dir)
    root = tempfile.mkdtemp(prefix="replay-")
    job = InventoryStream(spark, inputs.logins, root, since=hours_before_hour(cal.AUDIT_AT, 2))
    batch = inputs.sessions.filter(F.col("created_on") >= F.lit("2024-06-01").cast("timestamp"))
    job.fold_batch(batch, 7)
    first = sorted(map(tuple, spark.read.parquet(f"{root}/deltas").collect()), key=str)
    job.fold_batch(batch, 7)
    again = sorted(map(tuple, spark.read.parquet(f"{root}/deltas").collect()), key=str)
    assert first == again and first


def test_daily_counts_stream_in_many_batches(spark, data_dir):
    landing = _land_in_files(spark, data_dir, 3)
    root = tempfile.mkdtemp(prefix="daily-")
    monitors.run_daily_client_counts(session_stream(spark, landing, max_files_per_trigger=1), root)
    assert not diff(monitors.daily_client_counts(spark, root), duck(data_dir), ref.STREAM_DAILY_CLIENT_COUNTS_SQL)


def test_alerts_stream_in_many_batches(spark, data_dir):
    landing = _land_in_files(spark, data_dir, 3)
    root = tempfile.mkdtemp(prefix="alerts-")
    from versionwatch.plans.grading import audit_policy

    policy = audit_policy(spark, data_dir).checkpoint(eager=True)
    monitors.run_deprecated_alerts(session_stream(spark, landing, max_files_per_trigger=1), policy, root)
    assert not diff(monitors.deprecated_alerts(spark, root), duck(data_dir), ref.STREAM_DEPRECATED_ALERTS_SQL)
    # A correction is earlier than what was known before.
    told = {}
    for r in sorted(spark.read.parquet(f"{root}/alerts").unionByName(spark.read.parquet(f"{root}/corrections")).collect(), key=lambda r: r.batch_id):
        assert told.get(r[:3], r.first_seen) >= r.first_seen
        told[r[:3]] = r.first_seen
    # Each alert key was appended once.
    alerts = spark.read.parquet(f"{root}/alerts")
    assert alerts.count() == alerts.select("user_name", "client_application_id", "client_application_version").distinct().count()


def test_sessions_wait_for_late_logins(spark):
    from tests.fixtures import environment, ts

    # Made-up sessions and logins: logins 2 and 3 land only after the first batch.
    sessions = [
        (1, ts("2024-06-03 10:00:00"), "u1", 1, "JDBC 3.13.9", "3.13.9", environment("Linux", "etl")),
        (2, ts("2024-06-03 10:30:00"), "u2", 2, "JDBC 3.13.9", "3.13.9", environment("Linux", "etl")),
        (3, ts("2024-06-03 06:00:00"), "u3", 3, "ODBC 3.1.3", "3.1.3", environment("Linux", "etl")),
    ]
    login_rows = {"now": [(1, "10.0.0.1")]}

    def logins():
        return spark.createDataFrame(login_rows["now"], "event_id long, client_ip string")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SESSIONS_SCHEMA.fields)
    everything = [(1, "10.0.0.1"), (2, "10.0.0.2"), (3, "10.0.0.3")]
    for batches in ([sessions], [sessions[:1], sessions[1:]]):
        root = tempfile.mkdtemp(prefix="late-")
        login_rows["now"] = everything[:1]
        job = InventoryStream(spark, logins, root)
        for number, rows in enumerate(batches):
            job.fold_batch(spark.createDataFrame(rows, schema), number)
        login_rows["now"] = everything
        found = job.compact(spark.createDataFrame([], INVENTORY_SCHEMA)).collect()
        assert {(r.user_name, r.ip_address) for r in found} == {("u1", "10.0.0.1"), ("u2", "10.0.0.2"), ("u3", "10.0.0.3")}


def test_batch_reads_the_login_log_once(spark):
    """The change set and the sessions that wait for their login come from one join."""
    from tests.fixtures import environment, ts

    # Made-up rows: an unknown login, none at all, a login without address, and one that is logged twice.
    log = [(1, "10.0.0.1"), (2, None), (3, "10.0.0.3"), (3, "10.0.0.4"), (5, "10.0.0.5")]
    named = [("u1", 1), ("u1", 1), ("u2", 2), ("u3", 3), ("u4", 4), ("u4", 4), ("u5", None), (None, 5)]
    client = ("JDBC 3.13.9", "3.13.9", environment("Linux", "etl"))
    sessions = [(n, ts(f"2024-06-03 1{n}:00:00"), user, login, *client) for n, (user, login) in enumerate(named)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    logins = spark.createDataFrame(spark.sparkContext.parallelize(log).map(counted), "event_id long, client_ip string")
    job = InventoryStream(spark, logins, tempfile.mkdtemp(prefix="once-"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SESSIONS_SCHEMA.fields)
    job.fold_batch(spark.createDataFrame(sessions, schema), 0)
    assert read.value == len(log)
    changes = [(r.user_name, r.ip_address, r.first_at.hour) for r in spark.read.parquet(job.deltas).collect()]
    assert sorted(changes, key=str) == sorted(
        [("u1", "10.0.0.1", 10), ("u2", None, 12), ("u3", "10.0.0.3", 13), ("u3", "10.0.0.4", 13), (None, "10.0.0.5", 17)], key=str
    )
    waiting = [(r.user_name, r.login_event_id, r.first_at.hour, r.client_application_id) for r in spark.read.parquet(job.pending).collect()]
    assert waiting == [("u4", 4, 14, "JDBC 3.13.9")]


STREAMS = [
    queries.stream_inventory,
    queries.stream_daily_client_counts,
    queries.stream_session_ips,
    queries.stream_deprecated_alerts,
    queries.stream_quarantine,
]


@pytest.mark.parametrize("query", STREAMS)
def test_streams_read_a_folder_of_part_files(spark, data_dir, query):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("logins", "version_feed", "tracked_clients", "audit_config", "deprecation_history"):
        os.symlink(f"{data_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.read.parquet(f"{data_dir}/sessions.parquet").repartition(3).write.parquet(f"{folder}/sessions.parquet")
    columns = sorted(set(query(spark, data_dir).columns) - {"last_action", "batch_id"})
    rows = lambda df: sorted(map(str, df.select(columns).collect()))
    found = rows(query(spark, folder))
    assert found and found == rows(query(spark, data_dir))


def test_streams_keep_an_explicit_state_store(spark):
    from versionwatch.streaming.sources import DISK_STATE_STORE, STATE_STORE_KEY, use_disk_state_store

    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, chosen)
    use_disk_state_store(spark)
    assert spark.conf.get(STATE_STORE_KEY) == chosen
    spark.conf.unset(STATE_STORE_KEY)
    use_disk_state_store(spark)
    assert spark.conf.get(STATE_STORE_KEY) == DISK_STATE_STORE
    spark.conf.set(STATE_STORE_KEY, before)
