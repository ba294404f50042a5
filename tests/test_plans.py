"""Physical-plan checks: bounds reach the scan, dimensions broadcast, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.fixtures import SESSION_DDL, environment, ts
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.operators.inventory import session_delta
from versionwatch.operators.logs import write_checked
from versionwatch.plans import grading, inventory, logs
from versionwatch.plans.jobs import AuditInputs


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_time_bounds_are_pushed_to_the_scan(spark, data_dir):
    text = plan_of(inventory.refresh_delta(spark, data_dir))
    assert "GreaterThanOrEqual(created_on" in text
    assert "LessThan(created_on" in text


def test_inventory_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_of(grading.classify_inventory(spark, data_dir))
    assert "ReadSchema" in text
    assert "authentication_method" not in text
    assert "event_timestamp" not in text


def test_policy_join_is_broadcast(spark, data_dir):
    text = plan_of(grading.classify_inventory(spark, data_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_python_in_the_plans(spark, data_dir):
    for df in (
        grading.classify_inventory(spark, data_dir),
        logs.upgrade_events(spark, data_dir),
        logs.session_log_quality(spark, data_dir),
        logs.rolling_7day_users(spark, data_dir),
    ):
        text = plan_of(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_delta_aggregates_before_the_login_join(spark, data_dir):
    inputs = AuditInputs.read(spark, data_dir)
    df = session_delta(inputs.sessions, inputs.logins, "2024-06-01 23:00:00", "2024-06-09 01:00:00")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at > 0
    assert "Aggregate" in text[join_at:], "sessions are reduced per login id below the join"


def test_environment_texts_are_not_shuffled(spark, data_dir):
    for df in (logs.session_log_quality(spark, data_dir), logs.os_tool_matrix(spark, data_dir)):
        shuffles = [part for part in plan_of(df).split("\n\n") if " Exchange" in part.split("\n")[0]]
        assert shuffles and not any("client_environment" in part for part in shuffles)


def test_wide_rows_are_not_broadcast(spark):
    rows = spark.range(1000).withColumn("tool", F.repeat(F.lit("x"), F.lit(3000)))
    assert broadcast_if_small(rows, max_bytes=4_000_000) is not rows
    assert broadcast_if_small(rows, max_bytes=2_000_000) is rows


def test_checked_sessions_are_written_once(spark, tmp_path):
    """Made-up sessions: one clean with a copy, and one for each reason."""
    good = environment("Linux", "etl")
    rows = [
        (1, ts("2024-01-01 08:00:00"), "a", 1, "JDBC 3.1.0", "3.1.0", good),
        (1, ts("2024-01-01 08:00:00"), "a", 1, "JDBC 3.1.0", "3.1.0", good),
        (2, ts("2024-01-01 08:00:00"), "a", None, None, "3.1.0", good),
        (3, ts("2024-01-01 08:00:00"), "a", None, "JDBC 3.1.0", "3.1.0", good + " garbage"),
        (4, ts("2024-01-01 08:00:00"), "a", None, "JDBC 3.1.0", "3.1.0", good),
    ]
    write_checked(spark.createDataFrame(rows, SESSION_DDL), str(tmp_path / "checked"))
    stored = spark.read.parquet(str(tmp_path / "checked"))
    assert sorted((r.session_id, r.state, r.reason) for r in stored.collect()) == [
        (1, "clean", None),
        (2, "quarantined", "null_client_id"),
        (3, "quarantined", "bad_environment"),
        (4, "quarantined", "null_login_id"),
    ]
    clean = stored.filter("state = 'clean'").first()
    assert (clean.client_environment, clean.user_name, clean.login_event_id) == (good, "a", 1)


def test_environment_is_parsed_once_and_logins_are_bounded(spark, data_dir):
    from versionwatch.plans import inventory, logs

    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(logs.session_log_quality(spark, data_dir)).count("from_json") == 1
    delta = inventory.refresh_delta(spark, data_dir)
    assert plan(delta).count("from_json") == 1
    assert "GreaterThanOrEqual(event_id" in delta._jdf.queryExecution().executedPlan().toString()
