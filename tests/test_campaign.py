"""The upgrade order against a plain greedy search, and reports on hand-made sessions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from versionwatch.operators.campaign import tool_upgrade_order


def _greedy(waits: dict[str, set[str]]) -> list[tuple]:
    tools, upgraded, rows = set().union(*waits.values()), set(), []
    accounts = {tool: sum(tool in w for w in waits.values()) for tool in tools}
    left = len(waits)
    while upgraded != tools:
        done = {tool: sum(w - upgraded == {tool} for w in waits.values()) for tool in tools - upgraded}
        tool = min(done, key=lambda t: (-done[t], -accounts[t], t.encode()))
        left -= done[tool]
        upgraded.add(tool)
        rows.append((len(upgraded), tool, accounts[tool], done[tool], left))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_tool_order_matches_greedy_search(spark, seed):
    """Made-up accounts; some have several worklist rows, and tool names differ in case, space and accents."""
    rnd = random.Random(seed)
    names = ["etl", "ETL", "etl ", "é", "z", "ops"]
    rows = [(f"u{rnd.randrange(25)}", sorted(rnd.sample(names, rnd.randint(1, 3)))) for _ in range(40)]
    waits: dict[str, set[str]] = {}
    for user, tools in rows:
        waits.setdefault(user, set()).update(tools)
    found = tool_upgrade_order(spark.createDataFrame(rows, "user_name string, tools array<string>")).collect()
    assert [tuple(r) for r in found] == _greedy(waits)


def test_no_worklist_has_no_order(spark):
    assert tool_upgrade_order(spark.createDataFrame([], "user_name string, tools array<string>")).collect() == []


def test_rebuilt_history_repeats_no_session_group_before_its_shuffle(spark, data_dir, tmp_path):
    """Equal to an inventory built at each run, also for rows made up here that repeat or have no account, OS or login."""
    from tests.compare import spark_rows
    from versionwatch.operators.campaign import rebuilt_history
    from versionwatch.operators.catalog import load_version_catalog, version_policy
    from versionwatch.operators.inventory import build_inventory
    from versionwatch.operators.snapshots import graded_counts, snapshot_zero_filled
    from versionwatch.plans.jobs import AuditInputs, weekly_dates

    inputs = AuditInputs.read(spark, data_dir)
    log = inputs.sessions
    empty = [log.withColumn(name, F.lit(None).cast(log.schema[name].dataType)) for name in ("user_name", "client_environment", "login_event_id")]
    on_time = log.withColumn("created_on", F.lit("2024-06-02 01:00:00").cast("timestamp"))
    for rows in (log, log, on_time, *empty):
        rows.write.mode("append").parquet(f"{tmp_path}/sessions")
    sessions = spark.read.parquet(f"{tmp_path}/sessions")
    runs = weekly_dates("2024-05-26 01:00:00", "2024-06-09 01:00:00")
    history = rebuilt_history(sessions, inputs.logins, inputs.feed, inputs.tracked, runs)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(client_application_id") == 1
    assert "ShuffledHashJoin [login_event_id" in plan  # the repeated rows are not sorted
    expected = Counter()
    for run in runs:
        policy = version_policy(load_version_catalog(inputs.feed, run), inputs.tracked)
        expected += spark_rows(snapshot_zero_filled(graded_counts(build_inventory(sessions, inputs.logins, run), policy), run))
    assert expected and spark_rows(history) == expected
