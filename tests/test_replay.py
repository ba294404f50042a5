"""The backfill replay equals a step-by-step replay of the same rules in DuckDB."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, spark_rows
from versionwatch.plans import inventory
from versionwatch.plans import expected_sql as ref
from versionwatch.schemas import INVENTORY_COLUMNS

COLUMNS = "client_app_id, app_name, app_version, last_seen, os, tool, user_name, ip_address, ver_a, ver_b, ver_c"


def test_replay_matches_stepwise_sql(spark, data_dir):
    con = duck(data_dir)
    con.execute(
        f"CREATE TABLE state AS WITH {ref.inventory_cte('inv', '2023-12-01 00:00:00', '2024-03-03 01:00:00')} "
        f"SELECT {COLUMNS} FROM inv"
    )
    # The first delta starts two hours before the bootstrap's hour; every weekly run
    # moves the checkpoint to its date (the gap is seven days), so later deltas start at
    # 22:00 the day before the previous run.
    start = "2024-03-02 23:00:00"
    run = dt.datetime(2024, 3, 10, 1)
    while run <= dt.datetime(2024, 6, 30, 1):
        end = run.strftime("%Y-%m-%d %H:%M:%S")
        step = f"WITH {ref.delta_cte('dlt', start, end)},\n{ref.merge_ctes('mrg', 'state', 'dlt', False)}\nSELECT {COLUMNS} FROM mrg"
        con.execute(f"CREATE TABLE nxt AS {step}")
        con.execute("DROP TABLE state")
        con.execute("ALTER TABLE nxt RENAME TO state")
        start = (run.replace(hour=0) - dt.timedelta(hours=2)).strftime("%Y-%m-%d %H:%M:%S")
        run += dt.timedelta(days=7)
    expected = duck_rows(con, "SELECT * FROM state")
    assert spark_rows(inventory.weekly_refresh_replay(spark, data_dir)) == expected


def test_run_log_matches_each_refresh(spark, data_dir):
    import tempfile

    from versionwatch.plans import calendar as cal
    from versionwatch.plans.jobs import AuditInputs, bootstrap, refresh, run_log, weekly_dates

    inputs = AuditInputs.read(spark, data_dir)
    root = tempfile.mkdtemp(prefix="runlog-")
    state = f"{root}/2024-03-03"
    bootstrap(inputs, state, cal.BACKFILL_BOOTSTRAP_AT)
    expected = {}
    for run_at in weekly_dates("2024-03-10 01:00:00", "2024-04-07 01:00:00"):
        nxt = f"{root}/{run_at:%Y-%m-%d}"
        result = refresh(inputs, state, nxt, run_at)
        expected[run_at.date()] = (result.rows_inserted, result.rows_updated, f"{run_at:%Y-%m-%d}")
        state = nxt
    log = run_log(spark, root, cal.BACKFILL_BOOTSTRAP_AT, "2024-04-07 01:00:00").collect()
    got = {r.run_date: (r.rows_inserted, r.rows_updated, r.checkpoint) for r in log}
    assert got == expected
    assert all(r.history_rows > 0 for r in log)


def test_interrupted_replay_continues(spark, data_dir, tmp_path):
    from pathlib import Path

    from versionwatch.plans import calendar as cal
    from versionwatch.operators.grading import classify
    from versionwatch.plans.jobs import AuditInputs, WeeklyRefresh, deprecated_users_by_week, inventory_of, policy_of, replay

    inputs, start, end = AuditInputs.read(spark, data_dir), cal.BACKFILL_BOOTSTRAP_AT, "2024-03-24 01:00:00"
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    replay(inputs, whole, start, end)
    replay(inputs, broken, start, "2024-03-10 01:00:00")
    stopped = WeeklyRefresh(inputs, f"{broken}/2024-03-10", f"{broken}/2024-03-17", "2024-03-17 01:00:00")
    stopped.copy_dimensions()
    stopped.write_delta()
    stopped.write_inventory()
    done = {p: p.stat().st_mtime_ns for week in ("2024-03-03", "2024-03-10") for p in Path(broken, week).rglob("*.parquet")}
    final = replay(inputs, broken, start, end)
    assert all(p.stat().st_mtime_ns == t for p, t in done.items())
    assert spark_rows(inventory_of(spark, final)) == spark_rows(inventory_of(spark, f"{whole}/2024-03-24"))

    expected = {}
    for week in ("2024-03-03", "2024-03-10", "2024-03-17", "2024-03-24"):
        for r in classify(inventory_of(spark, f"{whole}/{week}"), policy_of(spark, f"{whole}/2024-03-03")).collect():
            if r.is_deprecated:
                expected.setdefault((week, r.user_name), []).append(r)
    got = {(str(r.week_of), r.user_name): r for r in deprecated_users_by_week(spark, whole, start, end).collect()}
    assert expected and set(got) == set(expected)
    for key, rows in expected.items():
        assert got[key].deprecated_rows == len(rows)
        assert got[key].client_names == sorted({r.app_name for r in rows})
        assert got[key].last_seen == max(r.last_seen for r in rows)


def test_resumed_backfill_leaves_the_history_of_an_uninterrupted_one(spark, data_dir, tmp_path, monkeypatch):
    from versionwatch.plans import calendar as cal
    from versionwatch.plans.jobs import AuditInputs, replay
    from versionwatch.sources import state as st

    for name, day in (("COMPLETE", "10"), ("STOPPED", "17"), ("LAST_REFRESH", "17")):  # a short backfill
        monkeypatch.setattr(cal, f"BACKFILL_{name}_AT", f"2024-03-{day} 01:00:00")
    final = replay(AuditInputs.read(spark, data_dir), str(tmp_path), cal.BACKFILL_BOOTSTRAP_AT, cal.BACKFILL_LAST_REFRESH_AT)
    whole = spark_rows(st.read_state(spark, final, "history"))
    assert whole and spark_rows(inventory.resume_backfill(spark, data_dir)) == whole


def test_continued_backfill_sees_sessions_that_landed_since(spark, data_dir, tmp_path):
    """The log grows by a file, then is written anew as one; the missing weeks see all of it each time."""
    from versionwatch.operators.inventory import created_between
    from versionwatch.plans.jobs import AuditInputs, inventory_of, replay

    inputs, start, log = AuditInputs.read(spark, data_dir), "2024-03-03 01:00:00", str(tmp_path / "log")
    whole, weeks = inputs.sessions, [f"2024-03-{day} 01:00:00" for day in ("17", "24", "31")]
    for first, week, mode in (("2023-12-01", weeks[0], "overwrite"), (weeks[0], weeks[1], "append"), ("2023-12-01", weeks[2], "overwrite")):
        created_between(whole, first, week).coalesce(1).write.mode(mode).parquet(log)
        inputs.sessions = spark.read.parquet(log)
        continued = replay(inputs, str(tmp_path / "continued"), start, week)
    covered = spark.read.parquet(str(tmp_path / "continued" / "staged-sessions" / "record"))
    assert covered.select("file", "part").distinct().count() == covered.count() >= 3  # no file was parsed twice
    fresh = replay(inputs, str(tmp_path / "fresh"), start, weeks[2])
    assert spark_rows(inventory_of(spark, continued)) == spark_rows(inventory_of(spark, fresh))


def test_backfill_shuffles_the_inventory_once_for_all_weeks(spark, data_dir, tmp_path, monkeypatch):
    """Merging week by week would shuffle the whole stored inventory for each week."""
    from versionwatch.plans import jobs

    def weekly(*args, **kwargs):
        raise AssertionError("merged week by week")

    inputs, root, last = jobs.AuditInputs.read(spark, data_dir), str(tmp_path), "2024-03-24 01:00:00"
    state = f"{root}/stepwise/2024-03-03"
    jobs.bootstrap(inputs, state, "2024-03-03 01:00:00")
    for run_at in jobs.weekly_dates("2024-03-10 01:00:00", last):
        jobs.refresh(inputs, state, f"{root}/stepwise/{run_at:%Y-%m-%d}", run_at)
        state = f"{root}/stepwise/{run_at:%Y-%m-%d}"
    monkeypatch.setattr(jobs, "merge_inventory", weekly)
    final = jobs.replay(inputs, f"{root}/together", "2024-03-03 01:00:00", last)
    for table in ("delta", "inventory", "history", "config"):
        assert spark_rows(spark.read.parquet(f"{final}/{table}")) == spark_rows(spark.read.parquet(f"{state}/{table}"))


def test_merges_in_order_equal_single_merges(spark):
    """Made-up rows: a key that returns, one that moves back, repeats, and NULL in the merge key."""
    import datetime as dt

    from versionwatch.operators.merge import inventory_after, merge_in_order, merge_inventory
    from versionwatch.schemas import INVENTORY_SCHEMA

    def rows(*items):
        made = [(c, "JDBC", "1.2.3", dt.date(2024, 3, day), "Linux", "dbt", user, ip, 1, 2, 3) for c, day, user, ip in items]
        return spark.createDataFrame(made, INVENTORY_SCHEMA)

    stored = rows(("JDBC 1", 9, "a", "i"), ("JDBC 1", 8, "b", "i"), ("JDBC 2", 5, "a", None))
    sets = [
        rows(("JDBC 1", 4, "c", "i"), ("JDBC 3", 6, "a", "i"), ("JDBC 3", 7, "b", "i"), ("JDBC 2", 7, "a", None)),
        rows(("JDBC 3", 3, "d", "i"), ("JDBC 2", 8, "a", None), ("JDBC 2", 8, "a", None), ("JDBC 4", 8, "a", "i")),
        rows(("JDBC 1", 12, "a", "i"), ("JDBC 1", 11, "d", "i"), ("JDBC 5", 12, "a", "i")),
    ]
    numbered = [changes.selectExpr("*", f"{run} AS run") for run, changes in enumerate(sets, 1)]
    merged = merge_in_order(stored, numbered[0].unionByName(numbered[1]).unionByName(numbered[2]), 3)
    for run, changes in enumerate(sets, 1):
        stored = merge_inventory(stored, changes)
        assert spark_rows(inventory_after(merged, run)) == spark_rows(stored)


def test_backfill_joins_large_logs_without_sorting_them(spark, data_dir):
    """Change sets and merges hash the side whose keys are unique, also when it is too large to broadcast."""
    from versionwatch.operators.inventory import build_inventory, deltas_of_windows, parsed_sessions
    from versionwatch.operators.merge import merge_in_order
    from versionwatch.plans.jobs import AuditInputs

    inputs = AuditInputs.read(spark, data_dir)
    staged = parsed_sessions(inputs.sessions).selectExpr("*", "to_date(date_trunc('week', created_on)) AS week")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deltas = deltas_of_windows(staged, inputs.logins, [("2024-03-02 22:00:00", "2024-03-10 01:00:00")])
        stored = build_inventory(inputs.sessions, inputs.logins, "2024-03-03 01:00:00").localCheckpoint()
        for joined in (deltas, merge_in_order(stored, deltas.localCheckpoint(), 1)):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_change_sets_of_all_weeks_come_from_one_scan(spark, data_dir, tmp_path):
    """Windows may overlap, repeat, leave gaps or hold no session; rows made up here repeat and have no account, OS or login."""
    from versionwatch.operators.inventory import delta_of_parsed, deltas_of_windows, parsed_sessions, staged_between
    from versionwatch.plans.jobs import AuditInputs

    inputs = AuditInputs.read(spark, data_dir)
    parsed = parsed_sessions(inputs.sessions).selectExpr("*", "to_date(date_trunc('week', created_on)) AS week")
    odd = [parsed.withColumn(name, F.lit(None).cast(parsed.schema[name].dataType)) for name in ("user_name", "os", "login_event_id")]
    for rows in (parsed, parsed, *odd):
        rows.write.mode("append").parquet(f"{tmp_path}/staged")
    staged = spark.read.parquet(f"{tmp_path}/staged")
    days = [("2024-03-02 22:00:00", "2024-03-10 01:00:00"), ("2024-03-09 22:00:00", "2024-03-17"), ("2024-03-20", "2024-03-24")]
    windows = [*days, days[0], ("2031-01-01", "2031-01-08")]
    together = deltas_of_windows(staged, inputs.logins, windows)
    assert together._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2  # sessions and logins
    found = [spark_rows(together.filter(F.col("run") == run).drop("run")) for run in range(1, len(windows) + 1)]
    expected = [delta_of_parsed(staged_between(staged, *window), inputs.logins).select(INVENTORY_COLUMNS) for window in windows]
    assert found == [spark_rows(delta) for delta in expected]
    assert [bool(rows) for rows in found] == [True, True, True, True, False]


def test_backfill_counts_all_weeks_in_one_pass(spark, data_dir, tmp_path, monkeypatch):
    """Counting week by week would read every stored inventory again."""
    from versionwatch.operators.merge import merge_counts
    from versionwatch.operators.snapshots import due_snapshots, graded_counts
    from versionwatch.plans import jobs
    from versionwatch.sources import state as st

    def weekly(*args, **kwargs):
        raise AssertionError("counted week by week")

    results, run = {}, jobs.BackfillRefresh.run
    monkeypatch.setattr(jobs.BackfillRefresh, "run", lambda self: results.setdefault(self.next_dir, run(self)))
    for name in ("graded_counts", "merge_counts"):
        monkeypatch.setattr(jobs, name, weekly)
    graded, grade_versions = [], jobs.graded_version_counts
    monkeypatch.setattr(jobs, "graded_version_counts", lambda *args: graded.append(args) or grade_versions(*args))
    jobs.replay(jobs.AuditInputs.read(spark, data_dir), str(tmp_path), "2024-03-03 01:00:00", "2024-03-17 01:00:00")
    assert len(results) == 2 and len(graded) == 1
    for folder, result in results.items():
        stored = merge_counts(st.read_merged(spark, folder)).first()
        assert (result.rows_inserted, result.rows_updated) == (stored.rows_inserted, stored.rows_updated)
        counts = graded_counts(jobs.inventory_of(spark, folder), jobs.policy_of(spark, folder))
        expected = due_snapshots(None, f"{folder[-10:]} 01:00:00", result.gap, result.changes, counts=counts)
        assert spark_rows(st.read_state(spark, folder, "history_added")) == spark_rows(expected)
