"""Upgrade cases against a walk through the events of each installation, whatever order the sessions land in."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.compare import spark_rows
from versionwatch.functions.columns import with_client_fields
from versionwatch.operators.catalog import policies_over_time
from versionwatch.operators.inventory import audited_sessions
from versionwatch.sources.tables import scan_sessions, scan_tracked_clients, scan_version_feed
from versionwatch.streaming.cases import CASES_SCHEMA, CaseStream
from versionwatch.streaming.sources import session_stream


def _walked(sessions, feed, tracked) -> list[tuple]:
    """Every installation's events in order of time: its sessions and all catalog downloads."""
    thresholds, downloads = defaultdict(list), set()
    for p in policies_over_time(feed, tracked).collect():
        downloads.add(p.valid_from)
        if p.is_supported and p.near_end_of_support_version:
            thresholds[p.valid_from, p.app_name].append((p.eol_a, p.eol_b, p.eol_c))
    named = with_client_fields(audited_sessions(sessions), "client_application_id", "client_application_version")
    events = defaultdict(lambda: defaultdict(list))
    for r in named.dropna(subset=["app_name", "ver_a", "ver_b", "ver_c"]).collect():
        events[r.user_name, r.app_name, r.os, r.tool][r.created_on].append((r.session_id, r.client_application_version, (r.ver_a, r.ver_b, r.ver_c)))

    def below(v, t):
        for a, b in zip(v, t, strict=True):
            if b is None or a != b:
                return b is not None and a < b
        return False

    cases = []
    for key, times in events.items():
        version, catalog, case = None, None, None
        for time in sorted({*times, *downloads}):
            if time in times:
                version = max(times[time])
            catalog = time if time in downloads else catalog
            old = version is not None and any(below(version[2], t) for t in thresholds[catalog, key[1]])
            by = "session" if time in times else "catalog"
            if old and case is None:
                case = [*key, time, by, None, None, version[1]]
            elif old:
                case[-1] = version[1]
            elif case is not None:
                case[6:8] = time, by
                cases.append(tuple(case))
                case = None
        if case is not None:
            cases.append(tuple(case))
    return cases


def test_cases_match_a_walk_in_any_order_of_arrival(spark, data_dir, tmp_path):
    sessions = scan_sessions(spark, data_dir)
    feed, tracked = scan_version_feed(spark, data_dir), scan_tracked_clients(spark, data_dir)
    # Some sessions are moved to the very time of a download, where the session opens or closes a case.
    moved = F.when(F.col("session_id") % 50 == 0, F.lit(feed.agg(F.sort_array(F.collect_set("fetched_at"))[3]).first()[0])).otherwise(F.col("created_on"))
    sessions = sessions.withColumn("created_on", moved)
    job, earlier = CaseStream(spark, str(tmp_path / "cases")), feed.filter("fetched_at < '2024-05-15'")
    middle = F.lit("2024-04-20").cast("timestamp")
    for part, known in ((F.col("created_on") >= middle, earlier), (F.col("created_on") < middle, earlier), (F.col("session_id") % 7 == 0, feed)):
        sessions.filter(part).repartition(2).write.mode("append").parquet(str(tmp_path / "log"))
        job.run_until_caught_up(session_stream(spark, str(tmp_path / "log"), max_files_per_trigger=1))
        found = job.write_cases(known, tracked)
    expected = spark.createDataFrame(_walked(sessions, feed, tracked), CASES_SCHEMA)
    assert spark_rows(found) == spark_rows(expected)
    kinds = Counter((r.opened_by, r.closed_by) for r in found.collect())
    assert {by for by, _ in kinds} == {"session", "catalog"} and kinds["session", None]
