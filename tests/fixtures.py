"""Small input tables built by the tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

SESSION_DDL = (
    "session_id bigint, created_on timestamp, user_name string, login_event_id bigint, "
    "client_application_id string, client_application_version string, client_environment string"
)
LOGIN_DDL = (
    "event_id bigint, event_timestamp timestamp, user_name string, client_ip string, "
    "reported_client_type string, is_success string"
)

# Tracked clients: graded (true) and known but not graded (false).
TRACKED = [
    ("SnowSQL", True), (".NET", True), ("Go", True), ("JDBC", True), ("JavaScript", True),
    ("ODBC", True), ("PHP", True), ("PythonConnector", True), ("PythonSnowpark", True),
    ("Snowpark", True), ("Kafka", False), ("Spark", False), ("SnowflakeSQLAlchemy", False),
    ("SNOWPIPE_STREAMING", False), ("SQLAPI", False), ("C API", False),
]

# One catalog download: (clientAppId, clientId, recommended, minimum, nearing end of support).
FEED = [
    ("JDBC", "JDBC", "3.14.3", "3.13.10", "3.13.14"),
    ("ODBC", "ODBC", "3.1.3", "2.24.2", "2.24.5"),
    ("Go", "Go Lang", "1.7.0", "1.6.3", "1.6.6"),
    ("JavaScript", "Node JS", "1.9.1", "1.6.4", "1.6.6"),
    ("C API", "C API", "1.1.1", "1.1.1", "1.1.1"),
    ("PythonConnector", "Python Connector", "3.5.0", "2.7.0", "2.7.3"),
    ("PHP", "PHP", "2.1.0", "1.2.0", "1.2"),
    (".NET", ".NET Driver", "2.1.3", "2.0.7", ""),
    ("Mystery", "Mystery", "9.0.0", "8.0.0", "8.5.0"),
]

# Grading cases by slot: client id and version.
SLOTS = {
    0: ("JDBC 3.13.9", "3.13.9"),
    1: ("JDBC 3.13.14", "3.13.14"),
    2: ("JDBC 3.13.12", "3.13.12"),
    3: ("ODBC 2.9.9", "2.9.9"),
    4: ("ODBC 3.1.3.7", "3.1.3.7"),
    5: ("PythonConnector 1.9.9", "1.9.9"),
    6: ("Go 1.7.0", "1.7.0"),
    7: ("Go 1.6", "1.6"),
    8: ("JavaScript 1.6.5-beta", "1.6.5-beta"),
    9: ("C API 1.0.0", "1.0.0"),
    10: ("Mystery 1.0.0", "1.0.0"),
    11: ("PHP 1.2.5", "1.2.5"),
    12: ("sqlapi 1.1.1", "1.1.1"),
    13: ("Snowflake UI 1.0.0", "1.0.0"),
    14: ("Go v1.6", "1.6.0"),
    15: (".NET 2.0.0", "2.0.0"),
}


def feed_payload(rows=FEED) -> str:
    keys = ["clientAppId", "clientId", "recommendedVersion", "minimumSupportedVersion",
            "minimumNearingEndOfSupportVersion"]
    return json.dumps([dict(zip(keys, r)) for r in rows])


def environment(os_name, tool) -> str:
    doc = {}
    if os_name is not None:
        doc["OS"] = os_name
    if tool is not None:
        doc["APPLICATION"] = tool
    return json.dumps(doc)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_inputs(spark: SparkSession, folder: str, sessions, logins, feed=None, config=None, history=None):
    """Write the six input tables of the audit into ``folder``."""
    spark.createDataFrame(sessions, SESSION_DDL).write.mode("overwrite").parquet(f"{folder}/sessions.parquet")
    spark.createDataFrame(logins, LOGIN_DDL).write.mode("overwrite").parquet(f"{folder}/logins.parquet")
    feed = feed or [(ts("2024-05-01 06:00:00"), feed_payload())]
    spark.createDataFrame(feed, "fetched_at timestamp, payload string").write.mode("overwrite").parquet(
        f"{folder}/version_feed.parquet"
    )
    spark.createDataFrame(TRACKED, "app_name string, is_supported boolean").write.mode("overwrite").parquet(
        f"{folder}/tracked_clients.parquet"
    )
    config = config or [("snapshot_weekday", "Sunday", dt.date(2024, 1, 1))]
    spark.createDataFrame(config, "conf_name string, conf_value string, last_updated_date date").write.mode(
        "overwrite"
    ).parquet(f"{folder}/audit_config.parquet")
    history = history or []
    spark.createDataFrame(
        history, "week_of date, client_name string, deprecated_count bigint, supported_count bigint"
    ).write.mode("overwrite").parquet(f"{folder}/deprecation_history.parquet")
