"""Readers of the audit's inputs.

Each reader selects only the columns the audit needs, so Parquet column pruning reads
nothing else, and checks that those columns exist with usable types before any job runs.
Inputs live in one folder as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionwatch import schemas
from versionwatch.session import use_utc

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
_INTEGERS = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.TimestampType):
        return isinstance(actual, _TIMESTAMPS)
    if isinstance(wanted, T.LongType):
        return isinstance(actual, _INTEGERS)
    return type(actual) is type(wanted)


def validate_columns(df: DataFrame, wanted: dict, table: str) -> None:
    """Raise ``ValueError`` when a needed column is missing or has an unusable type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not _compatible(fields[name], dtype):
            problems.append(f"column {name} is {fields[name].simpleString()}, not {dtype.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))


def _read(spark: SparkSession, data_dir: str, table: str, wanted: dict, columns=None) -> DataFrame:
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, table))
    needed = {c: wanted[c] for c in (columns or wanted)}
    validate_columns(df, needed, table)
    # Casts are no-ops on conforming files and normalise compatible ones (int ids,
    # timestamps without zone), so every operator sees one schema.
    return df.select([F.col(c).cast(t).alias(c) for c, t in needed.items()])


def scan_sessions(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The session log: one row per client session (repeated rows are exact copies)."""
    return _read(spark, data_dir, "sessions", schemas.SESSION_COLUMNS, columns)


def scan_logins(spark: SparkSession, data_dir: str, columns=("event_id", "client_ip")) -> DataFrame:
    """The login log; by default only the login id and its client IP address."""
    return _read(spark, data_dir, "logins", schemas.LOGIN_COLUMNS, columns)


def scan_version_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads of the client version catalog: fetch time and JSON array payload."""
    return _read(spark, data_dir, "version_feed", schemas.VERSION_FEED_COLUMNS)


def scan_tracked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which client names the audit knows, and whether each is graded."""
    return _read(spark, data_dir, "tracked_clients", schemas.TRACKED_COLUMNS)


# The tracked clients an installation starts with: graded (true) or known only (false).
SEED_TRACKED_CLIENTS = [
    ("SnowSQL", True),
    (".NET", True),
    ("Go", True),
    ("JDBC", True),
    ("JavaScript", True),
    ("ODBC", True),
    ("PHP", True),
    ("PythonConnector", True),
    ("PythonSnowpark", True),
    ("Snowpark", True),
    ("Kafka", False),
    ("Spark", False),
    ("SnowflakeSQLAlchemy", False),
    ("SNOWPIPE_STREAMING", False),
    ("SQLAPI", False),
    ("C API", False),
]


def seed_tracked_clients(spark: SparkSession) -> DataFrame:
    """The default tracked-client list, for an installation without its own table."""
    return spark.createDataFrame(SEED_TRACKED_CLIENTS, "app_name string, is_supported boolean")


def scan_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value settings; ``sessions_last_update`` is the refresh checkpoint."""
    return _read(spark, data_dir, "audit_config", schemas.CONFIG_COLUMNS)


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly deprecation counts written so far."""
    return _read(spark, data_dir, "deprecation_history", schemas.HISTORY_COLUMNS)
