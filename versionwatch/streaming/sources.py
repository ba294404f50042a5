"""The session log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versionwatch.schemas import SESSIONS_SCHEMA
from versionwatch.session import folder_names, is_folder, path_exists, use_utc
from versionwatch.sources.tables import table_path

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk unless the session chose a provider.

    The deduplication state of the session streams holds every session id seen, which
    outgrows executor memory on a large log.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)


def session_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Session files of ``folder`` as a stream, oldest file first.

    ``file_pattern`` restricts the files read (for example ``sessions.parquet``);
    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    use_utc(spark)
    use_disk_state_store(spark)
    reader = spark.readStream.schema(SESSIONS_SCHEMA).option("latestFirst", "false")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def session_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table of ``data_dir`` as a stream, be it one file or a folder of part files."""
    path = table_path(data_dir, "sessions")
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if is_folder(spark, path):
        return session_stream(spark, path)
    return session_stream(spark, data_dir, path.rsplit("/", 1)[1])


def batch_path(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch; a replay of the batch overwrites it."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """All micro-batch outputs below ``root`` (optionally only those before a batch id)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(root)
    if before is not None:
        df = df.filter(df["batch_id"] < before)
    return df


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """The ids of the micro-batches whose output below ``root`` is complete, in order."""
    if not path_exists(spark, root):
        return []
    ids = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, root) if name.startswith("batch_id=")]
    return sorted(i for i in ids if path_exists(spark, f"{batch_path(root, i)}/_SUCCESS"))
