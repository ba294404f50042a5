"""The audit's stored state: a folder of Parquet tables.

A state folder holds ``tracked``, ``catalog``, ``inventory``, ``history`` and ``config``.
Parquet tables cannot be updated in place, so a refresh reads one state folder and
writes the next; the old folder stays intact until the new one is complete, and a
failed run can simply be repeated. ``config`` is always written last and marks a
complete folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from versionwatch import schemas
from versionwatch.session import path_exists

_EMPTY_SCHEMAS = {"history": schemas.HISTORY_SCHEMA, "config": schemas.CONFIG_SCHEMA}


# Few accounts and addresses recur within a file: Parquet would collect a dictionary of them only to drop it.
_PLAIN_COLUMNS = {f"parquet.enable.dictionary#{name}": "false" for name in ("user_name", "ip_address")}


def state_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/{table}"


def table_exists(spark: SparkSession, state_dir: str, table: str) -> bool:
    """A stored table exists once Spark has committed it (its ``_SUCCESS`` file)."""
    return path_exists(spark, state_path(state_dir, table) + "/_SUCCESS")


# Fixed schemas of the stored tables: reading with them skips schema discovery.
_STATE_SCHEMAS = {
    "tracked": schemas.TRACKED_SCHEMA,
    "catalog": schemas.CATALOG_SCHEMA,
    "inventory": schemas.INVENTORY_SCHEMA,
    "delta": schemas.INVENTORY_SCHEMA,
    "history": schemas.HISTORY_SCHEMA,
    "history_added": schemas.HISTORY_SCHEMA,
    "config": schemas.CONFIG_SCHEMA,
}


def read_state(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    reader = spark.read
    if table in _STATE_SCHEMAS:
        reader = reader.schema(_STATE_SCHEMAS[table])
    return reader.parquet(state_path(state_dir, table))


def read_merged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The inventory a refresh wrote, with the ``last_action`` of each row."""
    schema = T.StructType(schemas.INVENTORY_SCHEMA.fields + [T.StructField("last_action", T.StringType())])
    return spark.read.schema(schema).parquet(state_path(state_dir, "inventory"))


def replace_table(df: DataFrame, state_dir: str, table: str) -> None:
    """Reload a table by truncate-and-insert: the old content is replaced."""
    df.write.options(**_PLAIN_COLUMNS).mode("overwrite").parquet(state_path(state_dir, table))


def create_if_absent(df: DataFrame, state_dir: str, table: str) -> bool:
    """Create a table from ``df`` unless it exists; return whether it was created."""
    spark = df.sparkSession
    if table_exists(spark, state_dir, table):
        return False
    df.write.options(**_PLAIN_COLUMNS).mode("overwrite").parquet(state_path(state_dir, table))
    return True


def create_empty_if_absent(spark: SparkSession, state_dir: str, table: str) -> bool:
    """Create an empty ``history`` or ``config`` table unless one exists."""
    empty = spark.createDataFrame([], _EMPTY_SCHEMAS[table])
    return create_if_absent(empty, state_dir, table)


def is_complete(spark: SparkSession, state_dir: str) -> bool:
    """A state folder is complete once its config, written last, is committed."""
    return table_exists(spark, state_dir, "config")
