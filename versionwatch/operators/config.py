"""The key-value configuration and the refresh checkpoint it holds.

``sessions_last_update`` is the checkpoint: a timestamp after the bootstrap, a bare date
after a refresh. Both forms are read; a bare date means midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.functions.calendar import as_datetime, date_literal, date_text

CHECKPOINT_KEY = "sessions_last_update"
FULL_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T].*)?$"


def upsert_config(config: DataFrame, name: str, value: str, as_of) -> DataFrame:
    """Keyed merge: overwrite the value and date of ``name``, or insert the row."""
    spark = config.sparkSession
    row = spark.createDataFrame([(name, value)], "conf_name string, conf_value string").withColumn(
        "last_updated_date", date_literal(as_of)
    )
    others = config.filter(~F.col("conf_name").eqNullSafe(F.lit(name)))
    return others.unionByName(row)


def update_config(config: DataFrame, name: str, value: str, as_of, when: bool = True) -> DataFrame:
    """Update the value and date of ``name`` when ``when`` holds; an absent key stays absent."""
    if not when:
        return config
    hit = F.col("conf_name") == F.lit(name)
    return config.withColumns(
        {
            "conf_value": F.when(hit, F.lit(value)).otherwise(F.col("conf_value")),
            "last_updated_date": F.when(hit, date_literal(as_of)).otherwise(
                F.col("last_updated_date")
            ),
        }
    )


def checkpoint_column() -> "F.Column":
    """The checkpoint parsed as a timestamp (a bare date gives midnight), else NULL.

    Only text that begins with a full date counts; a lone year or time of day would
    otherwise be completed with a date nobody wrote.
    """
    dated = F.col("conf_value").rlike(FULL_DATE)
    return F.when(dated, F.try_to_timestamp(F.col("conf_value")))


def read_checkpoint(config: DataFrame):
    """The checkpoint as a ``datetime``; ``None`` when missing or unparsable.

    Only the one configuration value comes back to the driver, as text, so the result
    does not depend on the driver's local time zone.
    """
    row = (
        config.filter(F.col("conf_name") == CHECKPOINT_KEY)
        .select(F.date_format(checkpoint_column(), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"))
        .limit(1)
        .collect()
    )
    if not row or row[0]["t"] is None:
        return None
    return as_datetime(row[0]["t"])


def last_refresh_date(config: DataFrame) -> DataFrame:
    """The checkpoint's date as text ``yyyy-MM-dd``; no row when the key is absent."""
    return config.filter(F.col("conf_name") == CHECKPOINT_KEY).select(
        F.date_format(F.to_date(checkpoint_column()), "yyyy-MM-dd").alias("last_refresh")
    )


def checkpoint_moves(changes: int, gap: int, idempotent: bool = False) -> bool:
    """Whether a refresh moves the checkpoint: more than one change or a gap over six days.

    The repaired (idempotent) refresh always moves it, since repeating a window is
    harmless there.
    """
    return idempotent or changes > 1 or gap > 6


def advance_checkpoint(config: DataFrame, changes: int, gap: int, as_of, idempotent: bool = False) -> DataFrame:
    """The configuration after a refresh: the checkpoint set to the run date when due."""
    return update_config(
        config, CHECKPOINT_KEY, date_text(as_of), as_of, when=checkpoint_moves(changes, gap, idempotent)
    )
