"""Joins against small dimension tables (policy, tracked clients, catalogs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to these limits is shipped to every task instead of shuffling the
# large side; the version catalog has one row per client, far below them.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its number of rows and their size as text.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked,
    so Spark plans a shuffle join and adaptive execution handles skewed keys.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    if rows <= max_rows and total <= max_bytes:
        return F.broadcast(df)
    return df
