"""A lookup join that no frequent key can overload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOTTEST = 1000


def lookup(rows: DataFrame, table: DataFrame, on: list[str], weight: str, spread: list[str], hottest: int = HOTTEST) -> DataFrame:
    """``rows`` left-joined to ``table``, which has unique keys ``on`` (the first a long).

    ``weight`` says how many rows each key has. The ``hottest`` keys, a fixed number of
    them, are broadcast, so their rows stay where they are; any other key holds less than
    ``1 / hottest`` of all rows and goes through a shuffle join. Rows already answered are
    dealt out evenly in that shuffle by a hash of their ``spread`` columns. ``table`` is read twice and should be stored.
    """
    values = [c for c in table.columns if c not in (*on, weight)]
    found = table.select(*on, F.struct(*values).alias("_found"), weight)
    hot = found.orderBy(F.desc(weight), *on).limit(hottest).select(*on, F.col("_found").alias("_hot"))
    first = on[0]
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("_own", F.col(first))
    dealt = dealt.withColumn(first, F.when(F.col("_hot").isNull(), F.col(first)).otherwise(F.xxhash64(*spread)))
    joined = dealt.join(found.drop(weight), on, "left").withColumn("_value", F.coalesce("_hot", "_found"))
    kept = [F.col("_own").alias(c) if c == first else F.col(c) for c in rows.columns]
    return joined.select(*kept, *[F.col(f"_value.{c}").alias(c) for c in values])
