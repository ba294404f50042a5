"""Connected components of a large graph of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.skew import lookup
from versionwatch.session import checkpointed


def _to_nearest(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest ``v`` of each ``u`` as ``m``; one id may have most links."""
    nearest = checkpointed(links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")))
    return lookup(links, nearest, ["u"], "n", ["u", "v"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest id reachable) for every id in ``links`` (two long columns).

    Links are rewired in turns: first every larger neighbour of an id moves to the id's
    smallest neighbour, then every smaller one does, until each component is a star around
    its smallest id. Chains shorten by half or more in each turn. Every turn is stored in
    the shared checkpoint folder. NULLs and links from an id to itself are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    state = checkpointed(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = _to_nearest(both).filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        far = checkpointed(far.distinct())
        near = _to_nearest(far).select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("l"))
        state = checkpointed(near.select("l.u", F.col("l.m").alias("v")).filter("u != v").distinct())
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
