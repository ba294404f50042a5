"""Approximate aggregates and sampling: cheap answers at any log size.

Distinct counts use HyperLogLog sketches that merge map-side and stay small for small
groups; quantiles use Spark's streaming percentile summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionwatch.functions.columns import client_name
from versionwatch.operators.dimensions import broadcast_if_small
from versionwatch.operators.logs import distinct_sessions
from versionwatch.session import checkpointed

# 2^14 registers: a relative standard error of about 0.8%, in at most 16 KB a group.
SKETCH_BITS = 14
# Accuracy of the percentile summary: rank error about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(column: str, bits: int = SKETCH_BITS) -> Column:
    """The estimated number of distinct non-NULL values (0 when there are none)."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(bits))).cast("double")


def approx_distinct_users_per_version(sessions: DataFrame) -> DataFrame:
    """Estimated distinct accounts per non-NULL client id."""
    known = sessions.filter(F.col("client_application_id").isNotNull())
    return known.groupBy("client_application_id").agg(approx_distinct("user_name").alias("users"))


def approx_top_client_versions(sessions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` client ids with the most sessions, by a one-pass distinct-count sketch."""
    known = sessions.filter(F.col("client_application_id").isNotNull())
    counts = known.groupBy("client_application_id").agg(approx_distinct("session_id").alias("approx_sessions"))
    return counts.orderBy(F.col("approx_sessions").desc(), F.col("client_application_id")).limit(n)


def approx_daily_distinct_ips(logins: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL client addresses per UTC day (0 when all are NULL)."""
    day = F.to_date("event_timestamp").alias("login_date")
    return logins.groupBy(day).agg(approx_distinct("client_ip").alias("ips"))


def approx_sessions_per_user_quantiles(
    sessions: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per client name: median, 90th and 99th percentile of sessions per account."""
    unique = distinct_sessions(sessions, ["user_name", "client_application_id"])
    named = unique.withColumn("app_name", client_name("client_application_id")).filter(
        F.col("app_name").isNotNull()
    )
    per_user = named.groupBy("app_name", "user_name").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("app_name").agg(q.alias("q")).select(
        "app_name",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def sampled_sessions(sessions: DataFrame, per_client: int = 5, seed: int = 17) -> DataFrame:
    """A few random distinct sessions per client name, with their raw environment text.

    The lowest seeded hashes of the session ids win, a ranking that Spark cuts off before it
    shuffles. Copies of a session share a rank. Texts are fetched for the chosen ids only.
    """
    named = sessions.select("session_id", client_name("client_application_id").alias("app_name"))
    ranked = named.withColumn("draw", F.xxhash64("session_id", F.lit(seed)))
    rank = F.dense_rank().over(Window.partitionBy("app_name").orderBy("draw", "session_id"))
    chosen = ranked.withColumn("rank", rank).filter(F.col("rank") <= per_client)
    chosen = broadcast_if_small(checkpointed(chosen.select("session_id").distinct()))
    fields = ["created_on", "user_name", "client_application_id", "client_environment"]
    drawn = distinct_sessions(sessions.join(chosen, "session_id", "left_semi"), fields)
    return drawn.select(client_name("client_application_id").alias("app_name"), "session_id", *fields)
