"""Accounts linked through shared IP addresses.

Accounts and addresses are the nodes of one graph, known by a 64-bit hash, and each login links two of them. A
gateway address can have most accounts; the joins on its links and on its group are spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionwatch.operators.components import connected_components
from versionwatch.operators.skew import lookup
from versionwatch.session import checkpointed


def linked_account_groups(logins: DataFrame) -> DataFrame:
    """One row per account: ``group_id`` (smallest name in its group) and ``group_size``."""
    named = logins.filter(F.col("user_name").isNotNull())
    account = F.xxhash64(F.lit("account"), "user_name").alias("node")
    links = named.filter(F.col("client_ip").isNotNull()).select(account, F.xxhash64(F.lit("address"), "client_ip").alias("address"))
    found = connected_components(links)
    accounts = named.select("user_name").distinct().select("user_name", account).join(found, "node", "left")
    accounts = checkpointed(accounts.select("user_name", F.coalesce("component", "node").alias("component")))
    size = F.count(F.lit(1))
    groups = accounts.groupBy("component").agg(F.min("user_name").alias("group_id"), size.alias("group_size"), size.alias("n"))
    return lookup(accounts, checkpointed(groups), ["component"], "n", ["user_name"]).drop("component")
