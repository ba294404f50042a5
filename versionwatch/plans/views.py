"""Publish the audit's state under stable names, for reports and ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.operators.grading import classify
from versionwatch.plans import calendar as cal
from versionwatch.plans.jobs import AuditInputs, bootstrap, policy_of
from versionwatch.session import new_run_dir
from versionwatch.sources import state as st

# View name -> what it shows. The prefix keeps them apart from the input tables' names.
VIEWS = {
    "audit_tracked_clients": "which client names are known and graded",
    "audit_catalog": "the loaded client version catalog",
    "audit_policy": "catalog joined to tracked clients, threshold split into integers",
    "audit_inventory": "the stored inventory",
    "audit_classified": "the inventory with its verdicts",
    "audit_history": "the weekly deprecation snapshots",
    "audit_settings": "settings, including the refresh checkpoint",
}


def publish_views(spark: SparkSession, state_dir: str) -> list[str]:
    """Register the state tables and the two derived views as temporary views.

    The policy and the classified inventory are views over the stored tables, so they
    regrade old rows whenever the catalog is reloaded.
    """
    policy = policy_of(spark, state_dir)
    inventory = st.read_state(spark, state_dir, "inventory")
    frames = {
        "audit_tracked_clients": st.read_state(spark, state_dir, "tracked"),
        "audit_catalog": st.read_state(spark, state_dir, "catalog"),
        "audit_policy": policy,
        "audit_inventory": inventory,
        "audit_classified": classify(inventory, policy),
        "audit_history": st.read_state(spark, state_dir, "history"),
        "audit_settings": st.read_state(spark, state_dir, "config"),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def register_audit_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a state folder, publish its views and list them with their row counts."""
    inputs = AuditInputs.read(spark, data_dir)
    state = new_run_dir(spark, "state") + "/bootstrap"
    bootstrap(inputs, state, cal.AUDIT_AT)
    names = publish_views(spark, state)
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("view_name"), F.lit(VIEWS[n]).alias("description"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)
