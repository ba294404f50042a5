"""The audit's stateful jobs: bootstrap, rebuild, weekly refresh and backfill replay.

State lives in folders of Parquet tables (see ``versionwatch.sources.state``). The
bootstrap fills a state folder; each refresh reads one folder and writes the next, so
the previous state stays intact until the new one is complete and an interrupted run
is simply run again. Inside a folder ``config`` is written last.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.functions.calendar import (
    as_datetime,
    date_text,
    days_between,
    hours_before_hour,
    timestamp_text,
)
from versionwatch.operators import reports
from versionwatch.operators.catalog import catalog_is_stale, load_version_catalog, version_policy
from versionwatch.operators.config import (
    CHECKPOINT_KEY,
    advance_checkpoint,
    checkpoint_moves,
    last_refresh_date,
    read_checkpoint,
    upsert_config,
)
from versionwatch.operators.grading import classify, grade
from versionwatch.operators.inventory import (
    build_inventory,
    delta_of_parsed,
    deltas_of_windows,
    session_delta,
    staged_between,
)
from versionwatch.operators.merge import (
    inventory_after,
    merge_counts,
    merge_in_order,
    merge_inventory,
    tallies_in_order,
)
from versionwatch.operators.snapshots import (
    append_history,
    due_snapshots,
    graded_counts,
    graded_version_counts,
    replace_week_rows,
    snapshot_zero_filled,
    trend,
)
from versionwatch.operators.staging import StagedSessions
from versionwatch.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA, INVENTORY_COLUMNS
from versionwatch.session import checkpointed, copy_folder, new_run_dir
from versionwatch.sources import state as st
from versionwatch.sources.tables import (
    scan_config,
    scan_logins,
    scan_sessions,
    scan_tracked_clients,
    scan_version_feed,
)


# Weeks of a backfill that are stored at the same time, so that no core waits for a week's last task.
WEEKS_AT_ONCE = 4


@dataclass
class AuditInputs:
    """The audit's input tables as DataFrames."""

    sessions: DataFrame
    logins: DataFrame
    feed: DataFrame
    tracked: DataFrame
    config: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "AuditInputs":
        """Read and validate the inputs stored in ``data_dir``."""
        return cls(
            sessions=scan_sessions(spark, data_dir),
            logins=scan_logins(spark, data_dir),
            feed=scan_version_feed(spark, data_dir),
            tracked=scan_tracked_clients(spark, data_dir),
            config=scan_config(spark, data_dir),
        )


def _rewrite(df: DataFrame, state_dir: str, table: str) -> None:
    """Overwrite a table that ``df`` may itself read: cut the lineage first.

    ``checkpoint()`` writes the rows to the shared checkpoint folder, so the overwrite
    no longer depends on the files it replaces.
    """
    st.replace_table(checkpointed(df), state_dir, table)


def policy_of(spark: SparkSession, state_dir: str) -> DataFrame:
    """The version policy of a state folder: its catalog joined to its tracked clients."""
    return version_policy(st.read_state(spark, state_dir, "catalog"), st.read_state(spark, state_dir, "tracked"))


def bootstrap(
    inputs: AuditInputs,
    state_dir: str,
    as_of,
    rebuild: bool = False,
    history: DataFrame | None = None,
) -> bool:
    """Fill a state folder; return whether the inventory was (re)built.

    Reloads tracked clients and the catalog, builds the inventory only if none exists
    (or always with ``rebuild``), creates the history if absent (empty, or from
    ``history``), and stamps the checkpoint with the full ``as_of`` timestamp only when
    the inventory was built, so a repeated bootstrap never skips sessions.
    """
    spark = inputs.sessions.sparkSession
    st.replace_table(inputs.tracked, state_dir, "tracked")
    st.replace_table(load_version_catalog(inputs.feed, as_of), state_dir, "catalog")

    inventory = build_inventory(inputs.sessions, inputs.logins, as_of)
    if rebuild:
        st.replace_table(inventory, state_dir, "inventory")
        built = True
    else:
        built = st.create_if_absent(inventory, state_dir, "inventory")

    if history is not None:
        st.create_if_absent(history.select(list(HISTORY_COLUMNS)), state_dir, "history")
    else:
        st.create_empty_if_absent(spark, state_dir, "history")

    has_config = st.table_exists(spark, state_dir, "config")
    config = st.read_state(spark, state_dir, "config") if has_config else inputs.config
    if built:
        config = upsert_config(config, CHECKPOINT_KEY, timestamp_text(as_of), as_of)
    if built or not has_config:
        _rewrite(config, state_dir, "config")
    return built


@dataclass
class RefreshResult:
    rows_inserted: int
    rows_updated: int
    gap: int
    changes: int
    checkpoint_moved: bool


class WeeklyRefresh:
    """Fold sessions since the checkpoint into the inventory of a state folder.

    ``run()`` executes the steps in order; each step rewrites only its own tables in
    ``next_dir``, so running again after an interruption gives the same folder.
    """

    def __init__(
        self,
        inputs: AuditInputs,
        state_dir: str,
        next_dir: str,
        as_of,
        idempotent: bool = False,
        staged: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.staged = staged
        self.spark = inputs.sessions.sparkSession
        self.state_dir = state_dir
        self.next_dir = next_dir
        self.as_of = as_of
        self.idempotent = idempotent
        config = st.read_state(self.spark, state_dir, "config")
        self.checkpoint = read_checkpoint(config)
        if self.checkpoint is None:
            raise ValueError(f"no readable {CHECKPOINT_KEY} checkpoint in {state_dir}")

    @property
    def gap(self) -> int:
        return days_between(self.checkpoint, self.as_of)

    def copy_dimensions(self) -> None:
        """Carry tracked clients and the catalog over unchanged (a file copy)."""
        for table in ("tracked", "catalog"):
            source = st.state_path(self.state_dir, table)
            if not copy_folder(self.spark, source, st.state_path(self.next_dir, table)):
                # Left by an interrupted attempt of this refresh: write it again.
                st.replace_table(st.read_state(self.spark, self.state_dir, table), self.next_dir, table)

    def write_delta(self) -> None:
        """The change set, stored so that the merge and the counts read it once."""
        start = hours_before_hour(self.checkpoint, 2)
        if self.staged is not None:
            delta = delta_of_parsed(staged_between(self.staged, start, self.as_of), self.inputs.logins)
        else:
            delta = session_delta(self.inputs.sessions, self.inputs.logins, start, self.as_of)
        st.replace_table(delta, self.next_dir, "delta")

    def write_inventory(self) -> None:
        old = st.read_state(self.spark, self.state_dir, "inventory")
        delta = st.read_state(self.spark, self.next_dir, "delta")
        merged = merge_inventory(old, delta, self.idempotent)
        st.replace_table(merged, self.next_dir, "inventory")

    def counts(self) -> tuple[int, int]:
        merged = st.read_merged(self.spark, self.next_dir)
        row = merge_counts(merged).first()
        return int(row["rows_inserted"]), int(row["rows_updated"])

    def graded_counts(self) -> DataFrame:
        """The known rows of the new inventory per client name and verdict."""
        return graded_counts(st.read_state(self.spark, self.next_dir, "inventory"), policy_of(self.spark, self.next_dir))

    def history_rows(self, changes: int) -> DataFrame | None:
        """The rows this run adds to the history, or ``None`` when no snapshot is due."""
        if not self.idempotent and self.gap < 6:
            return None
        if self.idempotent:
            old = st.read_state(self.spark, self.state_dir, "history")
            latest = old.agg(F.max("week_of").alias("w")).first()["w"]
            run_date = as_datetime(self.as_of).date()
            if latest is not None and (run_date - latest).days < 7:
                return None
        counts = self.graded_counts()
        if self.idempotent:
            return snapshot_zero_filled(counts, self.as_of)
        return due_snapshots(None, self.as_of, self.gap, changes, counts=counts)

    def write_history(self, changes: int) -> None:
        """Store the added rows, then the history they leave (old rows plus added ones)."""
        added = self.history_rows(changes)
        if added is None:
            added = self.spark.createDataFrame([], HISTORY_SCHEMA)
        st.replace_table(added, self.next_dir, "history_added")
        added = st.read_state(self.spark, self.next_dir, "history_added")
        old = st.read_state(self.spark, self.state_dir, "history").select(list(HISTORY_COLUMNS))
        history = replace_week_rows(old, added) if self.idempotent else append_history(old, added)
        st.replace_table(history, self.next_dir, "history")

    def run(self) -> RefreshResult:
        self.copy_dimensions()
        self.write_delta()
        self.write_inventory()
        inserted, updated = self.counts()
        changes = inserted + updated
        self.write_history(changes)
        moved = checkpoint_moves(changes, self.gap, self.idempotent)
        config = advance_checkpoint(
            st.read_state(self.spark, self.state_dir, "config"), changes, self.gap, self.as_of, self.idempotent
        )
        st.replace_table(config, self.next_dir, "config")
        return RefreshResult(inserted, updated, self.gap, changes, moved)


def refresh(
    inputs: AuditInputs,
    state_dir: str,
    next_dir: str,
    as_of,
    idempotent: bool = False,
    staged: DataFrame | None = None,
) -> RefreshResult:
    """Run one weekly refresh from ``state_dir`` into ``next_dir``.

    ``staged`` may hold sessions already parsed by ``stage_parsed_sessions`` and covering
    the refresh window; the change set is then read from it.
    """
    return WeeklyRefresh(inputs, state_dir, next_dir, as_of, idempotent, staged).run()


class BackfillWeeks:
    """The change sets and merges of consecutive weekly refreshes, computed and counted together.

    Merging week by week would shuffle the whole inventory for each, and counting would read it again.
    Every run must move the checkpoint, as one does that comes a week after the last.
    """

    def __init__(self, inputs: AuditInputs, state_dir: str, staged: DataFrame, checkpoint, runs: list):
        spark = inputs.sessions.sparkSession
        checkpoints = [checkpoint, *map(date_text, runs[:-1])]
        windows = [(hours_before_hour(since, 2), run_at) for since, run_at in zip(checkpoints, runs)]
        folder = new_run_dir(spark, "backfill-weeks")
        deltas = deltas_of_windows(staged, inputs.logins, windows)
        # In order of the run and in small pages, so that reading one skips the others.
        by_run = deltas.sortWithinPartitions("run").write.option("parquet.page.row.count.limit", "1000")
        by_run.parquet(f"{folder}/deltas")
        self.deltas = spark.read.parquet(f"{folder}/deltas")
        merged = merge_in_order(inventory_of(spark, state_dir), self.deltas, len(runs))
        # In order of the account: every week is written from these rows, and names that recur take little space.
        merged.sortWithinPartitions("user_name", "ip_address").write.parquet(f"{folder}/merged")
        self.merged = spark.read.parquet(f"{folder}/merged")
        self.numbers = {run_at: number for number, run_at in enumerate(runs, 1)}
        tallies = checkpointed(tallies_in_order(self.merged, len(runs)))
        inserted = [F.sum(F.when(F.col("run") == i, F.col("inserted"))).alias(f"inserted_{i}") for i in self.numbers.values()]
        updated = [F.sum(f"updated_{i}").alias(f"updated_{i}") for i in self.numbers.values()]
        self.changes = tallies.agg(*inserted, *updated).first()
        # The catalog stays the same throughout a backfill, so its versions are graded once for all weeks.
        self.graded = checkpointed(graded_version_counts(tallies, policy_of(spark, state_dir), "run"))

    def _store(self, run_at, folder: str) -> None:
        number = self.numbers[run_at]
        st.replace_table(self.deltas.filter(F.col("run") == number).select(INVENTORY_COLUMNS), folder, "delta")
        st.replace_table(inventory_after(self.merged, number), folder, "inventory")

    def store(self, folders: dict) -> None:
        """Write each run's change set and inventory to its state folder, several weeks at a time."""
        with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
            list(pool.map(lambda run_at: self._store(run_at, folders[run_at]), self.numbers))


class BackfillRefresh(WeeklyRefresh):
    """A weekly refresh whose change set and inventory ``BackfillWeeks`` has stored and counted."""

    def __init__(self, inputs: AuditInputs, state_dir: str, next_dir: str, as_of, weeks: BackfillWeeks):
        super().__init__(inputs, state_dir, next_dir, as_of)
        self.weeks = weeks
        self.number = weeks.numbers[as_of]

    def write_delta(self) -> None:
        """Stored before, with those of the other weeks."""

    def write_inventory(self) -> None:
        """Stored before, with those of the other weeks."""

    def counts(self) -> tuple[int, int]:
        changes = self.weeks.changes
        return changes[f"inserted_{self.number}"] or 0, changes[f"updated_{self.number}"] or 0

    def graded_counts(self) -> DataFrame:
        present = self.weeks.graded.filter(F.col("run") <= self.number)
        return present.groupBy("app_name", "is_deprecated").agg(F.sum("rcount").alias("rcount"))


def weekly_dates(first, last) -> list[dt.datetime]:
    """Every run time from ``first`` to ``last`` inclusive, a week apart."""
    t, end, out = as_datetime(first), as_datetime(last), []
    while t <= end:
        out.append(t)
        t += dt.timedelta(days=7)
    return out


def replay(inputs: AuditInputs, root_dir: str, bootstrap_at, last_refresh_at, idempotent: bool = False) -> str:
    """Backfill: bootstrap at ``bootstrap_at``, then every weekly refresh in order.

    Each week's state is kept in its own folder below ``root_dir``; the catalog loaded
    at the bootstrap is never reloaded. After an interruption, the same call continues behind
    the last complete week, with the sessions as they are then. Returns the final state folder.
    """
    spark = inputs.sessions.sparkSession
    root = root_dir.rstrip("/")
    state = f"{root}/{date_text(bootstrap_at)}"
    if not st.is_complete(spark, state):
        bootstrap(inputs, state, bootstrap_at, rebuild=True)
    runs = weekly_dates(as_datetime(bootstrap_at) + dt.timedelta(days=7), last_refresh_at)
    folders = {run_at: f"{root}/{date_text(run_at)}" for run_at in runs}
    while runs and st.is_complete(spark, folders[runs[0]]):
        state = folders[runs.pop(0)]
    if not runs:
        return state
    # The sessions of the missing weeks are parsed once, and their merges computed together.
    checkpoint = read_checkpoint(st.read_state(spark, state, "config"))
    start = hours_before_hour(checkpoint, 2)
    staged = StagedSessions(spark, f"{root}/staged-sessions").covering(inputs.sessions, start, runs[-1])
    together = not idempotent and days_between(checkpoint, runs[0]) > 6
    weeks = BackfillWeeks(inputs, state, staged, checkpoint, runs) if together else None
    if weeks:
        weeks.store(folders)
    for run_at in runs:
        if weeks:
            BackfillRefresh(inputs, state, folders[run_at], run_at, weeks).run()
        else:
            refresh(inputs, state, folders[run_at], run_at, idempotent, staged)
        state = folders[run_at]
    return state


def deprecated_users_by_week(spark: SparkSession, root_dir: str, bootstrap_at, last_refresh_at) -> DataFrame:
    """Per weekly state of a replay, the accounts that have used a deprecated client version.

    Every week is graded by the policy loaded at the bootstrap. Rows never leave the inventory,
    so an account stays listed after it upgrades; ``last_seen`` tells whether it still uses one.
    """
    root = root_dir.rstrip("/")
    policy = policy_of(spark, f"{root}/{date_text(bootstrap_at)}")
    weeks = [date_text(t) for t in weekly_dates(bootstrap_at, last_refresh_at)]
    states = [inventory_of(spark, f"{root}/{w}").withColumn("week_of", F.lit(w).cast("date")) for w in weeks]
    graded = grade(reduce(DataFrame.unionByName, states), policy)
    return graded.filter("is_deprecated").groupBy("week_of", "user_name").agg(
        F.count(F.lit(1)).alias("deprecated_rows"),
        F.sort_array(F.collect_set("app_name")).alias("client_names"),
        F.max("last_seen").alias("last_seen"),
    )


def run_log(spark: SparkSession, root_dir: str, bootstrap_at, last_refresh_at) -> DataFrame:
    """One row per weekly run of a replay: what it changed, appended and left behind.

    Read back from each week's state folder: rows inserted and updated by the merge, the
    history rows the run appended, and the checkpoint it left.
    """
    root = root_dir.rstrip("/")
    first = as_datetime(bootstrap_at) + dt.timedelta(days=7)
    nothing = {"rows_inserted": None, "rows_updated": None, "history_rows": None, "checkpoint": None}

    def row(frame: DataFrame, run_at, values: dict) -> DataFrame:
        cols = {**nothing, **values}
        return frame.select(
            F.lit(date_text(run_at)).cast("date").alias("run_date"),
            *[
                (v if v is not None else F.lit(None)).cast("string" if k == "checkpoint" else "long").alias(k)
                for k, v in cols.items()
            ],
        )

    parts = []
    for run_at in weekly_dates(first, last_refresh_at):
        folder = f"{root}/{date_text(run_at)}"
        merged = st.read_merged(spark, folder).agg(
            F.count_if(F.col("last_action") == "inserted").alias("i"),
            F.count_if(F.col("last_action") == "updated").alias("u"),
        )
        parts.append(row(merged, run_at, {"rows_inserted": F.col("i"), "rows_updated": F.col("u")}))
        added = st.read_state(spark, folder, "history_added").agg(F.count(F.lit(1)).alias("n"))
        parts.append(row(added, run_at, {"history_rows": F.col("n")}))
        config = st.read_state(spark, folder, "config").filter(F.col("conf_name") == CHECKPOINT_KEY)
        parts.append(row(config, run_at, {"checkpoint": F.col("conf_value")}))
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy("run_date").agg(
        *[F.max(c).alias(c) for c in ("rows_inserted", "rows_updated", "history_rows", "checkpoint")]
    )


def write_dashboard(spark: SparkSession, state_dir: str, out_dir: str, as_of, names=(), deprecated_only: bool = False) -> None:
    """Store what the dashboard shows for the clients ``names`` (none: all) after a refresh.

    Tables below ``out_dir``: ``report`` (detail rows), ``trend`` (weekly counts), ``daily_totals``
    (known rows of the last seven days), ``catalog_is_stale`` and ``last_refresh``.
    """
    policy = policy_of(spark, state_dir)
    classified = checkpointed(classify(inventory_of(spark, state_dir), policy))
    tables = {
        "report": reports.session_report(classified, names, deprecated_only),
        "trend": trend(st.read_state(spark, state_dir, "history"), names),
        "daily_totals": reports.daily_client_totals(reports.recent_version_counts(classified, as_of, names)),
        "catalog_is_stale": catalog_is_stale(policy, as_of),
        "last_refresh": last_refresh_date(st.read_state(spark, state_dir, "config")),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")


def inventory_of(spark: SparkSession, state_dir: str) -> DataFrame:
    return st.read_state(spark, state_dir, "inventory").select(INVENTORY_COLUMNS)


__all__ = [
    "AuditInputs",
    "RefreshResult",
    "WeeklyRefresh",
    "bootstrap",
    "inventory_of",
    "policy_of",
    "refresh",
    "replay",
    "write_dashboard",
]
