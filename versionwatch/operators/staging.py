"""The parsed session log kept by week, for jobs that replay many weekly windows.

A record beside the rows names the input files they were taken from and the time range taken. Before
each use only what the records lack is parsed and added: files that have landed since, and later
sessions of known files. Rows of a file that has changed or gone are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionwatch.functions.calendar import as_datetime, timestamp_text
from versionwatch.operators.inventory import STAGED_COLUMNS, parsed_sessions, stage_parsed_sessions
from versionwatch.session import file_versions, path_exists

RECORD_SCHEMA = "file string, version string, start string, upto string, part int"


class StagedSessions:
    """Parsed sessions below ``root``: ``rows`` in numbered parts, and what each part covers in ``record``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _add(self, part: int, sessions: DataFrame, files: dict[str, str], start, end) -> None:
        """Store one more part; it counts once its record, written last, is complete."""
        stage_parsed_sessions(sessions, start, end, f"{self.root}/rows/part={part}")
        record = [(name, version, timestamp_text(start), timestamp_text(end), part) for name, version in files.items()]
        frame = self.spark.createDataFrame(record, RECORD_SCHEMA).drop("part")
        frame.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/record/part={part}")

    def _records(self) -> dict[int, list]:
        """The files of each complete part."""
        parts: dict[int, list] = {}
        if path_exists(self.spark, f"{self.root}/record"):
            for row in self.spark.read.schema(RECORD_SCHEMA).parquet(f"{self.root}/record").orderBy("part").collect():
                parts.setdefault(row.part, []).append(row)
        return parts

    def covering(self, sessions: DataFrame, start, end) -> DataFrame:
        """All ``sessions`` created from ``start`` to before ``end``, parsed and partitioned by ``week``.

        Other sessions may be among them. Sessions that come from no file are parsed anew at each call.
        """
        files = file_versions(self.spark, sessions.inputFiles())
        upto = dict.fromkeys(files, timestamp_text(start))
        records = self._records()
        valid = [part for part, rows in records.items() if all(files.get(r.file) == r.version for r in rows)]
        for row in (r for part in valid for r in records[part]):
            if row.start <= upto[row.file] < row.upto:
                upto[row.file] = row.upto
        missing: dict[str, list[str]] = {}
        for name, known in upto.items():
            if known < timestamp_text(end):
                missing.setdefault(known, []).append(name)
        for part, (known, names) in enumerate(missing.items(), start=max(records, default=-1) + 1):
            chosen = sessions if len(names) == len(files) else sessions.filter(F.col("_metadata.file_path").isin(names))
            self._add(part, chosen, {name: files[name] for name in names}, as_datetime(known), end)
            valid.append(part)
        schema = parsed_sessions(sessions).select(STAGED_COLUMNS).schema.add("week", "date").add("part", "integer")
        return self.spark.read.schema(schema).parquet(f"{self.root}/rows").filter(F.col("part").isin(valid)).drop("part")
