"""Session settings and shared-storage helpers used by the audit's jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All audit times are UTC: session dates, look-back windows and the checkpoint are
    computed in UTC whatever the cluster's local zone is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Job state, lineage checkpoints and streaming progress all live below it, so an
    executor lost mid-job never takes data with it. Only a local session that names no
    such folder gets a fresh local one; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="versionwatch-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    Used where a result is read more than once or where a table is rewritten from its
    own rows; the rows survive the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this run, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in a folder, on any Hadoop-compatible file system."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def copy_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Copy a stored table's folder as files, without a Spark job, if ``target`` is absent.

    Returns whether it copied; an existing target is left for the caller to rewrite.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    dst_fs = dst.getFileSystem(conf)
    if dst_fs.exists(dst):
        return False
    return bool(jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst_fs, dst, False, conf))


def file_versions(spark: SparkSession, names: list[str]) -> dict[str, str]:
    """Size and time of change of each input file, by its path as ``_metadata.file_path`` gives it.

    ``names`` are those of ``DataFrame.inputFiles()``. Without any there is one nameless file whose version
    never recurs.
    """
    if not names:
        return {"": uuid.uuid4().hex}
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    plain = lambda name: re.sub("^([^:/]+):///", r"\1:/", name)
    versions = {}
    for folder in sorted({name.rsplit("/", 1)[0] for name in names}):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        for status in path.getFileSystem(conf).listStatus(path):
            versions[plain(status.getPath().toUri().toString())] = f"{status.getLen()}-{status.getModificationTime()}"
    return {plain(name): versions[plain(name)] for name in names}
