"""Session construction and the shared working folder.

Jobs that write tables, CSV folders or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``: on a cluster that setting must
point at shared storage so a lost executor's work can be recomputed and a
restarted stream finds its checkpoint.  Only a local-mode session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "panel-analytics",
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    ``shuffle_partitions`` left as None keeps the submitted or default
    setting; on a cluster size it so one shuffle partition holds about
    100-200 MB of the largest shuffle (adaptive execution merges smaller ones
    and splits skewed ones at run time).  ``master=None`` keeps the master
    given by ``spark-submit`` (or Spark's default).
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # a Spark Connect session has no SparkContext
        root = None
    if root:
        return root
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a new private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    root = tempfile.mkdtemp(prefix="panel-analytics-")
    try:
        spark.sparkContext.setCheckpointDir(root)
        return _checkpoint_root(spark).rstrip("/")
    except Exception:  # a Spark Connect session: keep the folder for this process
        spark.conf.set("spark.checkpoint.dir", root)
        return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


OWNER_MARKER = "_PANEL_ANALYTICS_OWNER"


def claim_folder(spark: SparkSession, path: str, owner: str, beside: bool = False) -> None:
    """Make ``path`` a working folder of job ``owner``, or confirm it already is one.

    A job that rewrites its own step or batch folders inside ``path`` (to
    restart without doubling rows) first claims the folder: a missing folder
    is created with an owner marker; an existing one is accepted only when it
    carries the same owner's marker.  Any other existing folder is refused,
    so a job never replaces files it did not write.

    With ``beside`` the marker stands next to the folder, for jobs that
    replace the folder as a whole: it then survives a stop during the write.
    """
    marker_path = f"{path.rstrip('/')}{OWNER_MARKER}" if beside else f"{path.rstrip('/')}/{OWNER_MARKER}"
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # a Spark Connect session: only local folders can be checked here
        _claim_local_folder(path, marker_path, owner)
        return
    folder, marker = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(marker_path)
    fs = folder.getFileSystem(conf)
    if fs.exists(marker):
        stream = fs.open(marker)
        found = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if found == owner:
            return
    elif not fs.exists(folder):
        _write_marker(fs, marker, owner)
        return
    raise ValueError(f"{path} exists and was not created by the {owner} job; choose a new folder")


def _write_marker(fs, marker, owner: str) -> None:
    out = fs.create(marker, True)
    out.write(bytearray(owner.encode("utf-8")))
    out.close()


def _claim_local_folder(path: str, marker_path: str, owner: str) -> None:
    local, marker = path.removeprefix("file:"), marker_path.removeprefix("file:")
    if os.path.exists(marker):
        with open(marker) as fh:
            if fh.read() == owner:
                return
    elif not os.path.exists(local):
        os.makedirs(os.path.dirname(marker), exist_ok=True)
        with open(marker, "w") as fh:
            fh.write(owner)
        return
    raise ValueError(f"{path} exists and was not created by the {owner} job; choose a new folder")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match ``pattern`` and hold a completed write."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # a Spark Connect session: local folders only
        found = glob.glob(f"{pattern.removeprefix('file:')}/_SUCCESS")
        return [os.path.basename(os.path.dirname(path)) for path in found]
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    return [mark.getPath().getParent().getName() for mark in marks.getFileSystem(conf).globStatus(marks) or []]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local folders only for Spark Connect)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:  # a Spark Connect session
        return os.path.exists(path[len("file:"):] if path.startswith("file:") else path)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(conf).exists(folder))
