"""Session settings and the shared working folder.

The caller owns the ``SparkSession``. These helpers only adjust what the
jobs depend on: a UTC session time zone (minute and hour buckets are UTC) and
a shared folder for written intermediate tables and streaming progress.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Work folders made by this process, so that a long-running driver can
# release them once it no longer reads their tables.
_MADE: list[str] = []


def ensure_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC, which every time bucket here assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def _context_checkpoint_dir(spark: SparkSession):
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by whoever runs the job, since only a
    shared file system survives the loss of an executor. In local mode an
    unset folder is replaced by a fresh temporary one, as tests need.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3) "
            "before running jobs that write intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="accesslens-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared checkpoint folder, for one run; Spark makes it on writing."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _MADE.append(path)
    return path


def release_work_dirs(spark: SparkSession, paths: list[str] | None = None) -> int:
    """Deletes work folders this process made (all, or those in ``paths``); returns how many.

    Call it only when no DataFrame that is still in use reads from them (the
    queries return lazy DataFrames over these folders). Paths this process
    did not make are ignored. Folders are found through Spark's file systems,
    where Spark wrote them.
    """
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def full(path: str) -> str:
        made = to_path(path)
        return made.getFileSystem(conf).makeQualified(made).toString()

    wanted = {full(path) for path in paths} if paths is not None else None
    chosen = [path for path in _MADE if wanted is None or full(path) in wanted]
    for path in chosen:
        _MADE.remove(path)
        to_path(path).getFileSystem(conf).delete(to_path(path), True)
    return len(chosen)


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` as Parquet under a fresh work folder and read it back.

    This cuts the lineage at a stable, shared copy: a lost executor re-reads
    the written files instead of recomputing every upstream stage, and later
    passes read only the columns they need.
    """
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
