"""Session set-up and the working folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Event times carry no zone and run stamps are UTC: every job reads and
# writes times in UTC so that casts, day boundaries and folder names agree.
SESSION_TIME_ZONE = "UTC"
# How folder names write a null or empty partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def build_session(app_name: str = "tidemark", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced or
    split at run time, skewed partitions are split, and ``REBALANCE`` hints
    before partitioned writes even out file sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Make the session read zone-less times as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster jobs never fall back to a machine-local folder, which would
    lose work when an executor goes away; only a local-mode session gets a
    scratch folder of its own when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: its own
        # scratch space is as durable as its executors.
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tidemark-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its path object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def partition_values(spark: SparkSession, root: str, column: str) -> Iterator[tuple[str, str]]:
    """Value and name of every ``column=value`` folder right below ``root``, read one by one."""
    if not path_exists(spark, root):
        return
    fs, path = file_system(spark, root)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        key, _, value = name.partition("=")
        if key == column:
            yield unquote(value), name


def newest_partition(spark: SparkSession, root: str, column: str) -> str | None:
    """The greatest value among the ``column=value`` folders right below ``root``.

    Reads folder names only, and keeps one of them; ``None`` when there is no
    such folder.
    """
    return max((value for value, _ in partition_values(spark, root, column) if value != NO_VALUE), default=None)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; its new parent is made if needed."""
    fs, old = file_system(spark, source)
    new = file_system(spark, target)[1]
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def swap_folder(spark: SparkSession, new: str, target: str, aside: str) -> None:
    """Put ``new`` in the place of ``target``, which moves to ``aside`` if it exists.

    If ``new`` can't take the place, the old folder gets it back and ``new`` stays.
    """
    had = path_exists(spark, target)
    if had:
        move_folder(spark, target, aside)
    try:
        move_folder(spark, new, target)
    except Exception:
        if had:
            move_folder(spark, aside, target)
        raise


@contextmanager
def replacing(spark: SparkSession, target: str):
    """A new folder beside ``target`` that takes its place when the block ends well.

    A failure leaves ``target`` as it was.  A finished build that can't be moved
    there is kept.  The folder that was replaced stays beside it as
    ``<target>__replaced-<id>``, for its owner to remove.
    """
    run = uuid.uuid4().hex[:12]
    target = target.rstrip("/")
    building = f"{target}__building-{run}"
    try:
        yield building
    except BaseException:
        fs, new = file_system(spark, building)
        if fs.exists(new):
            fs.delete(new, True)
        raise
    swap_folder(spark, building, target, f"{target}__replaced-{run}")
    spark.catalog.refreshByPath(target)
