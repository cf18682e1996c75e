"""Session settings and the shared storage folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tillhouse",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reliable checkpoints and intermediate tables must live on storage every
    executor can reach, so the folder comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    sc = spark.sparkContext
    # The setting stays the same between sessions; the folder that Spark makes
    # below it does not, and what jobs store must be found again.
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    root = root or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for job outputs and state."""
    return "/".join([checkpoint_root(spark), "tillhouse", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared folder for one run's outputs."""
    return shared_dir(spark, *parts, uuid.uuid4().hex[:12])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that owns it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the calling job has made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def rename_folder(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder that the calling job has made another name, which must be free."""
    old, new = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_path))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {path} to {new_path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder, asked of the file system that owns it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
