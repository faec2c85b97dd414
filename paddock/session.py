"""Where jobs keep the tables and folders they write for themselves.

Jobs that need scratch output (stream checkpoints, staged exports) write
under the session's ``spark.checkpoint.dir``, a folder the whole cluster
shares. Each run takes a fresh sub-folder, so runs never mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's checkpoint
    folder; returns it. The context's own folder is kept when already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/paddock/{name}/{uuid.uuid4().hex}"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place (atomic on HDFS-like stores).

    An existing ``dst`` is refused: a plain rename would put ``src`` inside it.
    """
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"{dst} exists; {src} stays where it is")
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def staging_path(final: str) -> str:
    """A fresh folder beside ``final`` to write into before committing."""
    parent, name = final.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex}"


def commit_folder(spark: SparkSession, staging: str, final: str, replace: bool = False) -> bool:
    """Move a completely written ``staging`` folder to ``final``.

    When ``final`` exists: with ``replace`` the existing folder is moved
    aside to ``<final>.replaced-<id>`` (nothing is deleted) and the new one
    takes its place; otherwise the existing folder is kept and False is
    returned, which makes a replayed write a no-op.
    """
    if path_exists(spark, final):
        if not replace:
            return False
        rename_path(spark, final, f"{final.rstrip('/')}.replaced-{uuid.uuid4().hex}")
    rename_path(spark, staging, final)
    return True
