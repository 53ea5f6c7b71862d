"""Shared-storage helpers: where jobs write, and file-system checks.

Paths go through Hadoop's ``FileSystem`` so the same code works on a local
folder, HDFS or an object store. Jobs never fall back to a machine-local
temporary folder: scratch data lives under the cluster's checkpoint folder
(``spark.checkpoint.dir``) or under an explicit ``chipledger.workspace``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

WORKSPACE_CONF = "chipledger.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    A local session that names none gets a folder under its warehouse
    directory. On a cluster that could be another disk on every machine, so a
    session without a shared folder is an error there.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    fallback = f"{warehouse.rstrip('/')}/_chipledger_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run's outputs on shared storage."""
    base = spark.conf.get(WORKSPACE_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/chipledger/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df, name: str):
    """Write ``df`` once as a Parquet table under the shared checkpoint folder
    and return it read back.

    This cuts the lineage like a reliable checkpoint, in a single job: an RDD
    checkpoint first computes its input for the action and then computes it
    again to write the checkpoint files. The table is left in place for the
    lazy readers of the returned DataFrame. All tables of an application lie in
    one folder named by its id, which a storage rule can expire once it ended.
    """
    return _write_table(df, name, _open_blocks.get()[-1:])


#: Paths of the tables written in each open :func:`temporary_tables`, the
#: innermost block last. Every thread has its own blocks.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable]:
    """Remove the tables that :func:`materialise` writes in this block when it
    ends. What is read afterwards must be stored with the function given, as
    ``keep(df, name)``; such a table lasts as long as the block around this one,
    or for good."""
    around, written = _open_blocks.get(), []
    token = _open_blocks.set((*around, written))
    try:
        yield lambda df, name: _write_table(df, name, around[-1:])
    finally:
        _open_blocks.reset(token)
        for path in written:
            remove(spark, path)


def _write_table(df, name: str, block: tuple[list[str], ...]):
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/chipledger-tables/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    for written in block:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, sorted; empty when none match."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file."""
    fs, hpath = _fs_and_path(spark, path)
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders (or globs). A single file is turned into a
    glob that matches exactly that file.
    """
    if is_dir(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
