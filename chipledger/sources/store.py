"""Append-only tables on shared storage.

Each append writes one new ``batch=<id>`` folder with Spark's committing file
writer; nothing stored is ever rewritten or removed. A batch is visible once
its ``_SUCCESS`` marker exists, so a failed write leaves nothing visible, and
:meth:`AppendOnlyTable.append_once` makes a retried batch (for example a
replayed streaming micro-batch) land exactly once: each attempt writes its own
folder, an attempt is skipped when an earlier one already committed, and of two
that committed at the same time readers take one.

:meth:`AppendOnlyTable.merge` replaces many small batches by one. The merged
batch is a folder like any other, with a list of the batches it holds. Its
``_SUCCESS`` marker makes it visible and hides those batches in the same
instant; if the merge stops before that, readers never notice it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import STORED_COLUMNS, STORED_SCHEMA
from . import fs
from .exports import read_export, to_stored_text

BATCH_COLUMN = "batch"
#: How the names of merged batches begin.
MERGED = "merged-"
#: A merged batch gets no more files than it has portions of this size.
MERGED_FILE_BYTES = 8 * 2**20


def new_batch_id(prefix: str = "b") -> str:
    """A unique, non-numeric batch name (so partition discovery keeps it text)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}{stamp}-{uuid.uuid4().hex[:8]}"


class AppendOnlyTable:
    """A folder of batch sub-folders, read back as one table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def batch_path(self, batch_id: str) -> str:
        return f"{self.root}/{BATCH_COLUMN}={batch_id}"

    def committed(self, spark: SparkSession, batch_id: str) -> bool:
        """Whether some attempt of ``batch_id`` has committed, merged since or not."""
        if fs.matching(spark, f"{self.batch_path(batch_id)}~*/_SUCCESS"):
            return True
        return any(batch_id in held for held in self._merges(spark).values())

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Store ``df`` as a new batch; fails rather than touch an existing one."""
        batch_id = batch_id or new_batch_id()
        self._prepare(df).write.mode("errorifexists").parquet(self.batch_path(batch_id))
        return batch_id

    def append_once(self, df: DataFrame, batch_id: str) -> bool:
        """Store ``df`` under a caller-chosen id unless an attempt of that batch
        has already committed. Each attempt writes a new folder
        ``batch=<id>~<attempt>``; a failed attempt leaves an uncommitted folder
        that readers ignore. Returns True when written."""
        spark = df.sparkSession
        if self.committed(spark, batch_id):
            return False
        attempt = uuid.uuid4().hex[:8]
        self._prepare(df).write.mode("errorifexists").parquet(f"{self.batch_path(batch_id)}~{attempt}")
        return True

    def merge(self, spark: SparkSession) -> str | None:
        """Store all committed batches as one, which takes their place for readers.

        Batches that arrive meanwhile stay as they are. Merged batches are still
        recognised by :meth:`append_once`. Their folders are no longer read; a
        storage rule may expire the ones that :meth:`replaced` lists. Returns the
        name of the new batch, or None if there was nothing to merge."""
        current = self._current(spark)
        if len(current) < 2:
            return None
        merges = self._merges(spark)
        held = sorted({name for batch in current for name in (batch, *merges.get(batch, ()))})
        merged = new_batch_id(MERGED)
        fs.write_text(spark, self._list_path(merged), "\n".join(held))
        rows = spark.read.option("basePath", self.root).parquet(*current.values()).drop(BATCH_COLUMN)
        # A scan reads many small files in one task, so the rows need no shuffle.
        stored = sum(fs.size(spark, folder) for folder in current.values())
        rows.coalesce(-(-stored // MERGED_FILE_BYTES) or 1).write.mode("errorifexists").parquet(self.batch_path(merged))
        return merged

    def replaced(self, spark: SparkSession) -> list[str]:
        """Committed folders that readers skip, since a merged batch or another
        attempt holds their rows."""
        read = set(self._current(spark).values())
        return [folder for folders in self._folders(spark).values() for folder in folders if folder not in read]

    def _list_path(self, merged: str) -> str:
        return f"{self.root}/_merged/{merged}"

    def _folders(self, spark: SparkSession) -> dict[str, list[str]]:
        """Committed folders by batch name, several if attempts raced."""
        folders: dict[str, list[str]] = {}
        for marker in fs.matching(spark, f"{self.root}/{BATCH_COLUMN}=*/_SUCCESS"):
            folder = marker.rsplit("/", 1)[0]
            name = folder.rsplit(f"/{BATCH_COLUMN}=", 1)[1].split("~")[0]
            folders.setdefault(name, []).append(folder)
        return folders

    def _merges(self, spark: SparkSession) -> dict[str, set[str]]:
        """What each merged batch holds. Of two merges that ran at the same time
        over the same batches, the first counts and the other is void."""
        valid: dict[str, set[str]] = {}
        for path in fs.matching(spark, self._list_path("*")):
            name = path.rsplit("/", 1)[1]
            if not fs.exists(spark, f"{self.batch_path(name)}/_SUCCESS"):
                continue
            held = set(fs.read_text(spark, path).split("\n"))
            if not any(held & earlier for other, earlier in valid.items() if other not in held):
                valid[name] = held
        return valid

    def _current(self, spark: SparkSession) -> dict[str, str]:
        """The folder to read of each batch that no merged one holds."""
        folders = self._folders(spark)
        merges = self._merges(spark)
        held = set().union(*merges.values())
        return {n: min(paths) for n, paths in folders.items() if n not in held and (n in merges or not n.startswith(MERGED))}

    def batches(self, spark: SparkSession) -> list[str]:
        """The folders that make up the table now."""
        return sorted(self._current(spark).values())

    def read(self, spark: SparkSession, schema=None) -> DataFrame | None:
        """All committed batches as one DataFrame (without the batch column),
        or None when nothing has been stored yet."""
        folders = self.batches(spark)
        if not folders:
            return None
        reader = spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*folders)
        return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


class LedgerStore(AppendOnlyTable):
    """The stored ledger in sheet layout: a read-only base (an imported sheet
    export) plus appended booking batches.

    Appended rows are conformed to the stored layout (``seq`` and six text
    columns, ``Notiz`` null when absent), so every batch has the same schema.
    """

    def __init__(self, root: str, base_paths: list[str] | None = None):
        super().__init__(root)
        self.base_paths = list(base_paths or [])

    def _prepare(self, df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in STORED_SCHEMA.fields
            ]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [to_stored_text(read_export(spark, p)) for p in self.base_paths]
        appended = super().read(spark, STORED_SCHEMA)
        if appended is not None:
            parts.append(appended.select(*STORED_COLUMNS))
        if not parts:
            return spark.createDataFrame([], STORED_SCHEMA)
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


PARTITION_COLUMN = "book_month"


def write_normalised(df: DataFrame, path: str) -> None:
    """Store a normalised ledger partitioned by booking month, so scoped
    reports list and read only the months they need; undated rows land in the
    null partition.

    Rows are brought together by month first, so that files don't multiply
    with the input's tasks; adaptive execution merges small months into one
    task and splits busy ones over many. Rows are sorted by time inside each
    task, so Parquet row-group statistics on ``ts`` also skip most of a month
    for day- or session-sized scopes.
    """
    (
        df.withColumn(PARTITION_COLUMN, F.trunc(F.col("ts").cast("date"), "month"))
        .hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "ts", "seq")
        .write.mode("errorifexists")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_normalised(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class LedgerVersions:
    """A normalised ledger that can be replaced as a whole.

    Every version is a folder of its own, as :func:`write_normalised` stores it.
    Readers take the newest one whose ``_SUCCESS`` marker exists, so a new version
    takes its place for all of them in one instant, and one that fails halfway is
    never read. Versions must be written one after the other.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def _committed(self, spark: SparkSession) -> list[str]:
        return [marker.rsplit("/", 1)[0] for marker in fs.matching(spark, f"{self.root}/version-*/_SUCCESS")]

    def replace(self, ledger: DataFrame) -> None:
        """Store ``ledger`` as the newest version."""
        names = [path.rsplit("/", 1)[1] for path in fs.matching(ledger.sparkSession, f"{self.root}/version-*")]
        number = max((int(name.split("-")[1]) for name in names), default=0) + 1
        path = f"{self.root}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
        write_normalised(ledger, path)
        self._written.append(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest version."""
        committed = self._committed(spark)
        if not committed:
            raise FileNotFoundError(f"no ledger is stored in {self.root}")
        return read_normalised(spark, committed[-1])

    def expire(self, spark: SparkSession) -> list[str]:
        """Remove the older versions that this object wrote, and return the folders
        of those that others wrote, which their owner has to remove. Queries that
        still read an older version fail."""
        older = [path.rsplit("/", 1)[1] for path in self._committed(spark)[:-1]]
        for path in [p for p in self._written if p.rsplit("/", 1)[1] in older]:
            fs.remove(spark, path)
            self._written.remove(path)
            older.remove(path.rsplit("/", 1)[1])
        return [f"{self.root}/{name}" for name in older]
