"""Folders a streaming job writes, and the file-system checks its restarts rely on."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import BATCH, KEY, REPORT

# Bounds of this many micro-batches are kept; a restart needs those of the last one only.
KEPT_BOUNDS = 10


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a hidden temporary file, then a rename."""
    fs, target = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not write {path}")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file into a folder that may not exist yet; fails if the target appeared meanwhile."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def has_children(spark: SparkSession, path: str, prefix: str = "") -> bool:
    """Whether folder ``path`` holds an entry whose name starts with ``prefix``."""
    return any(name.startswith(prefix) for name in child_names(spark, path))


@dataclass(frozen=True)
class Folder:
    """A folder with everything about the numbers from ``first`` to ``last``."""

    first: int
    last: int
    path: str


def first_to_merge(sizes: list[int], limit: int) -> int | None:
    """From which of the folders on to merge so that at most ``limit`` remain, or None if so few are there.

    Folders larger than all newer ones together are left alone, so a row is written again only about as often as its
    folder doubles in size.
    """
    if len(sizes) <= max(limit, 1):
        return None
    newer = sum(sizes)
    for i, size in enumerate(sizes[:-2]):
        newer -= size
        if size <= newer:
            return i
    return len(sizes) - 2


class NumberedFolders:
    """Rows kept in one folder per number, ``<root>/<name>=N``, which are merged before they become too many.

    A merged folder names the range that it replaces, ``<name>=A-B-<run>``, and counts once its write has succeeded.
    From then on readers skip the folders inside its range. So they find every row once at any moment, also after a
    crash, and no storage has to rename or replace a folder in one step. Replaced folders are deleted if this process
    wrote them; those of earlier runs are left for the operator, see ``replaced``.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType | str):
        self.spark, self.root, self.name, self.schema = spark, root.rstrip("/"), name, schema
        self.written: set[str] = set()

    def path(self, number: int) -> str:
        return f"{self.root}/{self.name}={number}"

    def _all(self) -> list[Folder]:
        found = []
        for name in child_names(self.spark, self.root):
            if name.startswith(f"{self.name}="):
                first, *merged = name[len(self.name) + 1:].split("-")
                path = f"{self.root}/{name}"
                if not merged or path_exists(self.spark, f"{path}/_SUCCESS"):
                    found.append(Folder(int(first), int(merged[0] if merged else first), path))
        return sorted(found, key=lambda f: (f.first, -f.last))

    def live(self) -> list[Folder]:
        """The folders that hold every row once, in order."""
        found: list[Folder] = []
        for folder in self._all():
            if not found or folder.last > found[-1].last:
                found.append(folder)
        return found

    def replaced(self) -> list[str]:
        """Folders whose rows have been merged into others and that nobody reads any more."""
        live = set(self.live())
        return [f.path for f in self._all() if f not in live]

    def read(self, folders: list[Folder] | None = None) -> DataFrame:
        """The rows of the given folders, or of all."""
        paths = [f.path for f in (self.live() if folders is None else folders)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, limit: int, upto: int, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Merge folders of numbers up to ``upto``, which must not change any more, so that at most ``limit`` folders are read."""
        live = self.live()
        settled = [f for f in live if f.last <= upto]
        start = first_to_merge([f.last - f.first + 1 for f in settled], limit - len(live) + len(settled)) if len(settled) > 1 else None
        if start is None:
            return
        old = settled[start:]
        merged = f"{self.root}/{self.name}={old[0].first}-{old[-1].last}-{uuid.uuid4().hex[:8]}"
        combine(self.read(old)).write.parquet(merged)
        self.written.add(merged)
        for folder in old:
            self._delete(folder.path)

    def _delete(self, path: str) -> None:
        if path in self.written:
            fs, target = _fs(self.spark, path)
            fs.delete(target, True)
            self.written.discard(path)


class ReportStore:
    """A report kept in folders of ``block_size`` consecutive batches,
    ``<root>/block=K`` with ``K = batch_id div block_size``, plus per-epoch bounds.

    Each micro-batch overwrites exactly the blocks it recomputes, so replaying a batch is
    harmless; a consumer with one batch per trigger uses blocks of one batch, so it writes
    one folder per trigger and merges old ones (see ``NumberedFolders``). ``<root>/_bounds/epoch=N`` records
    the first and last batch of the report after micro-batch N, so the previous state is found by path, never by
    listing the whole report. ``<root>/_opening`` holds the totals that the report starts from, if there are any.
    """

    def __init__(self, spark: SparkSession, root: str, block_size: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = block_size
        self.blocks = NumberedFolders(spark, self.root, "block", REPORT)
        # Bounds written by this process, so the next micro-batch need not read them back.
        self._last_bounds: tuple[int, tuple[int | None, int | None]] | None = None
        self._bounds_written: list[int] = []

    def block_of(self, batch: int) -> int:
        return batch // self.block_size

    def block_start(self, batch: int) -> int:
        return self.block_of(batch) * self.block_size

    def _bounds_path(self, epoch: int) -> str:
        return f"{self.root}/_bounds/epoch={epoch}.json"

    def bounds(self, epoch: int) -> tuple[int | None, int | None]:
        """(first, last) batch after micro-batch ``epoch``; fails if that epoch left none."""
        if self._last_bounds is not None and self._last_bounds[0] == epoch:
            return self._last_bounds[1]
        text = read_small_file(self.spark, self._bounds_path(epoch))
        if text is None:
            raise RuntimeError(f"report state of micro-batch {epoch} is missing under {self.root}")
        value = json.loads(text)
        return value["first_batch"], value["last_batch"]

    def save_bounds(self, epoch: int, first: int | None, last: int | None) -> None:
        """Record the bounds after ``epoch``. Of those that this process wrote, only the latest are kept."""
        write_small_file(self.spark, self._bounds_path(epoch),
                         json.dumps({"first_batch": first, "last_batch": last}))
        self._last_bounds = (epoch, (first, last))
        self._bounds_written.append(epoch)
        if len(self._bounds_written) > KEPT_BOUNDS:
            fs, old = _fs(self.spark, self._bounds_path(self._bounds_written.pop(0)))
            fs.delete(old, False)

    def open_with(self, totals: DataFrame) -> None:
        """Start the report from ``distributor_id, total`` instead of zero; does nothing if that was done before."""
        if self._opening_path() is None:
            totals.select(KEY, F.col("total").cast("double").alias("total")).write.parquet(f"{self.root}/_opening/{uuid.uuid4().hex}")

    def _opening_path(self) -> str | None:
        """The folder of the opening totals; an attempt that was cut short doesn't count."""
        paths = [f"{self.root}/_opening/{name}" for name in child_names(self.spark, f"{self.root}/_opening")]
        return next((p for p in paths if path_exists(self.spark, f"{p}/_SUCCESS")), None)

    def opening(self) -> DataFrame | None:
        """The totals that the report starts from, as a snapshot; None if it starts from zero."""
        path = self._opening_path()
        return None if path is None else self.spark.read.schema(REPORT).parquet(path)

    def snapshot(self, batch: int) -> DataFrame:
        """The committed snapshot of one batch; fails if its block is missing."""
        block = self.block_of(batch)
        path = self.blocks.path(block)
        if not path_exists(self.spark, path):
            path = next((f.path for f in self.blocks.live() if f.first <= block <= f.last), None)
        if path is None:
            raise RuntimeError(f"snapshot of batch {batch} is missing under {self.root}")
        return self.spark.read.schema(REPORT).parquet(path).where(F.col(BATCH) == batch)

    def latest(self) -> DataFrame | None:
        """The snapshot of the last batch, or None before the first one."""
        live = self.blocks.live()
        if not live:
            return None
        newest = self.blocks.read(live[-1:])
        return newest.where(F.col(BATCH) == newest.agg(F.max(BATCH)).scalar())

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Overwrite the block of ``batch``, the only one in ``rows``."""
        path = self.blocks.path(self.block_of(batch))
        rows.select(*REPORT.fieldNames()).write.mode("overwrite").parquet(path)
        self.blocks.written.add(path)

    def write(self, rows: DataFrame) -> None:
        """Overwrite the blocks present in ``rows`` and leave all others alone.

        ``rows`` must hold every batch of each block it touches.
        """
        # Rebalance lets adaptive execution gather each block's rows into few files, and
        # still split a block that holds very many keys.
        (rows.select(*REPORT.fieldNames(), F.floor(F.col(BATCH) / self.block_size).cast("long").alias("block"))
         .hint("rebalance", "block").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(self.root))

    def is_started(self) -> bool:
        return has_children(self.spark, self.root, "block=") or has_children(self.spark, f"{self.root}/_bounds")

    def read(self) -> DataFrame:
        """The whole report."""
        return self.blocks.read()
