"""Finding every window of ``length`` units (bytes or words) that also starts somewhere else in a corpus.

Suffixes are not compared one by one. A window's anchor is the place of the smallest hashed seed among its first
units; equal windows have equal anchors, so anchors are the sampled suffixes, and all others are induced from
them: a suffix that starts before its anchor is the units up to there followed by the anchor's suffix. Suffixes that
follow each other and share an anchor form one tuple ``(place, suffixes, anchor, core, whole)``: ``core`` names the units
that all windows of such a place around the anchor have in common, ``whole`` names all units of the tuple.

Tuples pass through Spark's shuffles, which keep sorted runs on disk and merge them, so no shard has to fit into
memory. A tuple whose core is unique ends there: none of its suffixes shares ``length`` units with another.
A tuple that occurs again whole is repeated whole. Only a tuple with a known core in new surroundings is induced
further: it is cut into finer tuples at fixed distances from its anchor, and so on recursively down to single
suffixes, whose core and whole are the window itself.

Names are two independent 64-bit hashes, 128 bits together for whatever is called equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.session import new_work_dir

SEGMENT = 1 << 20
ROW = ["part", "row_id"]
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20  # what a Python worker is handed at a time
MAX_BUCKETS = 100_000  # Spark's own limit
PLACE_BITS = 20  # a window's place and its number of starts are packed into one number
TUPLE = "place long, suffixes int, anchor int, core long, whole long, part int, row_id long"
NAMES = [c.split()[0] for c in TUPLE.split(", ")]
U = np.uint64
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, np.ndarray] = {}

Units = Callable[[str], np.ndarray]
Columns = tuple[np.ndarray, ...]


def _power(base: int, size: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64; kept, since every text needs them."""
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, 1 << 16), base, U)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class Spans:
    """Hashes of any spans of one sequence of units."""

    def __init__(self, units: np.ndarray, base: int):
        self.back = _power(pow(base, -1, 1 << 64), len(units) + 1)
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(units * _power(base, len(units) + 1)[:len(units)], dtype=U)])

    def names(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.back[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, in time that does not depend on the width."""
    pad = np.full(-len(values) % width, np.iinfo(U).max, U)
    table = np.concatenate([values, pad]).reshape(-1, width)
    left = np.minimum.accumulate(table, axis=1).ravel()
    right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:len(values) - width + 1], left[width - 1:len(values)])


class Sampler:
    """Cuts sequences into tuples of suffixes: ``reach`` units are searched for the anchor, by seeds of ``seed`` units."""

    def __init__(self, length: int, reach: int, seed: int):
        if reach + seed > length + 1:
            raise ValueError("anchors must be decided inside the window")
        self.length, self.reach, self.seed = length, reach, seed

    def tuples(self, units: np.ndarray) -> list[Columns]:
        """The coarsest tuples of a whole sequence. Long ones are read in segments, which only cuts tuples."""
        parts = []
        for at in range(0, max(0, len(units) - self.length + 1), SEGMENT):
            segment = units[at:at + SEGMENT + self.length - 1]
            spans = Spans(segment, BASES[0])
            starts = np.arange(len(segment) - self.seed + 1)
            seeds = spans.names(starts, starts + self.seed)
            ranked = (seeds & U(0xFFFFFFFF00000000)) | starts.astype(U)
            anchors = (_lowest(ranked, self.reach)[:len(segment) - self.length + 1] & U(0xFFFFFFFF)).astype(np.int64)
            first = np.flatnonzero(np.diff(anchors, prepend=-1))
            count = np.diff(first, append=len(anchors))
            parts.append(self._named(segment, spans, first, count, anchors[first] - first, self.reach, at))
        return parts

    def finer(self, units: np.ndarray, place: np.ndarray, suffixes: np.ndarray, anchor: np.ndarray, width: int) -> Columns:
        """The given tuples cut where the distance to the anchor is a multiple of ``width``."""
        last = anchor - suffixes + 1
        pieces = anchor // width - last // width + 1
        owner = np.repeat(np.arange(len(place)), pieces)
        band = anchor[owner] // width - (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        high, low = np.minimum(anchor[owner], band * width + width - 1), np.maximum(last[owner], band * width)
        start = place[owner] + anchor[owner] - high
        origin = int(start.min()) if len(start) else 0
        stop = int((start + high - low).max()) + self.length if len(start) else 0
        part = units[origin:stop]
        return self._named(part, Spans(part, BASES[0]), start - origin, high - low + 1, high, width, origin)

    def _named(self, units: np.ndarray, spans: Spans, start: np.ndarray, count: np.ndarray, anchor: np.ndarray, width: int,
               origin: int) -> Columns:
        """Name tuples whose distances to the anchor lie in one band of ``width``."""
        band = anchor // width * width
        zero = start + anchor
        core = spans.names(zero - band, zero - band - width + 1 + self.length)
        whole = Spans(units, BASES[1]).names(start, start + count - 1 + self.length)
        shape = (anchor.astype(U) << U(32)) | count.astype(U)
        return start + origin, count, anchor, core.view(np.int64), _mix(whole ^ _mix(shape)).view(np.int64)


class Gathered:
    """Rows of many small column groups, turned into one frame at a time: a frame per document would cost more than its rows."""

    def __init__(self, names: list[str], rows: int = 100_000):
        self.names, self.rows, self.groups, self.keys, self.size = names, rows, [], [], 0

    def add(self, columns: Columns, *keys: int) -> Iterator[pd.DataFrame]:
        """Add rows that share ``keys``; yields a frame when enough have gathered."""
        self.groups.append(columns)
        self.keys.append((len(columns[0]), *keys))
        self.size += len(columns[0])
        if self.size >= self.rows:
            yield from self.take()

    def take(self) -> Iterator[pd.DataFrame]:
        """The rows gathered so far, if any."""
        if self.size:
            counts, *keys = np.array(self.keys, np.int64).T
            columns = [np.concatenate(c) for c in zip(*self.groups)] + [np.repeat(k, counts) for k in keys]
            yield pd.DataFrame(dict(zip(self.names, columns)))
        self.groups, self.keys, self.size = [], [], 0


def numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` with a fixed row number, bucketed by the part of the input that each row came from.

    Each task writes its own bucket, so nothing is shuffled here; and since later steps join small tables to this one by
    part and row, the texts are never shuffled at all. Spark may match a bucket by ``part`` alone only where a setting allows
    it, and Python workers have to take texts in small batches, so the table belongs to a session of its own with the caller's
    other settings. There are at least as many buckets as the input has parts.
    """
    spark = docs.sparkSession
    name = f"numbered_{uuid.uuid4().hex}"
    rows = docs.withColumn("row_id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row_id", 33).cast("int"))
    buckets = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions()), MAX_BUCKETS)
    rows.write.bucketBy(buckets, "part").option("path", new_work_dir(spark, "numbered")).saveAsTable(name)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    table = session.table(name)
    spark.sql(f"DROP TABLE {name}")  # the catalog entry only: the files stay, and ``table`` reads them
    return table


def _coarse(table: DataFrame, text: str, units: Units, sampler: Sampler) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered = Gathered(NAMES)
        for batch in batches:
            for part, row, value in zip(batch["part"], batch["row_id"], batch[text]):
                for columns in sampler.tuples(units(value or "")):
                    yield from gathered.add(columns, part, row)
        yield from gathered.take()

    return table.select(*ROW, text).mapInPandas(cut, TUPLE)


def finer_tuples(table: DataFrame, text: str, units: Units, sampler: Sampler, open_tuples: DataFrame,
                 width: int) -> DataFrame:
    """The tuples cut into finer ones, named again from the texts."""
    wanted = open_tuples.groupBy(*ROW).agg(F.collect_list(F.struct("place", "suffixes", "anchor", "weight")).alias("tuples"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered = Gathered([*NAMES, "weight"])
        for batch in batches:
            for part, row, value, tuples in zip(batch["part"], batch["row_id"], batch[text], batch["tuples"]):
                place, suffixes, anchor, weight = np.array([tuple(t.values()) for t in tuples], np.int64).T
                sequence = units(value)
                for w in (1, 2):
                    some = weight == w
                    if some.any():
                        yield from gathered.add(sampler.finer(sequence, place[some], suffixes[some], anchor[some], width), part, row, w)
        yield from gathered.take()

    return table.select(*ROW, text).join(wanted, ROW).mapInPandas(cut, TUPLE + ", weight long")


def shared_tuples(table: DataFrame, text: str, units: Units, sampler: Sampler) -> DataFrame:
    """Coarse tuples whose core occurs more than once; no other suffix can be repeated."""
    coarse = _coarse(table, text, units, sampler)
    known = stored(coarse.groupBy("core").count().where("count > 1").select("core"), "cores")
    return stored(coarse.join(known, "core", "left_semi").withColumn("weight", F.lit(1).cast("long")), "tuples")


def settle(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tuples that are repeated whole, and one of each kind that shares its core with other kinds.

    The second has ``kinds``, how many share the core, and a ``weight`` of 2 if the tuple is repeated itself.
    """
    names = stored(level.groupBy("core", "whole").agg(
        F.sum("weight").alias("times"), F.min(F.struct(*ROW, "place", "suffixes", "anchor")).alias("one")), "names")
    whole = level.join(names.where("times > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    mixed = names.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    rest = names.join(mixed, "core").select("one.*", "core", "kinds", F.least("times", F.lit(2)).alias("weight"))
    return whole.select(*ROW, "place", "suffixes"), rest


def repeated_windows(table: DataFrame, text: str, units: Units, sampler: Sampler, widths: tuple[int, ...]) -> DataFrame:
    """Starts of all windows that also start elsewhere: part, row, place of the first and number of following starts.

    ``table`` comes from ``numbered``; ``widths`` are the sizes of ever finer tuples and end with 1.
    """
    found, rest = settle(shared_tuples(table, text, units, sampler))
    for width in widths:
        whole, rest = settle(stored(finer_tuples(table, text, units, sampler, rest, width), "tuples"))
        found = found.unionByName(whole)
    return found


def covered(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of units covered by packed windows: their starts and ends."""
    windows = np.sort(windows)
    start, suffixes = windows >> PLACE_BITS, windows & (1 << PLACE_BITS) - 1
    reach = np.maximum.accumulate(start + suffixes - 1 + length)
    new = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(start) - 1]])]


def with_windows(table: DataFrame, windows: DataFrame) -> DataFrame:
    """``table`` with the column ``windows``: the repeated windows of each row, packed into numbers; null if there are none."""
    packed = F.shiftleft("place", PLACE_BITS) + F.col("suffixes")
    return table.join(windows.groupBy(*ROW).agg(F.collect_list(packed).alias("windows")), ROW, "left")
