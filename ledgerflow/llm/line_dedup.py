"""Removing lines that many documents repeat, with an index of sorted runs that grows batch by batch.

The index is a log-structured table of line hashes. Each batch of documents becomes one run, sorted by
hash. A new batch is merged against the runs: lines that no run holds yet are new and take their owner, the
document that will keep them, from this batch; lines already held only add to their count. When ``FANOUT``
runs have gathered on a level they are compacted into one run of the next level, so a line's state is spread
over few runs however many batches came. Batches come in descending order of document id, so the first
owner of a line is the largest document that holds it.

Defined results: null and empty texts have one empty line, which is too short to drop; rows without an id
count as one document that comes before all others; a repeated row is cleaned like its twin; an empty
table gives an empty result. A line inside a document that is dropped there is dropped at each place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import SPACES, UPPER, read_corpus, stored

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4
FANOUT = 3
KEY = ["h1", "h2"]
LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
NO_ID = -(1 << 63)


def _line_keys(text: str, min_chars: int) -> list[tuple[int, int, int]]:
    """Place and 128-bit hash of every line that is long enough, without outer white space and ASCII case."""
    out = []
    for place, line in enumerate(text.encode().translate(LOWER).split(b"\n")):
        line = line.strip(SPACES.encode())
        if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
            digest = xxhash.xxh3_128_digest(line)
            out.append((place, int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)))
    return out


def line_table(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One row per long enough line: its document (id and text hash), place and hash."""

    @F.pandas_udf("array<struct<place:int,h1:long,h2:long>>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"place": p, "h1": a, "h2": b} for p, a, b in _line_keys(t or "", min_chars)] for t in texts],
                            dtype=object)

    return docs.select(_id(F.col(doc_id)).alias("doc"), _hash(F.col(text)).alias("text_hash"),
                       keys(F.col(text)).alias("lines")).select("doc", "text_hash", F.inline("lines"))


def _id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def _hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


class LineIndex:
    """Levelled sorted runs of line hashes: documents that hold a line, and the one that owns it."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Merge a batch (columns ``doc``, ``h1``, ``h2``) against the runs and add it as a run of its own."""
        held = lines.select("doc", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("owner"))
        runs = [run for level in self.levels for run in level]
        if runs:
            held = stored(held, "line-batch")
            known = self._union(runs).select(*KEY)
            new = held.join(known, KEY, "left_anti")
            more = held.join(known, KEY, "left_semi").withColumn("owner", F.lit(None).cast("long"))
            held = new.unionByName(more)
        self.levels[0].append(self._run(held))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._run(self._merged(level)))
                level.clear()

    @staticmethod
    def _union(runs: list[DataFrame]) -> DataFrame:
        out = runs[0]
        for run in runs[1:]:
            out = out.unionByName(run)
        return out

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return self._union(runs).groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("owner").alias("owner"))

    @staticmethod
    def _run(held: DataFrame) -> DataFrame:
        return stored(held.sortWithinPartitions(*KEY), "line-run")

    def lines(self) -> DataFrame:
        """Every line hash with its number of documents and its owner."""
        return self._merged([run for level in self.levels for run in level])


def index_lines(lines: DataFrame, batches: int = BATCHES) -> LineIndex:
    """Index the line table in batches of descending document ids."""
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts), reverse=True), None]
    index = LineIndex()
    for above, below in zip(edges[1:], edges):
        batch = lines if below is None else lines.where(F.col("doc") <= below)
        index.add(batch if above is None else batch.where(F.col("doc") > above))
    return index


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines that ``min_docs`` documents hold, except from the one with the largest id.

    The input row stays whole in the column ``row``; ``n_lines``, ``n_dropped`` and ``kept`` are added.
    """
    lines = stored(line_table(docs, doc_id, text, min_chars), "lines")
    common = index_lines(lines).lines().where(F.col("docs") >= min_docs)
    extra = lines.join(common, KEY).where(F.col("doc") != F.col("owner"))
    dropped = extra.groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))

    @F.pandas_udf("n_lines long, n_dropped long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            out = []
            for t, p in zip(texts, places):
                rows = (t or "").split("\n")
                gone = set() if p is None else set(p)
                out.append((len(rows), len(gone), "\n".join(r for i, r in enumerate(rows) if i not in gone) if gone else t or ""))
            yield pd.DataFrame(out, columns=["n_lines", "n_dropped", "kept"])

    packed = docs.select(F.struct("*").alias("row"), _id(F.col(doc_id)).alias("doc"), _hash(F.col(text)).alias("text_hash"))
    joined = packed.join(dropped, ["doc", "text_hash"], "left")
    return joined.withColumn("cut", cut(F.col(f"row.{text}"), F.col("places"))).select("row", "cut.*")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them were dropped as repeated, and a digest of the rest."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
