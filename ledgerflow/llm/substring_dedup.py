"""Removing passages of words that occur more than once, with prefix-partitioned suffix trees.

The suffixes of a corpus are split by their prefixes into groups that fit into memory, and one subtree is built per
group. A first prefix, the core that suffixes around one sampled place share, is unique for most of them; a suffix
with a unique prefix is a leaf that no other suffix reaches, and needs no tree. Groups of moderate size become
subtrees: their suffixes are sorted, and the common prefixes of neighbours give the internal nodes. All suffixes below
an internal node of depth ``length`` or more are repeated. A group too large for one task is split by longer prefixes, up
to the full depth at which a group is itself one such node and counting decides.

Defined results: null, empty and blank texts have no words; white space is not part of the match, and what stays is joined by
single spaces; copies of a long text lose all of it, the first one too; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.byte_dedup import CODES
from ledgerflow.llm.common import SPACES, read_corpus, stored
from ledgerflow.llm.repeats import (BASES, ROW, Sampler, Spans, covered, finer_tuples, numbered, settle, shared_tuples,
                                    with_windows)

LENGTH = 35
REACH = 20
SEED_WORDS = 2
GROUP = 1000
TREE_TUPLES = 4000
BLANK = np.isin(np.arange(256), list(SPACES.encode()))


def word_units(text: str) -> np.ndarray:
    """A 64-bit name of every word, taken from the hashes of the whole text at once."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[data].astype(np.int8), prepend=1, append=1))
    return Spans(CODES[data], BASES[0]).names(edges[::2], edges[1::2]) | np.uint64(1)


def _with_words(table: DataFrame, tuples: DataFrame, length: int) -> DataFrame:
    """The tuples with the names of the words that their suffixes need."""
    wanted = tuples.groupBy(*ROW).agg(F.collect_list(F.struct("core", "weight", "place", "suffixes")).alias("tuples"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, row, text, found in zip(batch["part"], batch["row_id"], batch["text"], batch["tuples"]):
                units = word_units(text)
                for t in found:
                    place, suffixes = t["place"], t["suffixes"]
                    rows.append((t["core"], t["weight"], place, suffixes, units[place:place + suffixes - 1 + length].tobytes(), part, row))
            yield pd.DataFrame(rows, columns=["core", "weight", "place", "suffixes", "words", "part", "row_id"])

    return table.select(*ROW, "text").join(wanted, ROW).mapInPandas(
        add, "core long, weight long, place long, suffixes int, words binary, part int, row_id long")


def deep_suffixes(tuples: pd.DataFrame, length: int) -> pd.DataFrame:
    """Suffixes below internal nodes of depth ``length`` in the subtree of the given tuples' suffixes."""
    count = tuples["suffixes"].to_numpy(np.int64)
    owner = np.repeat(np.arange(len(tuples)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.cumsum(count + length - 1) - (count + length - 1)
    words = np.frombuffer(b"".join(tuples["words"]), np.uint64)
    suffixes = words[(begin[owner] + step)[:, None] + np.arange(length)]
    order = np.argsort(suffixes.view(f"V{8 * length}").ravel(), kind="stable")
    ordered = suffixes[order]
    common = np.where((differ := ordered[1:] != ordered[:-1]).any(axis=1), differ.argmax(axis=1), length)
    node = np.cumsum(np.concatenate([[0], common < length]))
    leaves = np.bincount(node, tuples["weight"].to_numpy()[owner[order]])
    deep = order[leaves[node] > 1]
    found = tuples.iloc[owner[deep]]
    return pd.DataFrame({"part": found["part"].to_numpy(), "row_id": found["row_id"].to_numpy(),
                         "place": found["place"].to_numpy() + step[deep], "suffixes": np.int32(1)})


def _subtrees(tuples: DataFrame, length: int) -> DataFrame:
    """Repeated suffixes of every prefix group; whole groups are gathered up to a bounded number of tuples."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) > TREE_TUPLES:
                core = rest["core"].to_numpy()
                ends = np.flatnonzero(core[1:] != core[:-1]) + 1
                ends = ends[ends <= max(TREE_TUPLES, ends[0])] if len(ends) else ends
                if not len(ends):
                    break
                yield deep_suffixes(rest.iloc[:ends[-1]], length)
                rest = rest.iloc[ends[-1]:]
        if rest is not None and len(rest):
            yield deep_suffixes(rest, length)

    return tuples.repartition("core").sortWithinPartitions("core").mapInPandas(
        build, "part int, row_id long, place long, suffixes int")


def cut_repeated_words(docs: DataFrame, text: str = "text", length: int = LENGTH, group: int = GROUP,
                       digest: bool = False) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start anywhere else.

    The input row stays whole in the column ``row``. Adds ``n_words``, ``n_removed`` and ``kept`` (the other words, or
    the SHA-256 of them with ``digest``). Prefix groups of more than ``group`` kinds of surroundings are split further.
    """
    table = numbered(docs.select(F.struct("*").alias("row"))).withColumn("text", F.coalesce(F.col(f"row.{text}"), F.lit("")))
    reach = min(REACH, length // 2 + 1)
    sampler = Sampler(length, reach, min(SEED_WORDS, length - reach + 1))
    windows, rest = settle(shared_tuples(table, "text", word_units, sampler))
    rest = stored(rest, "open-tuples")
    trees = _subtrees(_with_words(table, rest.where(F.col("kinds") <= group), length), length)
    split, _ = settle(stored(finer_tuples(table, "text", word_units, sampler, rest.where(F.col("kinds") > group), 1), "suffixes"))
    windows = windows.unionByName(trees).unionByName(split)

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, windows in batches:
            out = []
            for t, found in zip(texts, windows):
                words, removed = t.encode().split(), 0
                n = len(words)
                if found is not None and len(found):
                    starts, stops = covered(found, length)
                    removed = int((stops - starts).sum())
                    words = [w for a, b in zip([0, *stops], [*starts, n]) for w in words[a:b]]
                kept = b" ".join(words)
                out.append((n, removed, hashlib.sha256(kept).hexdigest() if digest else kept.decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return with_windows(table, windows).select("row", cut("text", "windows").alias("cut")).select("row", "cut.*")


def repeated_word_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeated passages cover, and a digest of the words that stay."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return cut_repeated_words(docs, digest=True).select("row.doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))
