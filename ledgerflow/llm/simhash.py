"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Two fingerprints that differ in at most ``d`` bits are found by the generalised pigeonhole principle: cut
the 64 bits into ``m`` partitions and give each a threshold such that the thresholds sum to ``d - m + 1``;
then in at least one partition the two differ by no more than its threshold. Correlated bits share a
partition, so the partitions are as independent as they can be, and the thresholds are allotted by dynamic
programming on the estimated number of candidates and probes. Every probe is verified on all 64 bits.

A key shared by many fingerprints would give pairs with the square of their number. The fingerprints that
probe such a key are linked in another exact way: two fingerprints differ in at most two bits exactly when
some value is at most one bit away from both, so each is attached to the values around it.

Defined results: documents without words (null, empty, blank) have fingerprint zero and are linked like
any other; copies share a fingerprint; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import UPPER, read_corpus, stored
from ledgerflow.llm.components import components

BITS = 64
SHINGLE = 3
DISTANCE = 2
SEED = 42
CROWDED = 64
LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` packed into the column ``row``, with the fingerprint of their text as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t or "", shingle) for t in texts], dtype="int64")

    packed = docs.select(F.struct("*").alias("row"))
    return packed.withColumn("fingerprint", fingerprint(F.col(f"row.{text}")))


def _agreement(prints: DataFrame) -> np.ndarray:
    """For every pair of bits, how many fingerprints have both set (64 x 64 counts)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += np.rint(bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    rows = prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for cell, n in rows:
        out[cell] = n
    return out.reshape(BITS, BITS)


def _partitions(agreement: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size, correlated bits together."""
    mean = np.diag(agreement) / total
    cov = agreement / total - np.outer(mean, mean)
    spread = np.sqrt(np.outer(np.diag(cov), np.diag(cov)))
    close = np.abs(np.divide(cov, spread, out=np.zeros_like(cov), where=spread > 0))
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (close[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < (len(free) + len(group)) // left:
            best = max(free, key=lambda b: (close[b, group].mean(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed long."""
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _allot(groups: list[list[int]], same: list[float], mean: np.ndarray, total: int, distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds that sum to ``distance - parts + 1``, by dynamic programming; -1 skips a partition.

    ``same`` has the pairs equal in each partition. Pairs that differ in more bits are estimated from it with
    the chance that each bit differs.
    """
    best = {0: (0.0, [])}
    for group, equal in zip(groups, same):
        differ = 2 * mean[group] * (1 - mean[group])
        chance = np.array([1.0] + [0.0] * distance)
        for p in differ:
            chance = chance * (1 - p) + np.concatenate([[0], chance[:-1]]) * p
        costs = {-1: 0.0}
        for t in range(distance + 1):
            probes = sum(1 for k in range(t + 1) for _ in combinations(group, k))
            costs[t] = total * probes + (equal + 1) * chance[:t + 1].sum() / max(chance[0], 1e-30)
        options: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in costs.items():
                if spent + t not in options or options[spent + t][0] > cost + more:
                    options[spent + t] = (cost + more, [*chosen, t])
        best = options
    return best[distance - len(groups) + 1]


def plan_partitions(prints: DataFrame, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Partitions of the 64 bits with their thresholds, the cheapest over several numbers of partitions."""
    total = prints.count()
    if total < 2:
        return []
    agreement = _agreement(prints)
    mean = np.diag(agreement) / total
    options = []
    for parts in range(2, distance + 3):
        groups = _partitions(agreement, total, parts)
        keys = prints.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(_mask(g)) for g in groups])).alias("part", "key"))
        pairs = dict(keys.groupBy("part", "key").count().groupBy("part").agg(
            F.sum(F.expr("count * (count - 1) / 2"))).collect())
        cost, thresholds = _allot(groups, [pairs[i] for i in range(parts)], mean, total, distance)
        options.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options, key=lambda option: option[0])[1]


def near_links(prints: DataFrame, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Edges between distinct fingerprints (column ``fp``) that connect all within ``distance`` bits."""
    if distance != 2:
        raise ValueError("the exact way for crowded keys is written for a distance of two bits")
    keys, probes = [], []
    for i, (group, threshold) in enumerate(plan_partitions(prints, distance)):
        own = F.col("fp").bitwiseAND(_mask(group))
        flips = [_mask(c) for k in range(threshold + 1) for c in combinations(group, k)]
        keys.append(F.struct(F.lit(i).alias("part"), own.alias("key")))
        probes.append(F.array(*[F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(flip)).alias("key")) for flip in flips]))
    if not keys:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    index = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("k.*", F.col("fp").alias("b"))
    probe = prints.select("fp", F.explode(F.flatten(F.array(*probes))).alias("k")).select("k.*", F.col("fp").alias("a"))
    crowds = stored(index.groupBy("part", "key").count().where(F.col("count") > crowded).select("part", "key"), "crowded-keys")
    pairs = (probe.join(crowds, ["part", "key"], "left_anti").join(index, ["part", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b"))
    around = [0] + [_mask([b]) for b in range(BITS)]
    near = probe.join(crowds, ["part", "key"], "left_semi").select("a").distinct().select(
        "a", F.explode(F.transform(F.array(*map(F.lit, around)), lambda flip: F.col("a").bitwiseXOR(flip))).alias("value"))
    centres = near.groupBy("value").agg(F.min("a").alias("b"))
    return pairs.unionByName(near.join(centres, "value").where("a <> b").select("a", "b"))


def near_groups(printed: DataFrame, order: str, distance: int = DISTANCE) -> DataFrame:
    """For every fingerprint of ``printed``, the smallest ``order`` among all documents it is linked with."""
    first = stored(printed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(order).alias("first")), "fingerprints")
    groups = components(near_links(first.select("fp"), distance))
    joined = first.join(groups, F.col("fp") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fp"))
    lowest = joined.groupBy("group").agg(F.min("first").alias("leader"))
    return joined.join(lowest, "group").select("fp", "leader")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    printed = stored(fingerprints(docs).select("row.doc_id", "fingerprint"), "document-fingerprints")
    return printed.join(near_groups(printed, "doc_id"), F.col("fingerprint") == F.col("fp")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("leader").alias("component_id"))


def keep_one_of_each(docs: DataFrame, order: str = "doc_id") -> DataFrame:
    """One document of every near-duplicate group, the first by ``order``, with its columns as they were.

    Rows that tie, repeated rows included, are told apart by their place in the stored table.
    """
    rank = F.struct(F.col(f"row.{order}").alias("order"), F.monotonically_increasing_id().alias("place"))
    printed = stored(fingerprints(docs).withColumn("rank", rank), "printed-documents")
    leaders = near_groups(printed.select("fingerprint", "rank"), "rank").select(F.col("leader.place").alias("place")).distinct()
    return printed.join(leaders, F.col("rank.place") == F.col("place"), "left_semi").select("row.*")
