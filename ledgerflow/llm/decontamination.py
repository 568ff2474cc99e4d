"""Benchmark items inside documents, found even where a copy was edited.

A copy keeps many short runs of the item's bytes, and keeps them in order: the distance between a run's place in the document
and its place in the item changes only by the bytes inserted or dropped before it. So every run of ``GRAM`` bytes of a
document is looked up among those of the items, and each match votes for an item and a diagonal, which is that distance.
Where neighbouring diagonals collect enough votes, the exact edit distance between the item and the best part of the
document there decides.

The number of votes asked for follows from the item's length and the edits allowed. It lies so far below what a copy with
that many edits at random places keeps on average that about one such copy in a hundred is missed, whatever the item's length. Runs start at any byte, so scripts without spaces are searched like others.

Both sides are compared in lower case with single spaces. Defined results: null and empty texts match nothing; items
shorter than ``MIN_EDITED`` bytes are found as exact copies only, since a few edits turn them into other sentences; those shorter
than ``MIN_ITEM`` bytes, about one word, are no evidence and are skipped; repeated rows are each reported; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus, stored
from ledgerflow.llm.repeats import ROW, numbered

MAX_EDITS = 0.2
MIN_ITEM = 8
MIN_EDITED = 40
GRAM = 6
SLOT_BITS = 20
BAND_BITS = 5
ITEM_BITS = 40
CHUNK = 1 << 18
VOTES = 1 << 23
# Bytes of item text that are searched side by side, and in one pass over the documents.
PACK = 1 << 18
PASS = 1 << 22
PAIRS = 4096


class Pack(NamedTuple):
    """Items with an index of their runs: ``votes[first[s]:first[s + 1]]`` are the runs in slot ``s``."""

    ids: np.ndarray
    texts: list[bytes]
    allowed: np.ndarray
    needed: np.ndarray
    first: np.ndarray
    votes: np.ndarray
    longest: int


def normal(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode()


def gram_slots(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    size = max(0, len(data) - GRAM + 1)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    grams = np.empty((size + 7) // 8 * 8, np.uint64)
    for i in range(8):
        grams[i::8] = padded[i:i + len(grams)].view("<u8")
    mixed = (grams[:size] << np.uint64(64 - 8 * GRAM)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def edits_allowed(size: int, max_edits: float) -> int:
    return int(max_edits * size) if size >= MIN_EDITED else 0


def votes_needed(size: int, max_edits: float) -> int:
    """Votes asked for before an item of ``size`` bytes is compared: what copies with all allowed edits keep, less their spread."""
    if not edits_allowed(size, max_edits):
        return size - GRAM + 1
    kept = (size - GRAM + 1) * (1 - max_edits) ** GRAM
    return max(2, int(kept - 2.5 * kept ** 0.5))


def _pack(ids: list[int | None], texts: list[bytes], max_edits: float) -> Pack:
    longest = max(map(len, texts))
    slots = [gram_slots(np.frombuffer(t, np.uint8)) for t in texts]
    votes = np.concatenate([(i << ITEM_BITS) + longest - np.arange(len(s)) for i, s in enumerate(slots)])
    slots = np.concatenate(slots)
    order = np.argsort(slots, kind="stable")
    return Pack(np.array(ids, object), texts, np.array([edits_allowed(len(t), max_edits) for t in texts]),
                np.array([votes_needed(len(t), max_edits) for t in texts]),
                np.searchsorted(slots[order], np.arange((1 << SLOT_BITS) + 1)).astype(np.int32), votes[order], longest)


def item_packs(items: list[tuple[int | None, str]], max_edits: float) -> list[Pack]:
    """The items that are long enough, in packs of about ``PACK`` bytes."""
    packs, ids, texts, size = [], [], [], 0
    for item, text in items:
        text = normal(text)
        if len(text) < MIN_ITEM:
            continue
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size > PACK:
            packs.append(_pack(ids, texts, max_edits))
            ids, texts, size = [], [], 0
    return packs + ([_pack(ids, texts, max_edits)] if texts else [])


def candidates(slots: np.ndarray, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """Items with enough votes on neighbouring diagonals, and the lowest of these diagonals."""
    begin = pack.first[slots]
    count = pack.first[slots + 1] - begin
    total = int(count.sum(dtype=np.int64))
    overlap = 2 * pack.longest + (2 << BAND_BITS)
    if total > VOTES and len(slots) > 4 * overlap:
        half = len(slots) // 2
        (a, b), (c, d) = candidates(slots[:half + overlap], pack), candidates(slots[half:], pack)
        return np.concatenate([a, c]), np.concatenate([b, d + half])
    at = np.flatnonzero(count)
    begin, count = begin[at].astype(np.int64), count[at]
    before = np.cumsum(count, dtype=np.int64) - count
    votes = pack.votes[np.repeat(begin - before, count) + np.arange(total)] + np.repeat(at, count)
    votes >>= BAND_BITS
    votes.sort()
    edges = np.flatnonzero(np.diff(votes, prepend=-1))
    bands, sums = votes[edges], np.diff(edges, append=total)
    # Two bands side by side, so that no copy is lost on the line between them.
    both = sums.copy()
    both[:-1] += sums[1:] * (np.diff(bands) == 1)
    items = bands >> (ITEM_BITS - BAND_BITS)
    good = both >= pack.needed[items]
    return items[good], ((bands[good] << BAND_BITS) & ((1 << ITEM_BITS) - 1)) - pack.longest


def search(texts: list[bytes], pack: Pack) -> Iterator[tuple[int, int | None, int, int, bytes, bytes]]:
    """Pairs to compare: number of the text, item, where the window begins in the text, allowed edits, item text, window."""
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    items, starts = candidates(gram_slots(np.frombuffer(b"\0".join(texts), np.uint8)), pack)
    low = starts - pack.allowed[items]
    high = starts + (2 << BAND_BITS) + np.array([len(t) for t in pack.texts])[items] + pack.allowed[items]
    first, last = np.searchsorted(begins, low, side="right") - 1, np.searchsorted(begins, high)
    for item, a, b, i, j in zip(items.tolist(), low.tolist(), high.tolist(), first.tolist(), last.tolist()):
        wanted, allowed = pack.texts[item], int(pack.allowed[item])
        for text in range(max(0, i), min(j, len(texts))):
            begin = max(0, a - int(begins[text]))
            window = texts[text][begin:max(0, b - int(begins[text]))]
            if len(window) >= len(wanted) - allowed:
                yield text, pack.ids[item], begin, allowed, wanted, window


def edits_inside(items: list[bytes], windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each item, its smallest edit distance to any part of its window, and where the first such part ends.

    Bit-parallel dynamic programming: 64 rows of the distance table per machine word, all pairs of a call side by side.
    """
    edits, ends = np.array([len(i) for i in items], np.int64), np.zeros(len(items), np.int64)
    words = (edits + 63) // 64
    for count in np.unique(words[words > 0]):
        for group in _split(np.flatnonzero(words == count), PAIRS):
            edits[group], ends[group] = _edits([items[i] for i in group], [windows[i] for i in group], int(count))
    return edits, ends


def _split(places: np.ndarray, size: int) -> list[np.ndarray]:
    return [places[i:i + size] for i in range(0, len(places), size)]


def _edits(items: list[bytes], windows: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """``edits_inside`` for items that all take the same number of machine words."""
    known = {item: i for i, item in enumerate(dict.fromkeys(items))}
    # Where each byte stands in each item, as bits; byte 256 fills up short windows and stands nowhere.
    places = np.zeros((words, len(known), 257), np.uint64)
    for item, i in known.items():
        at = np.arange(len(item))
        np.bitwise_or.at(places, (at >> 6, i, np.frombuffer(item, np.uint8)), np.uint64(1) << (at & 63).astype(np.uint64))
    places = places.reshape(words, -1)
    column = np.full((max(map(len, windows)), len(windows)), 256, np.int64)
    for i, window in enumerate(windows):
        column[:len(window), i] = np.frombuffer(window, np.uint8)
    column += 257 * np.array([known[item] for item in items])
    distance = np.array([len(item) for item in items], np.int64)
    last = ((distance - 1) & 63).astype(np.uint64)
    best, ends = distance.copy(), np.zeros(len(items), np.int64)
    one, top = np.uint64(1), np.uint64(63)
    up, down = np.full((words, len(items)), ~np.uint64(0)), np.zeros((words, len(items)), np.uint64)
    for end, codes in enumerate(column, 1):
        more = less = np.zeros(len(items), np.uint64)
        for w in range(words):
            same, u, d = places[w].take(codes), up[w], down[w]
            level = same | d
            same |= less
            diagonal = (((same & u) + u) ^ u) | same
            right_up, right_down = d | ~(diagonal | u), u & diagonal
            if w == words - 1:
                distance += ((right_up >> last) & one).view(np.int64) - ((right_down >> last) & one).view(np.int64)
            carry_up, carry_down = right_up >> top, right_down >> top
            right_up, right_down = right_up << one | more, right_down << one | less
            up[w], down[w] = right_down | ~(level | right_up), right_up & level
            more, less = carry_up, carry_down
        better = distance < best
        if better.any():
            best[better], ends[better] = distance[better], end
    return best, ends


def compare(pairs: list[tuple]) -> pd.DataFrame:
    """The best place of each item in each row, where the edits are within those allowed."""
    found = pd.DataFrame([p[:5] for p in pairs], columns=[*ROW, "item", "begin", "allowed"])
    found["edits"], found["end"] = edits_inside([p[5] for p in pairs], [p[6] for p in pairs])
    found = found[found["edits"] <= found["allowed"]].assign(end=found["begin"] + found["end"])
    return found.sort_values(["edits", "end"]).drop_duplicates([*ROW, "item"])[[*ROW, "item", "edits", "end"]]


def _find(table: DataFrame, packs: list[Pack]) -> DataFrame:
    shared = table.sparkSession.sparkContext.broadcast(packs)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[tuple[int, int]], list[bytes]]]:
        rows, texts, size = [], [], 0
        for batch in batches:
            for part, row, text in zip(batch["part"], batch["row_id"], batch["text"]):
                rows.append((part, row))
                texts.append(normal(text))
                size += len(texts[-1])
                if size > CHUNK:
                    yield rows, texts
                    rows, texts, size = [], [], 0
        if texts:
            yield rows, texts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Comparing many pairs side by side is much cheaper, so they are gathered over several chunks.
        pairs = []
        for rows, texts in chunks(batches):
            pairs += [(*rows[text], *rest) for pack in shared.value for text, *rest in search(texts, pack)]
            if len(pairs) > 4 * PAIRS:
                yield compare(pairs)
                pairs = []
        if pairs:
            yield compare(pairs)

    return table.select(*ROW, "text").mapInPandas(run, "part int, row_id long, item long, edits int, end long")


def find_items(table: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Items in the texts of a ``numbered`` table: part, row, item, edit distance, and end in the normalised text.

    The items are held in memory ``PASS`` bytes at a time, with one pass over the documents for each such share.
    """
    wanted = items.select(F.col("item_id").cast("long").alias("item"), "text").where("text is not null").distinct()
    passes = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS + 1
    shares = [wanted.where(F.expr(f"pmod(xxhash64(item), {passes}) = {i}")).collect() for i in range(passes)]
    found = reduce(DataFrame.unionAll, [_find(table, item_packs(share, max_edits)) for share in shares])
    return stored(found, "found-items")


def _packed(docs: DataFrame, text: str) -> DataFrame:
    return numbered(docs.select(F.struct("*").alias("row"))).withColumn("text", F.coalesce(F.col(f"row.{text}"), F.lit("")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no item was found, with their columns as they were."""
    table = _packed(docs, text)
    return table.join(find_items(table, items).select(*ROW).distinct(), ROW, "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between the two."""
    table = _packed(read_corpus(spark, folder).select("doc_id", "text"), "text")
    found = find_items(table, read_corpus(spark, folder, "benchmark"))
    return table.select(*ROW, "row.doc_id").join(found, ROW).select("doc_id", F.col("item").alias("item_id"), "edits", "end")
