"""Token ids of a corpus in a grammar-compressed file format with random access.

Documents are cut into shards of ascending id. The ids of a shard are written in blocks; in each block
frequent pairs of neighbouring symbols are replaced by new symbols, again and again (Re-Pair), and the rules
are stored with the number of ids that each symbol stands for. A range of ids is decoded by adding up these
lengths to find the symbols that cover it and expanding only those.

Files are Parquet, one row per block:

    shard, block    order of the blocks
    doc_ids, sizes  the documents of the block and their numbers of ids
    n_tokens        ids in the block
    rules           uint16 pairs; rule i defines symbol ``first + i``
    lengths         uint32, ids that each rule stands for
    symbols         uint16, the compressed ids
    first           number of the first rule's symbol: one above the vocabulary

Defined results: null and empty texts have the end id only; rows without an id come first; rows that repeat an
id follow each other in the order of their texts; an empty table gives no blocks and an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import read_corpus, stored

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 20
ROUNDS = 8
SYMBOLS = 1 << 16
MIN_PAIRS = 64
CACHED_WORDS = 1_000_000
SPACE_PAIRS = ("  ", "\n\n", " \n", "\n ")
PYTHON_SPACES = "\x1c\x1d\x1e\x1f"
CUT, HEAD = PYTHON_SPACES[:2]  # free to mark pieces, since texts with these characters are never cut
# White space that stands before the last white space of a run, or ends the text, is a token group of its own.
SPACE_RUN = re.compile(r"(\s+(?=\s\S)|\s{2,}\Z)")
BLOCKS = ("shard int, block int, doc_ids array<long>, sizes array<long>, n_tokens long, first int, "
          "rules binary, lengths binary, symbols binary")


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The tokenizer never joins bytes across a single space or line break between other characters, so a text
    is the sum of its words, each with the white space before it. Longer runs of white space are encoded apart. Texts with
    added tokens, which cut them in other places, or with characters that only Python takes for white space are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.widths = np.zeros(self.size, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token)
        self.uncut = [*PYTHON_SPACES, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words. Plain words are joined and encoded together, then cut by their bytes."""
        found = {}
        for i in range(0, len(words), 2000):
            some = words[i:i + 2000]
            if "".join([_spaced(w) for w in some]).split() != [w.removeprefix("\n") for w in some]:  # white space inside, or nothing
                odd = [w for w in some if w.split() != [w.removeprefix("\n")]]
                found |= {w: self.whole(_spaced(w)) for w in odd}
                some = [w for w in some if w not in found]
            spaced = [_spaced(w) for w in some]
            ids = np.frombuffer(self.whole("".join(spaced)), "<u4")
            ends = np.cumsum([len(w.encode()) for w in spaced])
            cuts = (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1) * 4
            data = ids.tobytes()
            found.update(zip(some, map(data.__getitem__, map(slice, [0, *cuts[:-1].tolist()], cuts.tolist()))))
        return found

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of distinct pieces: words with white space before them, or text after ``HEAD``, which has none."""
        ids = list(map(self.known.get, pieces))
        new = [piece for piece, i in zip(pieces, ids) if i is None]
        found = self._learn([piece for piece in new if piece[:1] != HEAD])
        found |= {piece: self.whole(piece[1:]) for piece in new if piece[:1] == HEAD}
        if len(self.known) + len(found) <= CACHED_WORDS:
            self.known.update(found)
        return [found[piece] if i is None else i for piece, i in zip(pieces, ids)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text.

        Each distinct piece of the texts is looked up once; its ids are then copied to all its places together.
        """
        whole = {i: self.whole(text) for i, text in enumerate(texts) if any(odd in text for odd in self.uncut)}
        marked = pa.array(["" if i in whole else _marked(text) for i, text in enumerate(texts)], pa.large_string())
        split = pc.split_pattern(marked, CUT)
        pieces = split.flatten().dictionary_encode()
        known = self._ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool, starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        places = pieces.indices.to_numpy()
        counts = sizes[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = pool[np.repeat(starts[places] - ends[:-1], counts) + np.arange(ends[-1])]
        edges = ends[split.offsets.to_numpy()].tolist()
        return [whole[i] if i in whole else ids[a:b].tobytes() for i, (a, b) in enumerate(pairwise(edges))]


def _spaced(word: str) -> str:
    """The word with the white space that stood before it."""
    return word if word[:1] == "\n" else " " + word


def _parts(text: str) -> list[str]:
    """The text cut around runs of white space; most texts have none, which counting shows faster than a pattern."""
    if text.count(" ") + text.count("\n") == len(text.split()) - 1 and not any(pair in text for pair in SPACE_PAIRS):
        return [text]
    return SPACE_RUN.split(text)


def _marked(text: str) -> str:
    """The text with ``CUT`` between its pieces, and ``HEAD`` before those that have no white space added."""
    return CUT.join([HEAD + (part if i % 2 else part.replace("\n", " \n").replace(" ", CUT)) for i, part in enumerate(_parts(text))])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def _frequent(left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """Places whose pair occurs ``least`` times or more; pairs are counted exactly only where their bucket is full."""
    bucket = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) >> np.uint32(14)
    return np.flatnonzero(np.bincount(bucket, minlength=1 << 18)[bucket] >= least)


def compress(ids: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs), their expanded lengths and the remaining symbols of ``ids``.

    Each round replaces all pairs that are frequent at its start, from left to right without overlaps.
    """
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    lengths = np.ones(SYMBOLS, np.uint32)
    for _ in range(ROUNDS):
        least = max(MIN_PAIRS, len(symbols) // 4096)
        places = _frequent(symbols[:-1], symbols[1:], least)
        pairs = symbols[places].astype(np.uint32) << np.uint32(16) | symbols[places + 1]
        kinds, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        chosen = np.flatnonzero(counts >= least)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")][:SYMBOLS - first - len(rules)]
        if not len(chosen):
            break
        number = np.zeros(len(kinds), np.uint32)
        number[chosen] = first + len(rules) + np.arange(len(chosen))
        hit = number[which]
        places, hit = places[hit > 0], hit[hit > 0]
        start = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) > 1, places, 0))
        apart = (places - start) % 2 == 0
        symbols[places[apart]] = hit[apart]
        keep = np.ones(len(symbols), bool)
        keep[places[apart] + 1] = False
        symbols = symbols[keep]
        new = np.stack([kinds[chosen] >> np.uint32(16), kinds[chosen] & np.uint32(0xFFFF)], axis=1)
        lengths[first + len(rules):first + len(rules) + len(new)] = lengths[new].sum(axis=1)
        rules = np.concatenate([rules, new])
    return rules.astype("<u2"), lengths[first:first + len(rules)].astype("<u4"), symbols.astype("<u2")


class Block:
    """One stored block; decodes any range of its ids."""

    def __init__(self, first: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.symbols = np.frombuffer(symbols, "<u2")
        sizes = np.concatenate([np.ones(first, np.int64), np.frombuffer(lengths, "<u4")])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = np.empty(self.offsets[-1], np.uint32)
        self.ids[:first] = np.arange(first)
        for i, (a, b) in enumerate(np.frombuffer(rules, "<u2").reshape(-1, 2).tolist(), first):
            at, middle, end = self.offsets[i], self.offsets[i] + sizes[a], self.offsets[i + 1]
            self.ids[at:middle] = self.ids[self.offsets[a]:self.offsets[a + 1]]
            self.ids[middle:end] = self.ids[self.offsets[b]:self.offsets[b + 1]]
        self.ends = np.cumsum(sizes[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        covering = self.symbols[low:high + 1]
        sizes = self.offsets[covering.astype(np.int64) + 1] - self.offsets[covering]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.offsets[covering] - before, sizes) + np.arange(sizes.sum())]
        skipped = start - (self.ends[low] - sizes[0])
        return ids[skipped:skipped + stop - start]


def write_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode every text, append ``end_id``, write the blocks in ascending order of id and return them as stored."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        names, tokens, filled, number = [], [], 0, 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(tokens), "<u4")
            rules, lengths, symbols = compress(ids, encoder.size)
            return pd.DataFrame([{
                "shard": shard, "block": number, "doc_ids": names, "sizes": [len(t) // 4 for t in tokens],
                "n_tokens": len(ids), "first": encoder.size, "rules": rules.tobytes(), "lengths": lengths.tobytes(),
                "symbols": symbols.tobytes()}])

        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                for key, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist())):
                    names.append(None if pd.isna(key) else int(key))
                    tokens.append(ids + end)
                    filled += len(tokens[-1]) // 4
                    if filled >= block_ids:
                        yield block()
                        names, tokens, filled, number = [], [], 0, number + 1
        if tokens:
            yield block()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(encode, BLOCKS), "tokens")


def document_tokens(blocks: DataFrame) -> DataFrame:
    """Every document of the stored blocks: the number of ids before it, its own number and their checksum."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                edges = np.cumsum([0, *row.sizes])
                ids = Block(row.first, row.rules, row.lengths, row.symbols).read(0, row.n_tokens).astype("<u4", copy=False)
                yield pd.DataFrame({
                    "shard": row.shard, "block": row.block, "doc_id": pd.array(row.doc_ids, "Int64"), "offset": edges[:-1],
                    "n_tokens": row.sizes, "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]})

    docs = blocks.mapInPandas(decode, "shard int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = sizes.select("shard", "block", inside.alias("block_start")).join(shards, "shard")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_checksums(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back and report each document's place and checksum."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return document_tokens(write_tokens(read_corpus(spark, folder).select("doc_id", "text"), vocabulary))
