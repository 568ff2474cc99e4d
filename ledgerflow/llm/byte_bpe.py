"""Byte-level BPE over a SentencePiece model that is written directly from the vocabulary.

A rank file lists byte strings in the order in which they were merged. Each becomes a piece of a SentencePiece BPE model:
every byte is mapped to a character of its own, the score is the negative rank, so the library merges in the order of the
ranks, and nothing is normalised. Texts are cut by the split pattern first, each part is encoded on its own, and ids
are decoded by mapping the characters of their pieces back to bytes.

Defined results: null and empty texts have no ids; very long texts are encoded whole; repeated rows are encoded alike; an
empty table gives an empty result. Any text decodes to its own UTF-8 bytes. The vocabulary travels with the job, so
executors need no shared path.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.common import read_corpus

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIRST_CHARACTER = 0x100  # stands for byte 0; the characters that follow stand for the other bytes
CACHED_PARTS = 1_000_000
CACHED_CHARACTERS = 64
BATCH = 256


def byte_characters(data: bytes) -> str:
    """One character for every byte."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + np.uint16(FIRST_CHARACTER)).tobytes().decode("utf-16-le")


def character_bytes(text: str) -> bytes:
    """The bytes that ``byte_characters`` was given."""
    return (np.frombuffer(text.encode("utf-16-le"), "<u2") - np.uint16(FIRST_CHARACTER)).astype(np.uint8).tobytes()


def piece_model(ranks: dict[bytes, int]) -> sentencepiece_model_pb2.ModelProto:
    """A BPE model whose piece ids are the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must be numbered from 0 without gaps")
    model = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=byte_characters(token), score=-ranks[token], type=kinds.NORMAL)
    model.pieces.add(piece="<unknown>", type=kinds.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model


def disputed_characters(classes: tuple[str, ...] = (r"\p{L}", r"\p{N}", r"\s")) -> dict[int, str]:
    """Characters that ``regex`` puts into another class than tiktoken, whose Unicode tables are of another version.

    Each is mapped to a character on whose class both agree.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    plain = {bytes([i]): i for i in range(256)}
    found = {}
    for kind, same in zip(classes, "a1 "):
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=plain, special_tokens={})
        theirs, ours = set(library.decode(library.encode_ordinary(every))), set(regex.findall(kind, every))
        found |= {ord(c): same for c in theirs - ours} | {ord(c): found.get(ord(c), "$") for c in ours - theirs}
    return found


class ByteEncoder:
    """Encodes and decodes with a rank file; parts of texts that occur again are looked up."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        model = piece_model(ranks)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.whole = ranks
        self.split = regex.compile(split)
        self.disputed = disputed_characters()
        self.known: dict[str, bytes] = {}
        tokens = [character_bytes(p.piece) for p in model.pieces[:len(ranks)]]
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def parts(self, text: str) -> list[str]:
        """The matches of the split pattern, which are encoded separately."""
        if text.isascii() or self.disputed.keys().isdisjoint(map(ord, set(text))):
            return self.split.findall(text)
        return [text[m.start():m.end()] for m in self.split.finditer(text.translate(self.disputed))]

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of new parts. One that is a token itself has its id, whether or not merging leads there."""
        data = [p.encode() for p in parts]
        characters = byte_characters(b"".join(data))
        merged = self.processor.encode([characters[a:b] for a, b in pairwise(accumulate(map(len, data), initial=0))], num_threads=1)
        found = {p: array("I", [self.whole[d]] if d in self.whole else ids).tobytes() for p, d, ids in zip(parts, data, merged)}
        if len(self.known) + len(found) > CACHED_PARTS:
            self.known.clear()
        self.known.update((p, ids) for p, ids in found.items() if len(p) <= CACHED_CHARACTERS)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, as little-endian unsigned 32-bit numbers."""
        rows = []
        for text in texts:
            parts = self.parts(text)
            ids = list(map(self.known.get, parts))
            if None in ids:
                found = self._learn(list({p for p, i in zip(parts, ids) if i is None}))
                ids = [found[p] if i is None else i for p, i in zip(parts, ids)]
            rows.append(np.frombuffer(b"".join(ids), "<u4"))
        return rows

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.pool[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=1)
def _load(path: str) -> ByteEncoder:
    with open(path, "rb") as lines:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_bytes(docs: DataFrame, ranks: str, text: str = "text", digest: bool = False) -> DataFrame:
    """Encode column ``text`` of every row and decode the ids again; the input row stays whole in the column ``row``.

    Adds ``ids`` and ``decoded`` (bytes), or with ``digest`` their number and SHA-256 sums, so that the ids never leave the
    Python worker. Rows are handed back ``BATCH`` at a time, which bounds the memory that their ids take.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(SparkFiles.get(name))
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                tokens = encoder.encode(batch.column(1).to_pylist())
                plain = map(encoder.decode, tokens)
                if digest:
                    new = {"n_tokens": pa.array([len(ids) for ids in tokens], pa.int64()),
                           "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in tokens], pa.string()),
                           "decoded_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in plain], pa.string())}
                else:
                    edges = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                    new = {"ids": pa.ListArray.from_arrays(edges, pa.array(np.concatenate(tokens).astype(np.int32))),
                           "decoded": pa.array(list(plain), pa.binary())}
                yield pa.RecordBatch.from_arrays([batch.column(0), *new.values()], ["row", *new])

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded binary"
    return packed.mapInArrow(encoded, T.StructType([packed.schema["row"], *T.StructType.fromDDL(added).fields]))


def byte_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the bytes decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return encode_bytes(docs, ranks, digest=True).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
