"""SentencePiece encoding that knows which bytes of the text each piece came from.

A SentencePiece model first rewrites the text: at each place the longest entry of its compiled character
map that matches is replaced. ``CharacterMap`` walks the same map and records, for every rewritten byte,
the source byte it stands for, so each piece is projected back onto a byte span of the original text.

Defined results: null and empty texts have no pieces; very long texts are encoded whole; repeated rows are
encoded alike; an empty table gives an empty result. The model is read once per Python worker from the
files that Spark ships with the job, so executors need no shared path.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.common import read_corpus

MODEL = "piece_bpe_32k.model"
SPACE = "▁".encode()
BATCH = 64


class CharacterMap:
    """The compiled character map of a model: a double-array trie from byte strings to replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that starts at ``at`` and its replacement, or None."""
        if not self.units:
            return None
        units, found = self.units, None
        node = _offset(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                value = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value:self.replacements.index(b"\0", value)]
        return found


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class Aligner:
    """Rewrites text as the model does and keeps, for each rewritten byte, its place in the source."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if spec.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("models that strip or move white space are not supported")
        self.prefix = spec.add_dummy_prefix
        self.map = CharacterMap(spec.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)

    def rewrite(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and the source offset of each of its bytes and of its end."""
        if not self.map.units:
            source = np.frombuffer(text, np.uint8)
            widths = np.where(source == 32, len(SPACE), 1)
            rewritten, origins = text.replace(b" ", SPACE), np.repeat(np.arange(len(text)), widths)
        else:
            parts, starts, at = [], [], 0
            while at < len(text):
                width, new = self.map.longest(text, at) or (_width(text[at]), None)
                new = (text[at:at + width] if new is None else new).replace(b" ", SPACE)
                parts.append(new)
                starts.append(np.full(len(new), at) if width != len(new) else np.arange(at, at + width))
                at += width
            rewritten, origins = b"".join(parts), np.concatenate([*starts, np.empty(0, np.int64)])
        if self.prefix and text:  # the model does so even if nothing of the text is left
            rewritten, origins = SPACE + rewritten, np.concatenate([np.zeros(len(SPACE), np.int64), origins])
        return rewritten, np.append(origins, len(text)).astype(np.int64)

    def spans(self, text: bytes, ids: list[int]) -> np.ndarray:
        """Start and end byte in ``text`` of every piece; the spans follow each other and cover the text."""
        rewritten, origins = self.rewrite(text)
        ends = np.cumsum(self.lengths[ids]) if ids else np.zeros(0, np.int64)
        if self.unknown in ids or (len(ends) and ends[-1] != len(rewritten)):
            raise ValueError("pieces do not add up to the rewritten text")
        edges = origins[np.concatenate([[0], ends])] if len(ends) else np.zeros(1, np.int64)
        return np.stack([edges[:-1], edges[1:]], axis=1)


def _width(first: int) -> int:
    """Bytes of the UTF-8 character that starts with byte ``first``."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Aligner]:
    with open(path, "rb") as f:
        model = f.read()
    return sentencepiece.SentencePieceProcessor(model_proto=model), Aligner(model)


def encode(docs: DataFrame, model: str, text: str = "text", digest: bool = False) -> DataFrame:
    """Encode column ``text`` of every row; the input row stays whole in the column ``row``.

    Adds ``ids`` and ``ends``, the byte of the original text at which each piece ends (it starts where the
    one before it ended), and ``decoded``. With ``digest`` these are reduced inside the task to ``n_tokens``,
    ``ids_sha256``, ``decoded_sha256`` and ``ends_sha256`` (of the ends as little-endian 64-bit numbers), so the pieces never leave the Python worker. Rows are handed back
    ``BATCH`` at a time, which bounds the memory that their pieces take.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, aligner = _load(SparkFiles.get(name))
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = batch.column(1).to_pylist()
                tokens = processor.encode(texts, num_threads=1)
                plain = processor.decode(tokens, num_threads=1)
                ends = [aligner.spans(t.encode(), ids)[:, 1] for t, ids in zip(texts, tokens)]
                if digest:
                    new = {"n_tokens": pa.array([len(ids) for ids in tokens], pa.int64()),
                           "ids_sha256": pa.array([_sha256(",".join(map(str, ids))) for ids in tokens], pa.string()),
                           "decoded_sha256": pa.array([_sha256(p) for p in plain], pa.string()),
                           "ends_sha256": pa.array([hashlib.sha256(e.astype("<i8").tobytes()).hexdigest() for e in ends], pa.string())}
                else:
                    edges = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                    new = {"ids": pa.ListArray.from_arrays(edges, pa.array(np.concatenate([np.array(i, np.int32) for i in tokens]))),
                           "ends": pa.ListArray.from_arrays(edges, pa.array(np.concatenate(ends))),
                           "decoded": pa.array(plain, pa.string())}
                yield pa.RecordBatch.from_arrays([batch.column(0), *new.values()], ["row", *new])

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string, ends_sha256 string" if digest else "ids array<int>, ends array<long>, decoded string"
    return packed.mapInArrow(encoded, T.StructType([packed.schema["row"], *T.StructType.fromDDL(added).fields]))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return encode(docs, model, digest=True).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ends_sha256")
