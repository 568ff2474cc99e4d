"""Removing long passages, byte by byte, that occur more than once in a corpus.

Repeated strings are found by induced suffix sorting on Spark (see ``repeats``): sampled suffixes are named and
merged through disk-backed shuffles, and the suffixes between them are induced from those, tuple by tuple.

Defined results: null and empty texts, and those shorter than the shortest passage, stay as they are; copies of a
long text lose all of it, the first one too; bytes of a character that is only partly covered stay if they are not covered, so
the rest is bytes, not always text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus
from ledgerflow.llm.repeats import Sampler, covered, numbered, repeated_windows, with_windows

LENGTH = 400
REACH = 200
SEED_BYTES = 16
WIDTHS = (16, 1)
CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_units(text: str) -> np.ndarray:
    return CODES[np.frombuffer(text.encode(), np.uint8)]


def cut_repeated_bytes(docs: DataFrame, text: str = "text", length: int = LENGTH, digest: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    The input row stays whole in the column ``row``. Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the rest, or
    its SHA-256 with ``digest``).
    """
    table = numbered(docs.select(F.struct("*").alias("row"))).withColumn("text", F.coalesce(F.col(f"row.{text}"), F.lit("")))
    reach = min(REACH, length // 2)
    sampler = Sampler(length, reach, min(SEED_BYTES, length - reach))
    windows = repeated_windows(table, "text", byte_units, sampler, WIDTHS)
    kind = f"n_bytes long, n_removed long, n_spans long, kept {'string' if digest else 'binary'}"

    @F.pandas_udf(kind)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, windows in batches:
            out = []
            for t, found in zip(texts, windows):
                data, removed, spans = t.encode(), 0, 0
                n = len(data)
                if found is not None and len(found):
                    starts, stops = covered(found, length)
                    removed, spans = int((stops - starts).sum()), len(starts)
                    data = b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, n]))
                out.append((n, removed, spans, hashlib.sha256(data).hexdigest() if digest else data))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return with_windows(table, windows).select("row", cut("text", "windows").alias("cut")).select("row", "cut.*")


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeated passages cover, and a digest of the bytes that stay."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return cut_repeated_bytes(docs, digest=True).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))
