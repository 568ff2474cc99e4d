"""From raw documents to token ids: quality rules, repeated lines, near-duplicates, benchmark leaks, encoding.

Each stage is a function of (spark, documents, folder of tables) and returns a DataFrame, which is written as Parquet
and read back as the input of the next one, so a lost executor never costs more than the stage it worked on. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, line_dedup, quality, sentencepieces, simhash
from ledgerflow.llm.common import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat; ``n_chars`` follows the new text."""
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return line_dedup.drop_repeated_lines(docs).select([new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, the byte of its text at which each piece ends, and whether decoding gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL)
    return sentencepieces.encode(docs, model).select(
        "row.doc_id", "row.source", "ids", "ends", (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
