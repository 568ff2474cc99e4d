"""Byte-level BPE against the tiktoken library, on texts made up for the test."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerflow.llm.byte_bpe import RANKS, SPLIT, ByteEncoder, byte_characters, character_bytes, encode_bytes

# Words, contractions, runs of white space, several scripts, and letters that are new to Unicode.
PIECES = ["the", " The", "'s", "'LL", "'re", " 2026", "१२", " \t", "\n\n", "\r\n", " ", " ", "\x1c", "\u0085", "日本語", "né", "é",
          "🙂", "ß", " --", "...", "\x00", "﻿", "x" * 70, chr(0x323B0), chr(0x10D4A), chr(0x105C0), chr(0x11DE1), " ", "  "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def ranks(path):
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def test_ids_equal_the_library(ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = ByteEncoder(ranks)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)]))
                      for _ in range(40)) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), ascii(text)
        assert encoder.decode(ids) == text.encode()


def test_token_that_no_merge_reaches():
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256}
    encoder = ByteEncoder(ranks)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in ("abc", "abcabc", " abc"):
        assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_bytes_map_back():
    data = bytes(range(256)) * 2
    assert len(set(byte_characters(data))) == 256 and character_bytes(byte_characters(data)) == data


def test_odd_rows(docs, path, ranks):
    texts = [None, "", " ", "two words", "two words", "word " * 200_000 + "y" * 100_000]
    found = {r.row.doc_id: r for r in encode_bytes(docs(texts), path).collect()}
    assert [len(found[i].ids) for i in range(3)] == [0, 0, 1] and found[3].ids == found[4].ids
    assert all(found[i].decoded == (t or "").encode() for i, t in enumerate(texts))
    digests = {r.row.doc_id: r for r in encode_bytes(docs(texts), path, digest=True).collect()}
    assert all(digests[i].n_tokens == len(found[i].ids) and digests[i].decoded_sha256 == hashlib.sha256(found[i].decoded).hexdigest()
               and digests[i].ids_sha256 == hashlib.sha256(np.array(found[i].ids, "<u4").tobytes()).hexdigest() for i in found)
    assert encode_bytes(docs([]), path).count() == 0
