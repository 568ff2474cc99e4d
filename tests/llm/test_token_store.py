"""Token blocks: exact round trips and equality with the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest

from ledgerflow.llm.token_store import VOCABULARY, Block, WordEncoder, compress, document_tokens, write_tokens

VOCABULARY_FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
TEXTS = [None, "", "a", " a", "a ", "\n", "a\n\n\nb", "a   b", "a\n b", "a \nb", "don't 's x", "a\tb c", "a\t b", "x　y z", "é ü\nñ\n",
         "a <|endoftext|> b", "the cat sat on the mat. " * 300, "a", "日本 語"]


@pytest.mark.parametrize("ids", [np.zeros(1001, int), np.arange(500), np.random.default_rng(1).zipf(1.3, 50_000) % 50_000, np.array([7])])
def test_any_range_decodes(ids):
    rules, lengths, symbols = compress(ids, 50_257)
    block = Block(50_257, rules.tobytes(), lengths.tobytes(), symbols.tobytes())
    assert (block.read(0, len(ids)) == ids).all()
    for start in range(0, len(ids), max(1, len(ids) // 50)):
        assert (block.read(start, min(len(ids), start + 37)) == ids[start:start + 37]).all()


def test_frequent_pairs_become_rules():
    rules, lengths, symbols = compress(np.tile([1, 2, 3, 4], 5000), 50_257)
    assert len(rules) and len(symbols) < 5000 and lengths.max() >= 4


def test_documents_follow_each_other(docs):
    encoder = WordEncoder(VOCABULARY_FILE)
    found = document_tokens(write_tokens(docs(TEXTS), VOCABULARY_FILE, block_ids=50)).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(TEXTS, found, strict=True):
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


# Words, white space of several kinds and lengths, an added token and characters that only Python calls white space.
PIECES = ["the", " ", "  ", "\n", "\n\n", "\t", "\r\n", "<|endoftext|>", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u3000", "é", "日本", "'s",
          "12", "--", "\u200b", "\u180e", "\x00", "\x0b", "\x0c", "🙂", "İ"]


def test_ids_of_random_texts_equal_the_library():
    encoder = WordEncoder(VOCABULARY_FILE)
    rng = random.Random(1)
    for _ in range(100):
        texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(200)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_no_documents(docs):
    assert document_tokens(write_tokens(docs([]), VOCABULARY_FILE)).count() == 0


def test_each_distinct_word_is_looked_up_once():
    class Counted(dict):
        lookups = 0

        def get(self, key, default=None):
            self.lookups += 1
            return super().get(key, default)

    encoder = WordEncoder(VOCABULARY_FILE)
    encoder.known = Counted()
    texts = ["one two three\n" * 500, "one two three " * 500, "", "one"]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.known.lookups < 30
