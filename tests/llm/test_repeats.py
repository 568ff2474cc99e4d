"""Repeated bytes and words against brute force over every window."""

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm.byte_dedup import cut_repeated_bytes
from ledgerflow.llm.repeats import SEGMENT
from ledgerflow.llm.substring_dedup import cut_repeated_words


def survivors(sequences, length):
    """What stays of every sequence after removing all units covered by a repeated window, and how many runs go."""
    seen = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if seen[s[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((tuple(u for u, g in zip(s, gone) if not g), sum(gone), runs))
    return out


def made_up_texts(seed):
    """Invented texts that share passages, with odd ones among them."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(["a", "b", "é", "the", "of", "\n"]) for _ in range(rng.randint(5, 40))) for _ in range(8)]
    texts = [None, "", "   ", "ab" * 60, "a " * 60]
    for _ in range(60):
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdé \n", k=rng.randint(1, 50)))
                              for _ in range(rng.randint(0, 8))))
    return texts + texts[10:14]


@pytest.mark.parametrize("length", [20, 45])
def test_repeated_bytes(docs, length):
    texts = made_up_texts(length)
    found = cut_repeated_bytes(docs(texts), length=length).collect()
    expected = survivors([(t or "").encode() for t in texts], length)
    assert len(found) == len(texts)
    for row in found:
        kept, removed, runs = expected[row.row.doc_id]
        assert (row.n_removed, row.n_spans, bytes(row.kept)) == (removed, runs, bytes(kept))


@pytest.mark.parametrize("length, group", [(5, 1000), (12, 2)])
def test_repeated_words(docs, length, group):
    texts = made_up_texts(length)
    found = cut_repeated_words(docs(texts), length=length, group=group).collect()
    expected = survivors([tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts], length)
    assert len(found) == len(texts)
    for row in found:
        kept, removed, _ = expected[row.row.doc_id]
        assert (row.n_removed, row.kept) == (removed, " ".join(kept))


def test_empty_tables(docs):
    assert cut_repeated_bytes(docs([])).count() == 0
    assert cut_repeated_words(docs([])).count() == 0


def test_repeats_across_a_segment_border(docs):
    """Very long texts are read in segments; a passage that lies on a border is found all the same."""
    rng = random.Random(4)
    passage = " ".join(str(rng.random()) for _ in range(60))
    unique = " ".join(map(str, range(10**9, 10**9 + SEGMENT - 30)))
    for job, before in ((cut_repeated_bytes, unique[:SEGMENT - 200] + "|"), (cut_repeated_words, unique + " ")):
        found = {r.row.doc_id: r for r in job(docs([before + passage + " the end", "So: " + passage])).collect()}
        kept = {i: bytes(r.kept).decode() if job is cut_repeated_bytes else r.kept for i, r in found.items()}
        # The space before the passage is repeated as well where bytes are compared.
        assert kept[0].replace(" ", "").endswith("theend") and passage[:30] not in kept[0] and len(kept[0]) == len(before) + len("the end") + (
            job is cut_repeated_bytes)
        assert kept[1].strip() == "So:"
