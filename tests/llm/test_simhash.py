"""Near-duplicate groups against all pairs."""

import random

import pytest

from ledgerflow.llm.components import components
from ledgerflow.llm.simhash import fingerprints, keep_one_of_each, near_links


def groups(nodes, linked):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


@pytest.mark.parametrize("crowded", [3, 64])
def test_all_near_fingerprints_are_linked(spark, crowded):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3, 4]))) for _ in range(150)}
                    | {rng.getrandbits(63) for _ in range(100)} | {0, 1, -1})
    expected = groups(prints, [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), crowded=crowded)
    found = {r.node: r.component for r in components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_long_chain_is_one_component(spark):
    order = random.Random(2).sample(range(300), 300)
    chain = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(5, 5), (5, 5)], "a long, b long")
    assert {(r.node, r.component) for r in components(chain).collect()} == {(n, 0) for n in range(300)}


def test_one_document_of_each_group_stays(docs):
    text = " ".join(f"word{i}" for i in range(200))
    table = docs([text, text.upper(), text, None, "", "  ", "something else here"])
    kept = keep_one_of_each(table.unionByName(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 6]


def test_texts_without_words_have_fingerprint_zero(docs):
    assert {r.fingerprint for r in fingerprints(docs([None, "", " \n"])).collect()} == {0}
    assert keep_one_of_each(docs([])).count() == 0
