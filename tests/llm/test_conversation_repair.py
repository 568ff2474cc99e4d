"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerflow.llm.conversation_repair import cheapest_edits, edit_turns, repair, repair_report

COLUMNS = "conv_id long, turn long, role string, text string"


def best_edits(turns):
    """Cheapest and then first edits, by trying partial edits in the order of cost and letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return edits, cost
        steps = [("I", 3, 0, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append(("D", 4, 1, ""))
            if fault != "unwanted":
                extra = 3 if fault == "open" else 0
                steps += [("K", extra, 1, initial), ("R", 3 + extra, 1, "u"), ("R", 3 + extra, 1, "a")]
        for letter, price, read, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + letter, at + read, roles + role))


@pytest.mark.parametrize("segment", [1, 2, 3, 256])
def test_edits_equal_a_search(segment):
    rng = random.Random(segment)
    codes = {("s", "u", "a", "x")[i // 3]: i // 3 for i in range(12)}
    for _ in range(150):
        turns = [(rng.choice("suuaaax"), rng.choice(["", "", "", "open", "unwanted"])) for _ in range(rng.randint(0, 6))]
        packed = bytes(3 * codes[r] + ("", "open", "unwanted").index(f) for r, f in turns)
        assert cheapest_edits(packed, segment) == best_edits(turns), turns


def test_segments_do_not_matter():
    rng = random.Random(3)
    codes = bytes(rng.choice([0, 3, 3, 3, 4, 5, 6, 6, 6, 7, 8, 9]) for _ in range(2000))
    assert cheapest_edits(codes, 100) == cheapest_edits(codes, 333)


def test_edit_turns():
    turns = [("system", "s"), ("user", "a"), ("user", "b"), ("user", "c"), ("tool", "d")]
    assert list(edit_turns("KKRDIR", turns)) == [
        ("K", "system", "s"), ("K", "user", "a"), ("R", "assistant", "b"), ("I", "user", ""), ("R", "assistant", "d")]


def test_faults_and_repair(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", " \t"),
            (1, 5, "user", "And"), (1, 6, "assistant", "No! "),
            (2, None, "system", "Be kind."), (2, None, None, None), (2, 3, "assistant", "Ok?"),
            (None, 1, "user", "Lost."), (4, 7, "user", "x" * 3_000_000 + ".")]
    turns = spark.createDataFrame(rows, COLUMNS)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 11, "KKDDKK")
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.\nuser:And\nassistant:No! ").hexdigest()
    assert (found[2].blank, found[2].gaps, found[2].edits, found[2].cost) == (1, 0, "DKIK", 7)
    assert tuple(found[3]) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert (found[None].edits, found[4].edits) == ("KI", "KI")
    repaired = sorted((r.place, r.edit, r.role, r.text) for r in repair(turns).where("conv_id = 2").collect())
    assert repaired == [(0, "K", "system", "Be kind."), (1, "I", "user", ""), (2, "K", "assistant", "Ok?")]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert repair(nothing).count() == 0 and repair_report(nothing, nothing).count() == 0
