"""Repairing the turns of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. Turns
are kept (K, free), given the user's or the assistant's role (R, 3), deleted (D, 4) or inserted without text (I, 3). Blank
turns and repetitions have to go; a turn whose text breaks off costs 3 if it stays.

The edits of a conversation are the ways through a lattice of turns and states of the role order. The cheapest is found by
an auction: every node has a price, at most the cost from there to the end. A path grows from the start along arcs that
the prices pay for exactly; where none does, the price of its last node is raised to the cheapest arc and the path
retreats. When it arrives, the start's price is the cost, and every arc of every cheapest way is paid for exactly, so
following such arcs in the order of their letters gives the first of all cheapest edits. Long conversations are
auctioned in segments, from the last one back; the prices at a segment's start are the costs at the end of the one before.

Turns follow each other by ``turn``, those without a number first; turns with the same number by role and a digest of
their text. Texts are shuffled once. The edits are found from one letter a turn, and both steps read a conversation as a
stream, so a very long one does not have to fit into memory.

Defined results: a null role or text is empty, and a role that begins with none of s, u and a cannot be kept;
repeated rows are repetitions; a conversation without turns stays empty; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.common import SPACES
from ledgerflow.llm.streams import record_batches, sorted_groups

KEEP, RENAME, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3  # costs
SEGMENT = 256
GOOD, BROKEN_OFF, UNWANTED = range(3)
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)  # states of the role order
STATES = 4
END = 12  # code of the end of a conversation, which only a complete one may reach
ROLES = {"s": 0, "u": 1, "a": 2}
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
FAULTS = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("edits", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([*FAULTS, ("repaired_sha256", pa.string())])

Arc = tuple[str, int, int]  # letter, cost, distance to the next node


def _next(state: int) -> tuple[str, int]:
    """The role that has to follow, and the state after it."""
    return ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)


def _arcs(code: int, state: int) -> list[Arc]:
    """The arcs of one node, in the order of their letters."""
    role, after = _next(state)
    insert = ("I", INSERT, after - state)
    if code == END:
        return [insert] + ([("", 0, STATES)] if state in (NOTHING, AFTER_ASSISTANT) else [])
    arcs = [("D", DELETE, STATES), insert]
    initial, condition = divmod(code, 3)
    if condition != UNWANTED:
        extra = UNFINISHED if condition == BROKEN_OFF else 0
        if initial == ROLES[role[0]]:
            arcs.append(("K", KEEP + extra, STATES + after - state))
        else:
            if initial == ROLES["s"] and state == NOTHING:
                arcs.append(("K", KEEP + extra, STATES + AFTER_SYSTEM - state))
            arcs.append(("R", RENAME + extra, STATES + after - state))
    return arcs


ARCS = [[_arcs(code, state) for state in range(STATES)] for code in range(END + 1)]
LEAST = [min(cost for arcs in ARCS[code] for letter, cost, _ in arcs if letter != "I") for code in range(END + 1)]


class Auction:
    """Prices of the lattice of one segment; ``costs`` are those from each state after it to the end of the conversation."""

    def __init__(self, codes: bytes, costs: list[int]):
        self.codes, self.last = codes, STATES * len(codes)
        bound, bounds = min(costs), []
        for code in reversed(codes):
            bound += LEAST[code]
            bounds.append(bound)
        self.prices = [b for b in reversed(bounds) for _ in range(STATES)] + costs

    def price(self, start: int) -> int:
        """Let a path grow from state ``start`` to the end of the segment; returns the cost from there."""
        codes, prices, last = self.codes, self.prices, self.last
        path = [start]
        while (node := path[-1]) < last:
            cheapest, following = min([(cost + prices[node + step], node + step) for _, cost, step in ARCS[codes[node >> 2]][node & 3]])
            if prices[node] < cheapest:
                prices[node] = cheapest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
        return prices[start]

    def first_edits(self, start: int) -> tuple[str, int]:
        """The first of the cheapest edits from state ``start``, and the state that they lead to."""
        self.price(start)
        codes, prices, last = self.codes, self.prices, self.last
        path, letters, dead = [start], [], set()
        while (node := path[-1]) < last:
            for letter, cost, step in ARCS[codes[node >> 2]][node & 3]:
                if prices[node] == cost + prices[node + step] and node + step not in dead:
                    path.append(node + step)
                    letters.append(letter)
                    break
            else:  # paid for from here on, but no way to the end
                dead.add(path.pop())
                letters.pop()
        return "".join(letters), path[-1] - last


def cheapest_edits(codes: bytes, segment: int = SEGMENT) -> tuple[str, int]:
    """The first of the cheapest edits of a whole conversation, and their cost."""
    codes += bytes([END])
    starts = range(0, len(codes), segment)
    costs = [[0] * STATES]
    for at in reversed(starts[1:]):
        auction = Auction(codes[at:at + segment], costs[-1])
        costs.append([auction.price(state) for state in range(STATES)])
    state, edits, total = NOTHING, [], None
    for at in starts:
        auction = Auction(codes[at:at + segment], costs.pop())
        some, after = auction.first_edits(state)
        total = auction.prices[state] if total is None else total
        state = after
        edits.append(some)
    return "".join(edits), total


def edit_turns(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of every turn of the repaired conversation."""
    turns, state = iter(turns), NOTHING
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        expected, after = _next(state)
        kept_system = letter == "K" and role[0] == "s"
        state = AFTER_SYSTEM if kept_system else after
        yield letter, role if letter == "K" else expected, text


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with the columns that fix their order; ``digest`` stands for the text wherever that is not needed."""
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return turns.withColumn("digest", F.md5("text"))


def _faults(conv_id: int, rows: Iterator[tuple]) -> tuple:
    """One row of FAULTS from the marks of a conversation's turns."""
    codes, count, gaps, illegal, before, last = bytearray(), Counter(), 0, 0, None, None
    for _, turn, role, _, blank, open_end, again in rows:
        fault = "blank" if blank else "duplicate" if again else "truncated" if open_end else None
        count[fault] += 1
        codes.append(3 * ROLES.get(role[:1], 3) + (GOOD if fault is None else BROKEN_OFF if fault == "truncated" else UNWANTED))
        illegal += before is not None and (before, role[:1]) not in LEGAL
        before = role[:1]
        if turn is not None and turn != last:
            gaps += 0 if last is None else turn - last - 1
            last = turn
    edits, cost = cheapest_edits(bytes(codes))
    return conv_id, gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, edits


def find_edits(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits (a letter each) of every conversation that has turns."""
    end = F.rtrim("text", F.lit(SPACES))
    marked = _in_order(conversations).select("conv_id", "turn", "role", "digest", (end == "").alias("blank"),
                                             (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open_end"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = marked.withColumn("again", F.row_number().over(copies) > 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((_faults(conv_id, rows) for (conv_id,), rows in sorted_groups(batches)), FAULTS)

    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "again").mapInArrow(
        find, from_arrow_schema(FAULTS))


def _with_edits(conversations: DataFrame) -> DataFrame:
    """Every conversation's edits, followed by its turns in order."""
    edits = find_edits(conversations)
    turns = _in_order(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    both = turns.unionByName(edits.select("conv_id", F.lit(0).alias("kind"), F.struct(*FAULTS.names).alias("faults")),
                             allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select(
        "conv_id", "role", "text", "faults")


def _repaired(rows: Iterator[tuple]) -> tuple[dict, Iterator[tuple[str, str, str]]]:
    """The faults of a conversation, and its repaired turns as a stream."""
    faults = next(rows)[3]
    return faults, edit_turns(faults["edits"], ((role, text) for _, role, text, _ in rows))


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, the letter of the edit, ``role`` and ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((conv_id, place, *turn) for (conv_id,), rows in sorted_groups(batches)
                               for place, turn in enumerate(_repaired(rows)[1])), TURNS)

    return _with_edits(conversations).mapInArrow(apply, from_arrow_schema(TURNS))


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation the number of its faults, the cost and letters of its edits, and a digest of what it becomes.

    The digest is the SHA-256 of the repaired turns as ``role:text``, joined by line breaks. ``conv_ids`` adds
    conversations that may have lost all their turns.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((_digest(rows) for _, rows in sorted_groups(batches)), DIGESTS)

    report = _with_edits(conversations).mapInArrow(apply, from_arrow_schema(DIGESTS))
    if conv_ids is None:
        return report
    nothing = {c: 0 for c in FAULTS.names[1:-1]} | {"edits": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    return every.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(v)).alias(c) for c, v in nothing.items()])


def _digest(rows: Iterator[tuple]) -> tuple:
    """One row of DIGESTS."""
    faults, turns = _repaired(rows)
    digest = hashlib.sha256()
    for place, (_, role, text) in enumerate(turns):
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    return *faults.values(), digest.hexdigest()
