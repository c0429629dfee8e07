"""Repair of conversations whose turns are missing, repeated, cut off or said by the wrong side."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Letters of the edits, in the order in which equally cheap ones are preferred, and what each costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5
ROLES = {"u": "user", "a": "assistant"}
#: A good conversation may open with the system; then user and assistant take turns, and the assistant ends it.
#: For each state, the initial of each role that may speak next, with the state behind it.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
GOOD_ENDS = (0, 3)
#: Faults of a turn, as numbers; only the first that holds counts.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
Costs = tuple[float, float, float, float]
#: White space; all other characters count as content.
SPACE = " \t\n\v\f\r"


def with_insertions(costs: list[float]) -> Costs:
    """Costs of finishing from each state, when turns may be put in first."""
    for _ in range(2):
        costs = [min(c, *(COST[INSERT] + costs[NEXT[q][r]] for r in ROLES if r in NEXT[q])) for q, c in enumerate(costs)]
    return tuple(costs)


END = with_insertions([0 if q in GOOD_ENDS else math.inf for q in range(4)])


def edits_of(turn: tuple[str, int], state: int):
    """(letter, cost, next state) of what may be done with a turn (its role's initial, its fault)."""
    initial, fault = turn
    yield DELETE, COST[DELETE], state
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        if initial in NEXT[state]:
            yield KEEP, extra, NEXT[state][initial]
        for role in ROLES:
            if role in NEXT[state]:
                yield REROLE, COST[REROLE] + extra, NEXT[state][role]


def before(turn: tuple[str, int], after: Costs) -> Costs:
    """Costs of finishing from each state before a turn, from those behind it."""
    return with_insertions([min(cost + after[to] for _, cost, to in edits_of(turn, q)) for q in range(4)])


def cheapest_edits(turns: Sequence[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of a good conversation, and of the edits that reach it the first in ASCII order.

    Costs are found from the last turn to the first, and kept only before every
    n-th of n*n turns. Walking forward, those in between are computed again
    block by block, and at each step the first letter is taken that still leads
    to the least cost.
    """
    size = math.isqrt(len(turns)) + 1
    kept, costs = {}, END
    for i in range(len(turns) - 1, -1, -1):
        costs = before(turns[i], costs)
        if i % size == 0:
            kept[i] = costs
    total, state, letters = costs[0], 0, []

    def insert(here: Costs) -> None:
        nonlocal state
        role = next(r for r in ROLES if r in NEXT[state])
        letters.append(INSERT)
        state = NEXT[state][role]

    for first in range(0, len(turns), size):
        block = turns[first:first + size]
        # vectors[i] are the costs before the block's i-th turn.
        vectors = [kept.get(first + size, END)]
        for turn in reversed(block):
            vectors.append(before(turn, vectors[-1]))
        vectors.reverse()
        for i, turn in enumerate(block):
            while True:
                here, after = vectors[i], vectors[i + 1]
                tight = {letter: to for letter, cost, to in edits_of(turn, state) if cost + after[to] == here[state]}
                inserted = any(COST[INSERT] + here[NEXT[state][r]] == here[state] for r in ROLES if r in NEXT[state])
                if DELETE in tight or not inserted:
                    break
                insert(here)
            letter = min(tight)
            letters.append(letter)
            state = tight[letter]
    while state not in GOOD_ENDS:
        insert(END)
    return int(total), "".join(letters)


class Turns(Sequence):
    """The turns of one conversation in a byte each: their role's initial and their fault."""

    INITIALS = ("", *NEXT[0], "a")

    def __init__(self):
        self.codes = bytearray()

    def add(self, initial: str, fault: int) -> None:
        self.codes.append(4 * (self.INITIALS.index(initial) if initial in self.INITIALS else 0) + fault)

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, at):
        if isinstance(at, slice):
            return [self.read(c) for c in self.codes[at]]
        return self.read(self.codes[at])

    def read(self, code: int) -> tuple[str, int]:
        return self.INITIALS[code >> 2], code & 3


def streamed(df: DataFrame, of, schema: T.StructType) -> DataFrame:
    """df.mapInArrow for a function from all rows of a partition, as tuples, to rows; neither side is ever held as a whole."""
    def convert(batches):
        import pyarrow as pa

        rows = (row for batch in batches for at in range(0, batch.num_rows, 1024) for row in zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns), strict=True))
        results = iter(of(rows))
        types = pa.schema([pa.field(f.name, kinds[f.name]) for f in schema])
        while some := list(islice(results, 1024)):
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*some, strict=True), types, strict=True)], schema=types)

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = {f.name: to_arrow_type(f.dataType) for f in schema}
    return df.mapInArrow(convert, schema)


def audited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row per conversation from its turns in order, each as (conversation, turn number, role's initial, fault)."""
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        turns, counts, gone, first, last, known, illegal = Turns(), [0] * 4, None, None, None, 0, 0
        for _, number, initial, fault in group:
            turns.add(initial, fault)
            counts[fault] += 1
            illegal += gone is not None and gone + initial not in ("su", "ua", "au")
            gone = initial
            if number is not None and number != last:
                first, last, known = number if first is None else first, number, known + 1
        cost, edits = cheapest_edits(turns)
        gaps = last - first + 1 - known if known else 0
        yield conversation, len(turns), gaps, *counts[1:], illegal, cost, edits


def repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The turns that are left, from rows (conversation, edits, role, text): first one with the edits, then all turns in order."""
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        letters, state, place = iter(next(group)[1]), 0, 0
        for _, _, role, text in (*group, (None, None, None, None)):
            for letter in letters:
                if letter != DELETE:
                    if letter != KEEP:
                        new = next(ROLES[r] for r in ROLES if r in NEXT[state])
                    said = (new, "") if letter == INSERT else (role, text) if letter == KEEP else (new, text)
                    place += 1
                    yield conversation, place, *said, letter
                    state = NEXT[state][said[0][0]]
                if letter != INSERT:
                    break


def prepared(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def in_order(text: Column, *before: str) -> list:
    """Sort keys of a conversation's turns: their numbers, nulls first, then role and text. Of long texts the start and a hash decide."""
    return ["conv_id", *before, "turn", "role", F.substring(text, 1, 64), F.md5(text.cast("binary"))]


def conversation_edits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it a good one.

    `turns` has conv_id, turn, role and text. In a good conversation user and
    assistant take turns, perhaps after a system turn, and the assistant has the last word.
    Each turn may be kept, deleted or given to the other side, and empty turns
    may be put in. Blank turns and those whose role and text stood before must go;
    one that does not end in a full stop, question or exclamation mark is
    cut off and costs more to keep than to delete.

    Returns conv_id, turns, gaps (turn numbers that are missing), blank,
    duplicate, truncated, illegal (neighbours that may not follow each other), cost and audit, the
    first letters of the edits in order. A null role or text counts as one space;
    turns without a number come first. Repeated rows are
    duplicates, other columns play no part, and an empty table gives no rows. Texts do not
    leave their task here, and a conversation takes a byte for each turn.
    """
    content = F.rtrim("text", F.lit(SPACE))
    narrow = prepared(turns).select(
        "conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), F.md5(F.col("text").cast("binary")).alias("hash"),
        F.when(content == "", BLANK).when(F.right(content, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED).alias("fault"),
    )
    same = Window.partitionBy("conv_id", "role", "hash").orderBy("turn")
    fault = F.when((F.col("fault") != BLANK) & (F.row_number().over(same) > 1), DUPLICATE).otherwise(F.col("fault"))
    ordered = narrow.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "head", "hash")
    rows = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    schema = T.StructType([turns.schema["conv_id"], *T._parse_datatype_string("turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields])
    return streamed(rows, audited, schema)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits that conversation_edits() found for them.

    Returns conv_id, place (from 1), role, text and edit: K for a turn as it
    was, R for one given to the other side and I for an empty one put in.
    Conversations of which nothing is left have no rows. Turns pass one by one, so a
    conversation may be of any length.
    """
    orders = edits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    said = prepared(turns).select("conv_id", F.lit(1).alias("part"), "turn", F.lit(None).cast("string").alias("audit"), "role", "text")
    rows = orders.unionByName(said).repartition("conv_id").sortWithinPartitions(*in_order(F.col("text"), "part")).select("conv_id", "audit", "role", "text")
    schema = T.StructType([turns.schema["conv_id"], *T._parse_datatype_string("place long, role string, text string, edit string").fields])
    return streamed(rows, repaired, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of the lines `role:text` of repaired_turns(), which tells equal conversations apart from others."""
    def digests(rows):
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            total, between = hashlib.sha256(), b""
            for _, role, text in group:
                total.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield conversation, total.hexdigest()

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return streamed(rows, digests, T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())]))
