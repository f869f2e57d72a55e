"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A whole conversation is an optional system turn and then pairs of user and
assistant turns.  The cheapest edits that restore this order are found over one
symbol per turn.  Costs are carried from the end to the start, four symbols at a
time: every block of four and every vector of costs that can stand behind it has
its result in a table made once.  Vectors are kept relative to their least entry,
which leaves only a few.  Each block is then expanded backward from the costs
behind it, and of equally cheap edits the first by letter is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.session import stored

#: Costs of edits, and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: White space, as far as turns are concerned.
SPACE = " \t\n\x0b\f\r"

# States of a conversation so far: nothing, a system turn, an open user turn, whole pairs.
_STATES = range(4)
#: The state after a turn of the one role (user or assistant) that may follow each state.
_NEXT = (2, 2, 3, 2)
#: Symbols: role (system, user, assistant, other), plus 4 for a cut-off turn; 8 for a turn that must go.
_SYMBOLS, _MUST_GO = range(9), 8
_BLOCK = 4


def _kept_state(state: int, role: int) -> int | None:
    if role == 0:
        return 1 if state == 0 else None
    return _NEXT[state] if (2 if state == 2 else 1) == role else None


def _edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits of one turn, in the order of letters; inserts apart."""
    yield "D", DELETE, state
    if symbol != _MUST_GO:
        cut = CUT_OFF * (symbol > 3)
        if (kept := _kept_state(state, symbol % 4)) is not None:
            yield "K", cut, kept
        yield "R", cut + REROLE, _NEXT[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[n]) for c, n in zip(costs, _NEXT)]
    return tuple(costs)


#: Costs from each state to the end when no turn is left.
_END = _with_inserts([0, 1 << 30, 1 << 30, 0])


@lru_cache(maxsize=None)
def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """The costs from each state in front of a turn, given those behind it."""
    return _with_inserts([min(c + costs[n] for _, c, n in _edits(s, symbol)) for s in _STATES])


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[int]]]:
    """All relative cost vectors, and for each of them and each block the vector
    in front of the block and what the least cost rises by."""
    vectors, place = [_END], {_END: 0}
    steps: list[list[tuple[int, int]]] = []
    for vector in vectors:
        steps.append([])
        for symbol in _SYMBOLS:
            costs = _before(vector, symbol)
            relative = tuple(c - min(costs) for c in costs)
            if relative not in place:
                place[relative] = len(vectors)
                vectors.append(relative)
            steps[-1].append((place[relative], min(costs)))
    one = np.array(steps)
    to, rise = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(_BLOCK):
        # A further symbol in front: blocks count in base nine, the first symbol highest.
        more = one[to]
        to, rise = (np.moveaxis(x, 2, 1).reshape(len(vectors), -1) for x in (more[..., 0], more[..., 1] + rise[..., None]))
    return vectors, to.tolist(), rise.tolist()


@lru_cache(maxsize=1 << 16)
def _expand(vector: int, symbols: bytes) -> tuple[tuple[str, int], ...]:
    """For each state in front of the symbols: the letters of the cheapest edits,
    first by letter, and the state behind them.  ``vector`` holds the costs there."""
    behind = [block_tables()[0][vector]]
    for symbol in reversed(symbols):
        behind.append(_before(behind[-1], symbol))
    out = []
    for state in _STATES:
        letters = []
        for at, symbol in enumerate(symbols):
            now, after = behind[len(symbols) - at], behind[len(symbols) - at - 1]
            while True:
                options = [(letter, n) for letter, c, n in _edits(state, symbol) if c + after[n] == now[state]]
                if INSERT + now[_NEXT[state]] == now[state]:
                    options.append(("I", state))
                letter, following = min(options)
                letters.append(letter)
                if letter != "I":
                    state = following
                    break
                state = _NEXT[state]
        out.append(("".join(letters), state))
    return tuple(out)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a conversation: K keep,
    R rerole, D delete, I insert.  Of equal costs the first text wins."""
    _, to, rise = block_tables()
    first = len(symbols) % _BLOCK
    blocks = [symbols[:first]] + [symbols[i : i + _BLOCK] for i in range(first, len(symbols), _BLOCK)]
    digits = np.frombuffer(symbols[first:], np.uint8).reshape(-1, _BLOCK).astype(int) @ 9 ** np.arange(_BLOCK)[::-1]
    vector, cost, behind = 0, 0, [0]
    for block in reversed(digits.tolist()):
        cost += rise[vector][block]
        vector = to[vector][block]
        behind.append(vector)
    front = block_tables()[0][vector]
    for symbol in reversed(blocks[0]):
        front = _before(front, symbol)
    state, letters = 0, []
    for block, vector in zip(blocks, reversed(behind)):
        found, state = _expand(vector, block)[state]
        letters.append(found)
    letters.append("I" * (_END[state] // INSERT))
    return cost + front[0], "".join(letters)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place): ``place`` rises along each conversation.

    Turns are in the order of ``turn``, nulls first, then of role and text.  Ranges
    of this order are sorted apart, so a conversation of any length is spread out."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    ranged = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40)).sortWithinPartitions("conv_id", "turn", "role", "text")
    return stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, place, role, fault): the first fault of every turn, or null."""
    same = ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("text")).agg(F.min("place").alias("place"))
    text = F.rtrim(F.col("text"), F.lit(SPACE))
    marked = ordered.select("conv_id", "place", "role", (text == "").alias("blank"), F.right(text, F.lit(1)).isin(*".!?").alias("ended"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return marked.join(same.select("place", F.lit(True).alias("first")), "place", "left").select("conv_id", "place", "role", fault.alias("fault"))


def _symbols(found: DataFrame) -> DataFrame:
    """A row per conversation: counts of faults and one letter per turn in order,
    joined first within each range of places and then across them."""
    role = F.lit(3)
    for number, initial in enumerate("sua"):
        role = F.when(F.col("role").startswith(initial), number).otherwise(role)
    state = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    letter = F.char((65 + 4 * state + role).cast("bigint"))
    in_order: Callable[[str], Column] = lambda at: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, "letters"))), lambda x: x["letters"]), "")
    kinds = ("blank", "duplicate", "truncated")
    part = F.shiftright("place", 33).alias("part")
    parts = found.withColumn("letters", letter).groupBy("conv_id", part).agg(in_order("place").alias("letters"), *[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
    return parts.groupBy("conv_id").agg(in_order("part").alias("letters"), *[F.sum(k).alias(k) for k in kinds])


def _repairs(letters: pd.Series) -> pd.DataFrame:
    rows = []
    for one in letters:
        codes = np.frombuffer(one.encode(), np.uint8) - 65
        pairs = codes[:-1] % 4 * 4 + codes[1:] % 4
        legal = np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]).sum()
        rows.append((len(pairs) - int(legal), *cheapest_edits(np.minimum(codes, _MUST_GO).tobytes())))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """A row per conversation: turn numbers that are missing (``gaps``), counts of
    turns by first fault, adjacent turns whose roles may not follow each other
    (``illegal``), and the cheapest edits with their cost."""
    repairs = F.pandas_udf(_repairs, "illegal bigint, cost bigint, audit string")
    found = _symbols(faults(ordered)).withColumn("found", repairs("letters"))
    turns = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    kinds = [F.col(k).cast("bigint").alias(k) for k in ("blank", "duplicate", "truncated")]
    return _match(found, turns).select("conv_id", F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"), *kinds, "found.*")


def _match(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both tables side by side; each has one row per conversation."""
    return left.join(right.withColumnRenamed("conv_id", "_same"), F.col("conv_id").eqNullSafe(F.col("_same")), "left").drop("_same")


def _edited(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation as its audit followed by its turns, in order."""
    heads = audits.select("conv_id", F.lit(-1).cast("bigint").alias("place"), F.col("audit").alias("role"), F.lit("").alias("text"))
    rows = heads.unionByName(ordered.select("conv_id", "place", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str]]:
    """(conv_id, role, text) of the turns after the edits, one conversation after
    another; each opens with a row without a role.  Only its audit is held."""
    conversation, audit, at, state = None, "", 0, 0

    def inserted() -> Iterator[tuple[object, str | None, str]]:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at += 1
            yield conversation, "assistant" if state == 2 else "user", ""
            state = _NEXT[state]

    for batch in batches:
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place < 0:
                conversation, audit, at, state = conv_id, role, 0, 0
                yield conv_id, None, ""
                yield from inserted()
                continue
            letter, at = audit[at], at + 1
            if letter != "D":
                new = "assistant" if state == 2 else "user"
                yield conv_id, role if letter == "K" else new, text
                state = 1 if letter == "K" and role[0] == "s" else _NEXT[state]
            yield from inserted()


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the repaired conversations, turns counted from 0."""
    conv_id = ordered.schema["conv_id"].dataType

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, turn = [], 0, -1

        def flush() -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([], [], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "turn", "role", "text"])

        batches = iter(batches)
        if (start := next(batches, None)) is None:
            return
        types = [start.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        for conversation, role, text in _repaired(_chain(start, batches)):
            turn = -1 if role is None else turn + 1
            if role is not None:
                rows.append((conversation, turn, role, text))
                size += len(text) + 50
            if size > 4_000_000:
                yield flush()
                rows, size = [], 0
        yield flush()

    return _edited(ordered, audits).mapInArrow(turns, f"conv_id {conv_id.simpleString()}, turn bigint, role string, text string")


def repaired_digests(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each repaired conversation, its
    turns as ``role:text`` with line breaks between them."""
    conv_id = ordered.schema["conv_id"].dataType

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        if (start := next(batches, None)) is None:
            return
        ids, found, digest, gap = [], [], None, b""
        for conversation, role, text in _repaired(_chain(start, batches)):
            if role is None:
                if digest:
                    found.append(digest.hexdigest())
                ids.append(conversation)
                digest, gap = hashlib.sha256(), b""
            else:
                digest.update(gap + f"{role}:{text}".encode())
                gap = b"\n"
        if digest:
            found.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, start.schema.field(0).type), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])

    return _edited(ordered, audits).mapInArrow(digests, f"conv_id {conv_id.simpleString()}, repaired_sha256 string")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def conversation_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation in ``turns`` (conv_id, turn, role, text)
    with the digest of its repaired form.

    A null role or text reads as one space, and so as an unknown role and a blank
    turn.  A blank turn, and one whose role and text came before, must go.  Rows
    without conv_id are one conversation; other columns are ignored."""
    ordered = ordered_turns(turns)
    audits = stored(audit_conversations(ordered), "conversation-audits")
    return _match(audits, repaired_digests(ordered, audits))
