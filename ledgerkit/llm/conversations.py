"""Repair of the structure of conversations at the least cost.

A sound conversation is empty or has an optional system message followed by
turns of user and assistant. Messages may be kept, given another role (3), deleted
(4) and inserted without text (3). Blank and repeated messages must go, and one that
breaks off costs 3 if it stays.

The cost of repairing the rest of a conversation depends on which role is due, so it
is a vector of four numbers. After its minimum is taken off, few vectors are left.
As in the Four-Russians method (Arlazarov et al., 1970), a table holds for each of them
and every possible block of messages which vector the block leads to. Conversations are read from
the end, one lookup a block; then each block on the way is expanded backward to
find its edits from the start, so that of equally cheap repairs the first by letters wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.scratch import Scratch

#: Messages in a block of the table.
BLOCK = 4
INSERT, DELETE, REROLE, TRUNCATED = 3, 4, 3, 3
#: What the conversation so far ends with: nothing, a system message, a user's or an assistant's; and after the next turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_TURN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A message is a symbol: 0 to 3 for a role that begins with s, u, a or anything else, 4 more if it breaks off, or GONE.
GONE, SYMBOLS = 8, 9
BLANKS = " \t\n\x0b\x0c\r"


def _after_keeping(state: int, role: int) -> int | None:
    """State after a message keeps its role; None if it can't stand there."""
    if role == 0:
        return SYSTEM if state == START else None
    return AFTER_TURN[state] if role < 3 and AFTER_TURN[state] == role + 1 else None


def _choices(state: int, symbol: int, left: tuple, later: tuple) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of every edit before or of a message, by letter.

    ``left`` has the costs from here and ``later`` those from the next message, by state.
    """
    found = [(DELETE + later[state], "D", state), (INSERT + left[AFTER_TURN[state]], "I", AFTER_TURN[state])]
    if symbol != GONE:
        extra, kept = TRUNCATED * (symbol >= 4), _after_keeping(state, symbol % 4)
        if kept is not None:
            found.append((extra + later[kept], "K", kept))
        found.append((extra + REROLE + later[AFTER_TURN[state]], "R", AFTER_TURN[state]))
    return found


def _before(symbol: int, later: tuple) -> tuple:
    """Costs from a message on, by state, given those after it."""
    left = (np.inf,) * 4
    for _ in range(3):  # two insertions lead from a state to itself
        left = tuple(min(cost for cost, *_ in _choices(state, symbol, left, later)) for state in range(4))
    return left


class Repairs:
    """Tables of cost vectors and of edits for blocks of messages."""

    #: Costs at the end: a conversation may stop when it is empty or after an assistant's message.
    END = (0, 2 * INSERT, INSERT, 0)

    def __init__(self):
        self.vectors, self.known = [self.END], {self.END: 0}
        single = []  # for each vector and symbol: the vector before it, and what was taken off
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in self.known:
                    self.known[costs] = len(self.vectors)
                    self.vectors.append(costs)
                single.append((self.known[costs], least))
        step, cost = np.array(single).reshape(-1, SYMBOLS, 2).transpose(2, 0, 1)
        to, total = np.arange(len(step))[:, None], np.zeros((len(step), 1), int)
        for _ in range(BLOCK):  # each round puts one more message in front
            total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(step), -1)
            to = step[to].transpose(0, 2, 1).reshape(len(step), -1)
        self.step, self.cost = step.tolist(), cost.tolist()
        self.block_step, self.block_cost = to.tolist(), total.tolist()
        self.blocks = [*product(range(SYMBOLS), repeat=BLOCK)]
        self.traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def _trace(self, state: int, symbols: tuple[int, ...], after: int) -> tuple[str, int]:
        """Letters for some messages from a state on, and the next state; ``after`` is the vector behind them."""
        costs = [self.vectors[after]]
        for symbol in reversed(symbols):
            costs.append(_before(symbol, costs[-1]))
        costs.reverse()
        letters = ""
        for symbol, left, later in zip(symbols, costs, costs[1:]):
            while True:
                letter, following = next((x, s) for cost, x, s in _choices(state, symbol, left, later) if cost == left[state])
                letters, state = letters + letter, following
                if letter != "I":
                    break
        return letters, state

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """Least cost and the edits of a conversation: K keep, R other role, D delete, I insert."""
        head = len(symbols) % BLOCK
        powers = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        blocks = (symbols[head:].reshape(-1, BLOCK).astype(int) @ powers).tolist()
        first = tuple(symbols[:head].tolist())
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            total += self.block_cost[vector][block]
            vector = self.block_step[vector][block]
        letters, state = self._trace(START, first, vector)
        for symbol in reversed(first):
            total += self.cost[vector][symbol]
            vector = self.step[vector][symbol]
        parts = [letters]
        for block, vector_behind in zip(blocks, reversed(behind)):
            key = state, block, vector_behind
            if key not in self.traced:
                self.traced[key] = self._trace(state, self.blocks[block], vector_behind)
            letters, state = self.traced[key]
            parts.append(letters)
        parts.append("I" * (self.END[state] // INSERT))
        return total + self.vectors[vector][START], "".join(parts)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.Table]]:
    """Rows of one conversation after another; they come sorted by ``conv_id``."""
    waiting, current = [], None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        start = 0
        while start < len(ids):
            stop = start
            while stop < len(ids) and ids[stop] == ids[start]:
                stop += 1
            if waiting and ids[start] != current:
                yield current, pa.Table.from_batches(waiting)
                waiting = []
            current = ids[start]
            waiting.append(batch.slice(start, stop - start))
            start = stop
    if waiting:
        yield current, pa.Table.from_batches(waiting)


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repairs, rows = Repairs(), []
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 7 + [pa.string()]

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 8, types)], names)

    for conv_id, table in _conversations(batches):
        turns = table.column("turn").drop_null().to_numpy()
        copies, message, role = (table.column(c).to_numpy() for c in ("copies", "message", "role"))
        blank, open_end = (table.column(c).to_numpy() for c in ("blank", "truncated"))
        first = np.zeros(len(message), bool)
        first[np.unique(message, return_index=True)[1]] = True
        first &= ~blank
        symbols = np.repeat(np.where(first, role + 4 * open_end, GONE).astype(np.int8), copies)
        # Only one of the rows that are alike in everything can be the first.
        later = np.ones(len(symbols), bool)
        later[np.cumsum(copies) - copies] = False
        symbols[later] = GONE
        roles = np.repeat(role, copies)
        fine = np.isin(roles[:-1] * 4 + roles[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
        gaps = int(turns.max() - turns.min() + 1 - len(np.unique(turns))) if len(turns) else 0
        n_blank = int(copies[blank].sum())
        cost, audit = repairs.repair(symbols)
        rows.append((conv_id, gaps, n_blank, len(symbols) - n_blank - int(first.sum()), int((first & open_end).sum()),
                     int((~fine).sum()), int(cost), audit))
        if len(rows) == 1000:
            yield batch()
            rows = []
    yield batch()


def _order(messages: DataFrame) -> DataFrame:
    """``messages`` with a hash of role and text, which also orders the messages of one turn."""
    return messages.select("conv_id", "turn", "role", "text", F.xxhash64(
        F.isnull("role"), "role", F.isnull("text"), "text").alias("message"))


def _ending() -> Column:
    return F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))


def repair_plans(messages: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``messages`` needs ``conv_id``, ``turn`` (longs), ``role`` and ``text``; other columns are ignored. Returns ``conv_id``,
    ``gaps`` (turns missing between the first and the last), how many messages are ``blank`` (or null), a
    ``duplicate`` of an earlier one in role and text, or ``truncated`` (not ended by ``.``, ``!`` or ``?``), each counted
    under its first fault, ``illegal`` (neighbours whose roles can't follow each other), the least ``cost`` and
    its ``audit``, a letter for each edit (see ``Repairs``). Messages without a turn come first; those of one turn are ordered by a
    hash. Rows without ``conv_id`` are one conversation. One task reads a conversation, some 25 bytes for a message.
    """
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2)
    rows = (_order(messages)
            .select("conv_id", "turn", "message", F.coalesce(role, F.lit(3)).alias("role"), (_ending() == "").alias("blank"),
                    (~F.right(_ending(), F.lit(1)).isin(".", "!", "?")).alias("truncated"))
            .groupBy("conv_id", "turn", "message").agg(
                F.count("*").alias("copies"), F.first("role").alias("role"), F.first("blank").alias("blank"),
                F.first("truncated").alias("truncated")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message").mapInArrow(
        _plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation, its audit first."""
    conv_id, audit, at, place, last, out = None, "", 0, 0, "", []

    def insert() -> None:
        nonlocal at, place, last
        while at < len(audit) and audit[at] == "I":
            last = ROLES[ASSISTANT if last == "u" else USER]
            out.append((conv_id, place, last, ""))
            last, at, place = last[0], at + 1, place + 1

    def batch() -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out) if out else [()] * 4, types)],
                               ["conv_id", "place", "role", "text"])

    for rows in batches:
        for owner, plan, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                insert()
                conv_id, audit, at, place, last = owner, plan, 0, 0, ""
                continue
            insert()
            letter, at = audit[at], at + 1
            if letter == "D":
                continue
            if letter == "R":
                role = ROLES[ASSISTANT if last == "u" else USER]
            out.append((conv_id, place, role, text))
            last, place = role[0], place + 1
        yield batch()
        out = []
    insert()
    yield batch()


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Messages of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``plans`` is the result of ``repair_plans`` for the same messages. A conversation's messages follow each other in one
    partition. One that ends up empty has no rows.
    """
    rows = _order(messages).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), "turn", "message")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_repair, "conv_id long, place long, role string, text string"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib
    current, state = None, None
    for rows in batches:
        done = []
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in rows.columns)):
            if place == 0:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = conv_id, hashlib.sha256()
            state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.record_batch({"conv_id": pa.array([c for c, _ in done], pa.int64()),
                               "repaired_sha256": pa.array([d for _, d in done], pa.string())})
    if state:
        yield pa.record_batch({"conv_id": pa.array([current], pa.int64()),
                               "repaired_sha256": pa.array([state.hexdigest()])})


def audited_conversations(messages: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, the digest of each repaired conversation as lines of ``role:text``."""
    plans = Scratch(messages.sparkSession).save(repair_plans(messages))
    digests = repaired_messages(messages, plans).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    own = digests.withColumnRenamed("conv_id", "id")
    return (plans.join(own, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
