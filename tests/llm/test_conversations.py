"""Repairs of short conversations, all made up for the tests, against a search over every string of edits."""

from hashlib import sha256
from itertools import product

import numpy as np

from ledgerkit.llm import conversations

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(symbols):
    """Least cost and first string of edits that makes the roles ``(s?(ua)+)?``."""
    best = None
    for size in range(len(symbols) + 5):
        for edits in product("DIKR", repeat=size):
            if sum(e != "I" for e in edits) != len(symbols):
                continue
            cost, roles, rest = 0, "", iter(symbols)
            for e in edits:
                due = "a" if roles[-1:] == "u" else "u"
                symbol = next(rest) if e != "I" else 0
                if e in "KR" and symbol == conversations.GONE:
                    break
                cost += COSTS[e] + 3 * (e in "KR" and symbol >= 4)
                roles += "" if e == "D" else "suax"[symbol % 4] if e == "K" else due
            else:
                turns = roles[1:] if roles[:1] == "s" else roles
                if turns == "ua" * (len(turns) // 2) and (turns or not roles):
                    best = min(best or (cost, edits), (cost, edits))
    return best[0], "".join(best[1])


def test_repairs_are_the_cheapest_and_first():
    repairs, rng = conversations.Repairs(), np.random.default_rng(2)
    for size in (0, 1, 2, 3, 4, 5, 5, 5, 5):
        symbols = rng.integers(0, conversations.SYMBOLS, size)
        assert repairs.repair(symbols) == cheapest(symbols.tolist())


def test_long_conversations_keep_their_cost_whatever_the_blocks():
    repairs, symbols = conversations.Repairs(), np.random.default_rng(3).integers(0, conversations.SYMBOLS, 4003)
    cost, audit = repairs.repair(symbols)
    vector, total = (0, 6, 3, 0), 0
    for symbol in symbols[::-1].tolist():
        vector = conversations._before(symbol, vector)
    used, state = iter(symbols.tolist()), 0
    for letter in audit:
        symbol = next(used) if letter != "I" else 0
        total += COSTS[letter] + 3 * (letter in "KR" and symbol >= 4)
    assert cost == total == vector[state] and next(used, None) is None


def test_odd_messages(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, None, "So"),
            (2, None, "user", None), (2, 3, "user", " \n"), (None, 0, "system", "Be kind."), (None, 1, "tool", "Done.")]
    table = spark.createDataFrame([(*r, "a", "m", 2) for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string, message string, copies int")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audited_conversations(table).collect()}
    text = {1: "user:Hi.\nassistant:Hello!", 2: "", None: "system:Be kind.\nuser:\nassistant:Done."}
    digest = {k: sha256(v.encode()).hexdigest() for k, v in text.items()}
    assert got == {1: (3, 0, 1, 1, 2, 8, "KKDD", digest[1]), 2: (0, 2, 0, 0, 1, 8, "DD", digest[2]),
                   None: (0, 0, 0, 0, 1, 6, "KIR", digest[None])}
    assert conversations.audited_conversations(table.limit(0)).count() == 0
