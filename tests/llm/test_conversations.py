"""Conversation repair against a search over all short repairs. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from heapq import heappop, heappush
from itertools import groupby

from caleta.llm.conversations import cheapest_edits, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id bigint, facts string, key string, first string"
SOUND, TRUNCATED, DROPPED = range(3)


def searched(symbols) -> tuple[int, str]:
    """Least cost and letters by trying every edit, cheapest first."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, roles = heappop(waiting)
        pairs = roles.removeprefix("s")
        if at == len(symbols) and (not roles or (pairs and pairs == "ua" * (len(pairs) // 2))):
            return cost, audit
        if (at, roles[:1] == "s", pairs[-1:], bool(roles)) in seen:
            continue
        seen.add((at, roles[:1] == "s", pairs[-1:], bool(roles)))
        options = [("I", 3, role) for role in "ua"]
        if at < len(symbols):
            initial, fault = symbols[at]
            options.append(("D", 4, ""))
            if fault != DROPPED:
                extra = 3 * (fault == TRUNCATED)
                options += [("K", extra, initial or "?"), *(("R", 3 + extra, role) for role in "ua")]
        for letter, price, role in options:
            follows = not role or role == {"": "u", "u": "a", "a": "u"}[pairs[-1:]] or (role == "s" and not roles)
            if follows:
                heappush(waiting, (cost + price, audit + letter, at + (letter != "I"), roles + role))


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(5)
    for _ in range(3000):
        symbols = [(draw.choice(["s", "u", "a", ""]), draw.choice([SOUND, SOUND, SOUND, TRUNCATED, DROPPED]))
                   for _ in range(draw.randrange(9))]
        symbols = [s for s in symbols for _ in range(draw.choice([1, 1, 1, 5]))]
        assert cheapest_edits([(s, len(list(g))) for s, g in groupby(symbols)]) == searched(symbols), symbols


def test_long_runs_advance_by_powers():
    cost, audit = cheapest_edits([(("u", SOUND), 1_000_001)])
    assert cost == 3 * 500_000 + 3 and len(audit) in (1_000_001, 1_000_002)


def reported(turns):
    """The whole report of one conversation, turn by turn."""
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(
        f"{len(t[1])}:{t[1]}{t[2]}".encode()).digest()))
    faults, seen = [], set()
    for _, role, text in order:
        shown = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen
                      else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] if role[:1] in ("s", "u", "a") else "" for _, role, _ in order]
    kind = {"": SOUND, "truncated": TRUNCATED}
    cost, audit = searched([(i, kind.get(f, DROPPED)) for i, f in zip(initials, faults)])
    lines, left = [], iter(order)
    for letter in audit:
        role, text = next(left)[1:] if letter != "I" else ("", "")
        if letter != "D":
            last = lines[-1][:1] if lines else ""
            lines.append(f"{role if letter == 'K' else 'assistant' if last == 'u' else 'user'}:{text}")
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_report_and_turns_of_odd_conversations(spark):
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Really?", "half a sen", "", " \n ", None, "ünï。", "long " * 20_000 + "end."]
    rows = [(draw.choice([None, 1, 2, 3, 4, 5, 6, 7]), draw.choice([None, 0, 1, 2, 3, 5, 9]),
             draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice(texts))
            for _ in range(60)]
    turns = spark.createDataFrame([(*row, 1, "x", "y", "z") for row in rows], SCHEMA)
    want = {}
    for conversation in {row[0] for row in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conversation]
        want[conversation] = reported(own)
    assert {row[0]: tuple(row[1:]) for row in repair_report(turns).collect()} == {c: w[0] for c, w in want.items()}
    lines = {}
    for row in sorted(repaired_turns(turns, plan_repairs(turns)).collect(), key=lambda r: r.turn):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines == {c: w[1] for c, w in want.items() if w[1]}
    assert repair_report(turns.limit(0)).collect() == []
