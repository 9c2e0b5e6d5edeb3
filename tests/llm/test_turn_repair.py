"""Repairs of small conversations against an exhaustive search that shares no code with the library."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random

from timecard.llm import turn_repair

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"


def plain_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits of (initial, fault) pairs by trying all of them."""
    @functools.cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def edit(letter: str, cost: int, then: tuple[int, str]) -> None:
            options.append((cost + then[0], letter + then[1]))
        if inserted < 3:
            edit("I", 3, rest(at, FOLLOWS[last], inserted + 1))
        if at < len(turns):
            initial, fault = turns[at]
            edit("D", 4, rest(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                    edit("K", extra, rest(at + 1, initial, 0))
                edit("R", 3 + extra, rest(at + 1, FOLLOWS[last], 0))
        return min(options, default=(10 ** 9, ""))
    return rest(0, "", 0)


def plain_repair(rows: list[tuple]) -> tuple:
    """All result columns but conv_id, for the (turn, role, text) rows of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        stripped = text.rstrip(WHITE)
        fault = ("blank" if not stripped else "duplicate" if (role, text) in seen
                 else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role[:1], fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, fault in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in itertools.pairwise(turns))
    cost, audit = plain_edits(turns)
    last, repaired, left = "", [], iter(rows)
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = role[0] if letter == "K" else FOLLOWS[last]
        repaired.append(f"{role if letter == 'K' else ROLES[last]}:{text}")
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def test_edits_of_all_short_conversations():
    initials = {kind: ("s", "u", "a", "?")[(kind - 2) % 4] for kind in range(2, 10)}
    for size in range(4):
        for kinds in itertools.product(range(1, 10), repeat=size):
            turns = [("u", "blank") if k == 1 else (initials[k], "truncated" if k > 5 else "") for k in kinds]
            assert turn_repair.cheapest_edits(bytes(kinds)) == plain_edits(turns)


def test_repairs_match_an_exhaustive_search(spark):
    rng, rows = random.Random(3), []
    # made-up turns: lost, repeated and cut-off ones, repeated turn numbers, missing values, odd roles
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why? \n", "and so", "", None, " \t", f"Number {turn}.", "日本語?", "é 😀"])
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 2, None]), role, text, 1)] * rng.choice([1, 1, 1, 2])
    rows += [(99, n, ["user", "assistant"][n % 2], f"Turn {n}" + "." * (n % 7 > 0), 1) for n in range(200)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    listed = given.select("conv_id").union(spark.range(200, 201))
    found = {r[0]: tuple(r)[1:] for r in turn_repair.repair_conversations(given, listed).collect()}
    assert found.pop(200) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    by_conversation = {}
    for conv_id, *turn, _ in rows:
        by_conversation.setdefault(conv_id, []).append(tuple(turn))
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in by_conversation.items()}


def test_turns_are_shuffled_once(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    plan = turn_repair.repair_conversations(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert turn_repair.repair_conversations(rows.limit(0)).count() == 0
