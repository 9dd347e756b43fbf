"""Conversation repair against a search through all edits; every turn here is made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache

from wattlake.llm.conversation_repair import cheapest_edits, repair_conversations

TYPES = "conv_id long, turn long, role string, text string, row long, symbol string"


def searched(rows: list[tuple[str, str]]) -> tuple[int, str, list[int | str]]:
    """The cheapest (cost, edits, kept or new roles) of all, the first in ASCII order of equals."""
    @cache
    def best(i: int, last: str, inserts: int):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        for role in "ua":
            if inserts < 3 and role == ("a" if last == "u" else "u"):
                cost, edits, roles = best(i, role, inserts + 1)
                found.append((cost + 3, "I" + edits, (role, *roles)))
        if i < len(rows):
            initial, fault = rows[i]
            cost, edits, roles = best(i + 1, last, 0)
            found.append((cost + 4, "D" + edits, roles))
            for role, price, edit in ((initial, 0, "K"), ("u", 3, "R"), ("a", 3, "R")):
                fits = role == "s" and not last or role == "u" and last in ("", "s", "a") or role == "a" and last == "u"
                if fault not in "bd" and fits:
                    cost, edits, roles = best(i + 1, role, 0)
                    found.append((cost + price + 3 * (fault == "t"), edit + edits, (i if edit == "K" else role, *roles)))
        return min(found, key=lambda x: x[:2]) if found else (10**9, "", ())
    return best(0, "", 0)


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(400):
        rows = [(rng.choice("suuaax"), rng.choice("....tbd")) for _ in range(rng.randint(0, 8)) for _ in range(rng.choice((1, 1, 3)))][:9]
        runs = []
        for row in map("".join, rows):
            if runs and runs[-1][0] == row:
                runs[-1][1] += 1
            else:
                runs.append([row, 1])
        assert cheapest_edits(tuple(map(tuple, runs))) == searched(rows)[:2]


def test_long_runs():
    assert cheapest_edits((("u.", 100_001), ("a.", 1))) == (150_000, "KR" * 50_000 + "KK")


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", "cut off"),
        (3, 0, "user", " \t"), (3, 1, "assistant", None),
        (4, 0, "user", "Same."), (4, 0, "user", "Same."), (4, 1, "assistant", "Yes."), (4, 2, "user", "Same."),
        (5, None, None, "Who?"), (5, None, "assistant", "Me."), (None, 1, "user", "Lost."),
    ]
    plans, repaired = repair_conversations(spark.createDataFrame([(*r, 1, "clash") for r in rows], TYPES))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 0, 1, 1, 6, "KIKK"), 3: (0, 2, 0, 0, 0, 8, "DD"), 4: (0, 0, 2, 0, 1, 8, "KDKD"),
        5: (0, 0, 0, 0, 1, 3, "RK"), None: (0, 0, 0, 0, 0, 3, "KI")}
    lines: dict = {}
    for r in repaired.orderBy("place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hello.", "assistant:Hi!"], 2: ["user:One.", "assistant:", "user:Two.", "assistant:cut off"], 4: ["user:Same.", "assistant:Yes."],
                     5: ["user:Who?", "assistant:Me."], None: ["user:Lost.", "assistant:"]}
    assert all(re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in found)) for found in lines.values())


def test_no_conversations(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], TYPES))
    assert not plans.collect() and not repaired.collect()
