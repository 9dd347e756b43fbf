"""Near copies found by signatures against all pairs of made-up texts."""

from __future__ import annotations

import random
import re

from wattlake.llm.signature_forest import near_copies

TYPES = "doc_id long, text string, node string, kept int"


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_same_components_as_all_pairs(spark):
    rng = random.Random(4)
    texts: dict[int, str | None] = {}
    for family in range(40):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 6)):
            texts[len(texts)] = edited(words, rng.randint(0, len(words) // 20), rng)
    star = [f"star{i}" for i in range(300)]  # its copies are only near it, not near each other
    texts[len(texts)] = " ".join(star)
    texts |= {len(texts) + i: edited(star, 8, rng) for i in range(150)}
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "two words", 1004: "TWO words", 1005: "a b c d", 1006: " ".join(f"x{i}" for i in range(40_000))}
    got = {r.doc_id: r for r in near_copies(spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], TYPES)).collect()}
    assert {i: r.component_id for i, r in got.items()} == components(texts)
    assert all(r.n_shingles == len(shingles(texts[i])) and r.kept == (r.component_id == i) for i, r in got.items())


def test_missing_ids_and_repeated_rows(spark):
    text, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(None, text), (5, text + " end"), (5, text + " end"), (None, other), (7, None)]
    got = near_copies(spark.createDataFrame([(i, t, "", 0) for i, t in rows], TYPES)).collect()
    assert sorted((r.n_shingles, r.component_id or 0, r.kept) for r in got) == [(0, 7, True), (57, 0, True), (57, 5, False), (58, 5, True), (58, 5, True)]
    assert near_copies(spark.createDataFrame([], TYPES)).collect() == []
