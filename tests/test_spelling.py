"""County names against the atlas, compared with a search over all pairs; all names are made up."""

from __future__ import annotations

import random
import re
import unicodedata

from wattlake.operators.spelling import correct_county_names


def compared(name: str) -> str:
    plain = "".join(c for c in unicodedata.normalize("NFD", name.strip()) if not unicodedata.combining(c)).lower()
    return re.sub(r"\s+county$", "", plain)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_same_corrections_as_all_pairs(spark):
    rng = random.Random(2)
    letters = "abcdé"
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    atlas = [(i, i, rng.choice((word(), word().upper(), f" {word()} County", None)), rng.choice(("Texas", "TEXAS", "Ohio", "Nowhere", None))) for i in range(120)]
    plants = [(i, f"p{i}", rng.choice(("TX", "OH", "ZZ", None)), rng.choice((word(), word() + " COUNTY", "NA", None, "", "County"))) for i in range(600)]
    states = {"Texas": "TX", "Ohio": "OH"}
    got = correct_county_names(
        spark.createDataFrame(plants, "plant_id long, name string, state string, county string"),
        spark.createDataFrame(atlas, "seq long, plant_code long, county string, state_name string"),
        spark.createDataFrame([(v, k) for k, v in states.items()], "code string, name string"))
    rows = {r.plant_id: (r.county, r.outcome) for r in got.collect()}
    assert len(rows) == got.count() == len(plants)
    listed: dict = {}
    for _, _, county, state in atlas:
        if county and state and state.title() in states:
            listed.setdefault(states[state.title()], {}).setdefault(compared(county), county.strip())
    seen = set()
    for i, _, state, county in plants:
        names = listed.get(state, {})
        near = sorted((edits(compared(county), n), n) for n in names) if county is not None else []
        want = (county, "unknown")
        if county == "NA":
            want = ("NA", "missing")
        elif near and near[0][0] == 0:
            want = (names[near[0][1]], "listed")
        elif near and near[0][0] <= 2 and (len(near) == 1 or near[1][0] > near[0][0]):
            want = (names[near[0][1]], "typo")
        assert rows[i] == want, (state, county, near[:3])
        seen.add(want[1])
    assert seen == {"missing", "listed", "typo", "unknown"}
