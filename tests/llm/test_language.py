"""Language models learned from small texts, made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np

from wattlake.llm import language


def test_fitting_needs_little_more_memory_than_the_texts():
    letters = np.frombuffer(b"abcdefghij ", np.uint8)
    texts = {name: [np.random.default_rng(i).choice(letters, 500_000).tobytes()] for i, name in enumerate(("one", "two", "three", "four"))}
    tracemalloc.start()
    try:
        language.fit(texts, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * 2_000_000


def test_code_lengths_follow_counts_and_escapes():
    trees = language.fit({"one": [b"ab"], "two": [b"b"]}, 1)
    got = trees.code_lengths(np.frombuffer(b"ab", np.uint8), np.array([0, 2]))[0]
    # "ab\n": a has 1 of 3 + 3 kinds, b after a 1 of 1 + 1; "b\n": a is unknown, so b follows no context
    assert np.allclose(got, [np.log2(6) + 1, np.log2((2 + 2) / 2) + 8 + np.log2(4)])
