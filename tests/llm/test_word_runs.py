import hashlib
import random
import re

import numpy as np

from pagemill.llm import queries, word_runs


def plain_runs(words):
    """Every run by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(word_runs.LEAST, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive(rng):
    """Words of a few kinds with repeats of all lengths, also inside repeats."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < rng.choice([10, 100, 300, 700]):
        part = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 20, 40, 70]))]
        words += part * rng.choice([1, 2, 3, 9, 30]) + part[:rng.randrange(len(part) + 1)]
        start = rng.randrange(len(words))
        words += words[start:start + rng.choice([0, 10, 50, 150])]
    return words[:800]


def test_all_runs_are_found():
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(60)] + [[]]
    # Runs across two touching ones of the same period: every odd period fits here.
    texts += [[0, 1] * 90 + [0] + [0, 1] * 120, [3] * 2000, list(range(500)) * 2]
    found = word_runs.find_runs([np.array(t, dtype=np.int64) for t in texts])
    long = 0
    for words, rows in zip(texts, found):
        want = plain_runs(words)
        assert sorted((s, p, n) for s, n, p in rows.tolist()) == want
        long += sum(p >= 2 * word_runs.FIRST_SCALE for _, p, _ in want)
    assert long > 100
