"""Overlaps of contigs and choice of representative assemblies against plain Python rules."""

import random
from collections import defaultdict

import numpy as np
import pytest
from seqtally.operators.representatives import representatives
from tests.brute import norm, revcomp, windows


def distances(pattern, text, free_start):
    """Edit distances of each start part of pattern to an end part of text, or to all of it, by the plain table."""
    column = np.arange(len(pattern) + 1)
    letters = np.array(list(pattern))
    for n, base in enumerate(text, 1):
        top = 0 if free_start else n
        step = np.minimum(column[:-1] + ((letters != base) | (base == "N")), column[1:] + 1)
        step = np.concatenate([[top], step])
        column = np.minimum.accumulate(step - np.arange(len(step))) + np.arange(len(step))
    return column


def edited(rng, bases, part):
    """bases with about that part of them replaced, doubled or left out."""
    return "".join(b if rng.random() >= part else rng.choice(["", b + rng.choice("ACGT"), rng.choice("ACGT")]) for b in bases)


def brute_overlaps(contigs):
    found = set()
    read = {(c, s): b if s == "+" else revcomp(b) for c, b in contigs.items() if len(b) >= 500 for s in "+-"}
    other = {"+": "-", "-": "+"}
    for (a, s), first in read.items():
        for (b, t), second in read.items():
            if a < b:
                # Parts of an overlap differ in length by their edits at most.
                column = distances(second[:len(first) * 106 // 100 + 1], first[-(len(second) * 106 // 100 + 1):], True)
                n = np.arange(len(column))
                if ((column <= n * 5 / 100) & (n >= 527)).any():
                    found |= {(a, s, b, t), (b, other[t], a, other[s])}
    return found


def check_rows(contigs, rows):
    """Every row keeps the rule: some start part of the second is near enough to the end part."""
    for r in rows:
        first, second = (contigs[c] if s == "+" else revcomp(contigs[c]) for c, s in ((r.first_id, r.first_strand), (r.second_id, r.second_strand)))
        assert 500 <= r.overlap <= len(first)
        column = distances(second[:r.overlap * 106 // 100 + 1], first[-r.overlap:], False)
        n = np.arange(len(column))
        assert ((column * 100 <= 5 * np.maximum(n, r.overlap)) & (n >= 500)).any()


def greedy(sets, least):
    chosen, rows = [], {}
    for g in sorted(sets, key=lambda g: (-len(sets[g]), g)):
        near = [(len(sets[g] & sets[r]) / max(1, len(sets[g] | sets[r])), -r) for r in chosen]
        best = max(near, default=(0, 0))
        if best[0] >= least:
            rows[g] = (-best[1], best[0])
        else:
            chosen.append(g)
            rows[g] = (g, 1.0)
    return rows


@pytest.mark.parametrize("least", [0.5, 0.9])
def test_representatives_along_chains(spark, least):
    # Sets that each resemble their neighbours only, equal sets, ties and empty ones.
    sets = defaultdict(set) | {i: set(range(3 * i, 3 * i + 40 - i % 4)) for i in range(12)}
    sets |= {20: set(sets[4]), 21: set(sets[4]), 22: set(), 23: set(), 24: {1}}
    held = spark.createDataFrame([(g, str(m)) for g, s in sets.items() for m in s], "genome long, kmer string")
    got = representatives(held, spark.createDataFrame([(g,) for g in sets], "genome long"), least).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == greedy(sets, least)
