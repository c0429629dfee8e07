"""k-mer sets, marker k-mers, enrichment and low complexity against plain Python rules, on the given tables."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from seqtally.operators.complexity import simple_regions
from tests.brute import  windows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def covered(bases, longest):
    """Positions in intervals that score above 2 and no less than all inside them."""
    best, inside = {}, set()
    for size in range(4, longest + 1):
        for i in range(len(bases) - size + 1):
            part = bases[i:i + size]
            counts = Counter(part[j:j + 3] for j in range(size - 2))
            score = Fraction(sum(c * (c - 1) // 2 for c in counts.values()), size - 3) if "N" not in part else 0
            within = max(best.get((i, size - 1), 0), best.get((i + 1, size - 1), 0))
            if score > 2 and score >= within:
                inside |= set(range(i, i + size))
            best[i, size] = max(score, within)
    return inside


@pytest.mark.parametrize("longest", [12, 64])
def test_simple_regions(longest):
    rng = random.Random(8)
    for _ in range(12):
        # Made-up bases with repeats of short words in them.
        bases = "".join(rng.choice([rng.choice("ACGTN"), rng.choice(["A", "AC", "GAT"]) * rng.randint(3, 12), "".join(rng.choices("ACGT", k=9))]) for _ in range(14))
        assert {p for a, b in simple_regions(bases.encode(), longest) for p in range(a, b)} == covered(bases, longest)
