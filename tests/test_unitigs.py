"""Unitigs against a walk over all k-mers. Sequences are made up for the tests, but for those of the given tables."""

import random

import pytest
from pyspark.sql import functions as F

from seqtally.operators.unitigs import cut_places, followed, unitigs
from tests.brute import revcomp, windows


def walked(sequences, k):
    """Unitigs found by following every k-mer of both strands."""
    every = {w for s in sequences for w in windows(s, k)}
    every |= {revcomp(w) for w in every}
    behind = {u: [v for b in "ACGT" if (v := u[1:] + b) in every] for u in every}
    before = {u: [v for b in "ACGT" if (v := b + u[:-1]) in every] for u in every}
    joined = {u: v[0] for u, v in behind.items() if len(v) == 1 and len(before[v[0]]) == 1}
    found, seen = set(), set()
    for u in sorted(every - set(joined.values())) + sorted(every):
        if u not in seen:
            chain = [u]
            while chain[-1] in joined and joined[chain[-1]] != u:
                chain.append(joined[chain[-1]])
            seen |= {*chain, *map(revcomp, chain)}
            text = u + "".join(w[-1] for w in chain[1:])
            # Sorted k-mers reach a closed chain at its least one.
            found.add(text if joined.get(chain[-1]) == u else min(text, revcomp(text)))
    return found


@pytest.mark.parametrize("k, seed", [(3, 1), (5, 2), (5, 3), (7, 4)])
def test_unitigs_equal_a_walk(spark, k, seed):
    rng = random.Random(seed)
    genome = "".join(rng.choice("ACGT") for _ in range(40 * k))
    texts = [genome[i:i + rng.randint(1, 60)] for i in (rng.randrange(len(genome)) for _ in range(12 * k // 3))]
    texts = [revcomp(t) if rng.random() < 0.5 else t for t in texts] + [None, "", "A" * 12, "NNACGTNACNACGTTGCA", texts[0]]
    got = unitigs(spark.createDataFrame([(t,) for t in texts], "bases string"), k).collect()
    expected = walked([t for t in texts if t], k)
    assert sorted(r.sequence for r in got) == sorted(expected)
    assert all(r.length == len(r.sequence) for r in got)


def test_closed_chains_and_palindromes(spark):
    rng = random.Random(5)
    ring = "".join(rng.choice("ACGT") for _ in range(300))
    half = "".join(rng.choice("ACGT") for _ in range(50))
    turned = revcomp("".join(rng.choice("ACGT") for _ in range(90)))
    # A ring read in three parts, one end that turns back into its own complement, and a ring of two such ends.
    texts = [(ring * 2)[a:a + 150] for a in (0, 110, 220)] + [half + revcomp(half)] + [(turned + revcomp(turned)) * 2]
    got = [r.sequence for r in unitigs(spark.createDataFrame([(t,) for t in texts], "bases string"), 21).collect()]
    assert sorted(got) == sorted(walked(texts, 21)) and len(got) == 3
    assert sorted(map(len, got)) == [100, 200, 320]


def test_sequences_are_cut_only_at_their_ends_and_branches(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("ACGT") for _ in range(40_000))
    # The second sequence differs from the first in one base and is read on the other strand.
    other = revcomp(text[:20_000] + "ACGT"["CGTA".index(text[20_000])] + text[20_001:])
    for k in (21, 41):
        got = cut_places(spark.createDataFrame([(1, text), (2, other)], "run_id long, run string"), k).collect()
        size = k - 1
        ends = {(run, at, None) for run in (1, 2) for at in (1, 40_001 - size)}
        branches = {(1, 20_001 - size, None), (1, 20_002, None), (2, 40_000 - 20_000 - size, None), (2, 20_001, None)}
        assert {tuple(r) for r in got} == ends | branches and len(got) == 8


@pytest.mark.parametrize("k", [33, 35, 71])
def test_unitigs_of_long_kmers(spark, k):
    rng = random.Random(k)
    genome = "".join(rng.choice("ACGT") for _ in range(600))
    texts = [genome[:400], revcomp(genome[300:]), genome[100:200] + genome[350:500]]
    got = unitigs(spark.createDataFrame([(t,) for t in texts], "bases string"), k).collect()
    assert sorted(r.sequence for r in got) == sorted(walked(texts, k))


def test_chains_are_followed_in_few_rounds(spark):
    n = 500
    links = spark.range(n).select(F.col("id").alias("before"), (F.col("id") + 1).alias("behind")).unionByName(
        spark.range(n, n + 7).select((F.col("id") + 100).alias("before"), (F.lit(n + 100) + (F.col("id") - n + 1) % 7).alias("behind"))
    )
    got = {r.node: (r.head, r.place, r.closed) for r in followed(links).collect()}
    assert got == {i: (0, i, False) for i in range(n + 1)} | {n + 100 + i: (n + 100, i, True) for i in range(7)}
