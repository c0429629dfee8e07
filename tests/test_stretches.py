"""k-mers brought together by shuffling stretches of sequence: the same k-mers, and far less to move."""

import random
import re

import pytest
from pyspark.sql import functions as F
from seqtally.operators import representatives
from seqtally.operators.layout import record_chunks
from seqtally.sources.storage import stored

TURN = str.maketrans("ACGT", "TGCA")


def made_up(spark, n=30, longest=400):
    letters = random.Random(5)
    seqs = ["".join(letters.choices("ACGTN", [30, 20, 20, 30, 1], k=letters.randrange(longest))) for _ in range(n)]
    seqs += [s[::-1].translate(TURN) for s in seqs[:10]] + ["A" * 300, "", "ACGT"]
    return seqs, spark.createDataFrame(list(enumerate(seqs)), "id long, bases string")


def test_near_identical_genomes_are_compared_by_their_kmers_in_common(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(representatives, "stored", lambda df: kept.append(df.count()) or stored(df))
    held = spark.range(3).select(F.col("id").alias("genome"), F.explode(F.sequence(F.lit(1), F.lit(500))).alias("kmer"))
    found = representatives.representatives(held, spark.range(3).toDF("genome")).collect()
    assert {tuple(r) for r in found} == {(0, 0, 1.0), (1, 0, 1.0), (2, 0, 1.0)}
    assert max(kept) <= 3
