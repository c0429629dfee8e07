"""Counts of files that arrive in pieces equal those of the whole files, wherever batches end and also after a stop."""

import os
import random
from collections import Counter, defaultdict

import pytest

from seqtally.streaming.sequences import LINE_SCHEMA, count_arrivals, live_counts, start_live_counts
from tests.brute import canon, file_units, windows


def whole(rows, k):
    lines, found = defaultdict(list), Counter()
    for f, n, line in rows:
        lines[f].append((f, n, line))
    for f, own in lines.items():
        for unit in file_units(own, "record"):
            found.update((f, canon(w)) for w in windows(unit, k))
    return dict(found)


def got(spark, counts):
    return {(r.file_id, r.kmer): r["count"] for r in live_counts(spark, counts).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_pieces_give_the_counts_of_the_whole(spark, scratch_dir, seed):
    rng = random.Random(seed)
    # Made-up files of very short lines, so that windows run over several lines and batches.
    rows = [(f, 2 * n, rng.choice([">x", ";c", " ", "", "A", "cg", "GATN", "TTACA", "ac\r"])) for f in range(3) for n in range(60)]
    counts, ends = f"{scratch_dir}/counts", f"{scratch_dir}/ends"
    # A first write that was stopped leaves a folder without data.
    os.makedirs(f"{counts}/batch=0/_temporary")
    os.makedirs(f"{ends}/batch=0/_temporary")
    arrived, at = [], dict.fromkeys(range(3), 0)
    for batch in range(6):
        new = []
        for f in at:
            step = rng.randint(0, 20) if batch < 5 else 60
            new += [r for r in rows if r[0] == f][at[f]:at[f] + step]
            at[f] += step
        # Some lines come again, in their own batch or a later one.
        df = spark.createDataFrame(new + rng.sample(new + arrived, min(5, len(new + arrived))), LINE_SCHEMA)
        arrived += new
        for _ in range(1 + (batch == 2)):
            count_arrivals(df, counts, ends, batch, 4)
        if batch in (2, 5):
            assert got(spark, counts) == whole(arrived, 4)
    assert len(arrived) == len(rows)


def test_stream_goes_on_after_a_stop(spark, data_root, scratch_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.001/fasta_lines.parquet")
    last = rows.agg({"line_no": "max"}).first()[0]
    where = [f"{scratch_dir}/{name}" for name in ("landing", "counts", "ends", "checkpoint")]
    for low, high in ((0, last // 3), (last // 3, last)):
        rows.where(f"line_no > {low} and line_no <= {high}" if low else f"line_no <= {high}").coalesce(1).write.mode("append").parquet(where[0])
        start_live_counts(spark, *where).awaitTermination()
    assert got(spark, where[1]) == whole([tuple(r) for r in rows.select("file_id", "line_no", "line").collect()], 5)
