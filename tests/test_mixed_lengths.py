"""Chunks that serve windows of several lengths, fresh reads of changed folders, and the command line."""

import os
import subprocess
import sys
from collections import Counter

import pytest

from seqtally.functions.bases import strip_line_end
from seqtally.operators import analyses
from seqtally.operators.layout import record_chunks
from seqtally.sources.fasta import read_fasta_lines

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("chunk", [8, 64])
def test_sweep_keeps_every_window_of_short_and_long_records(spark, chunk):
    seqs = ["ACGTA", "A", "", "ACGTTGCANNACGTACG" * 3, "ACGTACGTAC"[:chunk] * 2 + "ACG"]
    df = spark.createDataFrame(list(enumerate(seqs)), "record_id long, bases string")
    cut = record_chunks(df, ["record_id"], "bases", 12, chunk, shortest=1)
    got = {r.k: r for r in analyses.sweep(cut, range(1, 13), chunk).collect()}
    for k in range(1, 13):
        windows = Counter(s[i:i + k] for s in seqs for i in range(len(s) - k + 1) if "N" not in s[i:i + k])
        assert (got[k].windows, got[k].distinct_non_canonical) == (sum(windows.values()), len(windows))


def test_hits_of_queries_of_different_lengths(spark):
    df = spark.createDataFrame([(1, "GATTACA"), (2, "ACG")], "record_id long, bases string")
    cut = record_chunks(df, ["record_id"], "bases", 7, 16384, shortest=3)
    hits = {(r.record_id, r.pos, r.query) for r in analyses.positions_of(cut, ["GATTACA", "ACG"], 16384).collect() if r.strand == "+"}
    assert hits == {(1, 1, "GATTACA"), (2, 1, "ACG")}


def test_second_read_sees_new_files_and_nothing_stays_cached(spark, scratch_dir):
    for n in (1, 2):
        with open(f"{scratch_dir}/{n}.fa", "w") as f:
            f.write(">r\nACGT\n")
        assert read_fasta_lines(spark, scratch_dir).count() == 2 * n
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_one_carriage_return_is_dropped(spark):
    row = spark.createDataFrame([("AC\r\r",)], "x string").select(strip_line_end("x").alias("x")).first()
    assert row.x == "AC\r"


def test_command_line_writes_a_report(scratch_dir):
    with open(f"{scratch_dir}/in.fa", "w") as f:
        f.write(">r\nACGTACGT\n")
    command = [sys.executable, f"{REPOSITORY}/seqtally/cli.py", f"{scratch_dir}/in.fa", "--output", f"{scratch_dir}/report", "--k", "3"]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    subprocess.run(command, check=True, env=env, cwd=scratch_dir, timeout=240, capture_output=True)
    parts = [p for p in os.listdir(f"{scratch_dir}/report") if p.startswith("part-")]
    assert "(ACG, 2)" in "".join(open(f"{scratch_dir}/report/{p}").read() for p in parts)
