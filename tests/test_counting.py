import random
from collections import Counter

import pytest

from seqtally.operators import kmers, layout as L, prefix
from tests.brute import canon, count, file_units


def lines_df(spark, text_by_file):
    rows = []
    for f, text in text_by_file.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((f, i, line))
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


# Edge cases: (file text, k, options, expected counts).
CASES = [
    (">a\nAC\n>b\nGT\n", 2, {}, {"AC": 1, "CG": 1, "GT": 1}),
    (">a\nAC\n>b\nGT\n", 2, {"scope": "record"}, {"AC": 1, "GT": 1}),
    (">a\nAC-GT\n", 2, {}, {"AC": 1, "GT": 1}),
    (">a\nAC-GT;cat\n", 2, {"scope": "record", "clean": True}, {"AC": 1, "CG": 1, "GT": 1}),
    (">a\nAC\n", 3, {}, {}),
    (">a\nAC\n\nGT\n", 3, {}, {"ACG": 1, "CGT": 1}),
    (">a\nACG\n>cat", 3, {}, {"ACG": 1}),
    (">cat>b\nACG\n", 3, {"scope": "record", "clean": True}, {"ACG": 1}),
    (">a;b\nACG\nT\n", 3, {"scope": "record", "clean": True}, {"ACG": 1, "CGT": 1}),
    ("ACG\nT\n", 3, {"scope": "record", "clean": True}, {"ACG": 1, "CGT": 1}),
    (">a\nA\n>b\nC\n>c\nG\n>d\nT\n", 4, {}, {"ACGT": 1}),
    (">a\nACGT\n", 4, {"counting_type": "canonical"}, {"ACGT": 1}),
    (">a\nAAAAA\n", 3, {}, {"AAA": 3}),
    (">a\nAACGT\n", 1, {"counting_type": "canonical"}, {"A": 3, "C": 2}),
    (">a\nacguacg\n", 3, {}, {"ACG": 2}),
    (">a\r\nAC\r\nGT\r\n", 3, {}, {"ACG": 1, "CGT": 1}),
    (">a\nNNNN\n", 2, {}, {}),
    ("", 3, {}, {}),
    (">x\nATATCGA", 3, {}, {"ATA": 1, "ATC": 1, "CGA": 1, "TAT": 1, "TCG": 1}),
    (">x\nATATCGA", 3, {"counting_type": "canonical"}, {"ATA": 2, "ATC": 1, "CGA": 2}),
]


def _random_fasta(rng, n_lines):
    out = []
    for _ in range(n_lines):
        r = rng.random()
        if r < 0.08:
            out.append(">rec" + str(rng.randint(0, 99)))
        elif r < 0.11:
            out.append(";comment")
        elif r < 0.13:
            out.append(rng.choice(["", "  ", "\t"]))
        else:
            width = rng.choice([1, 2, 3, 7, 20])
            out.append("".join(rng.choice("ACGTacgtN-") for _ in range(width)) + ("\r" if rng.random() < 0.05 else ""))
    return "\n".join(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force_with_tiny_chunks_and_blocks(spark, seed, monkeypatch):
    """Small chunk, block and fan-out sizes force every seam and prefix level."""
    rng = random.Random(seed)
    files = {f: _random_fasta(rng, rng.randint(30, 120)) for f in range(1, 4)}
    rows = [(f, i, line) for f, t in files.items() for i, line in enumerate(t.split("\n"), start=1)]
    rows += rows[:15]  # delivered twice
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    monkeypatch.setattr(prefix, "FAN_OUT", 2)
    for scope in ("continuous", "record"):
        for k in (1, 3, 5):
            placed = L.layout(df, block_lines=4)
            occ = kmers.kmers(L.chunks(placed, k, scope, chunk=5), k)
            for ctype in ("non-canonical", "canonical"):
                got = {r.kmer: r["count"] for r in kmers.count_by_type(occ, k, ctype).collect()}
                assert got == count(file_units(rows, scope), k, ctype), (scope, k, ctype)


def test_positions_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    text = _random_fasta(rng, 80)
    rows = [(1, i, line) for i, line in enumerate(text.split("\n"), start=1)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    monkeypatch.setattr(prefix, "FAN_OUT", 2)
    got = sorted((r.pos, r.kmer) for r in kmers.kmers_with_pos(L.chunks(L.layout(df, block_lines=3), 4, chunk=6), 4).collect())
    seq = file_units(rows, "continuous")[0]
    want = sorted((i + 1, seq[i:i + 4]) for i in range(len(seq) - 3) if "N" not in seq[i:i + 4])
    assert got == want


def test_both_reads_once_and_has_no_python(spark):
    df = lines_df(spark, {1: ">a\nACGTTGCA\nGGCC"})
    plan = kmers.count_by_type(kmers.kmers(L.chunks(L.layout(df), 3, "record"), 3), 3, "both")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text
    counts = {(r.counting_type, r.kmer): r["count"] for r in plan.collect()}
    assert sum(v for (t, _), v in counts.items() if t == "canonical") == sum(
        v for (t, _), v in counts.items() if t == "non-canonical"
    )


def test_rank_sorted_is_dense_and_ordered(spark):
    rows = [("".join(random.Random(i).choice("ACGT") for _ in range(9)), i + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "kmer string, count long").dropDuplicates(["kmer"])
    out = kmers.rank_sorted(df).collect()
    assert [r.pos for r in out] == list(range(1, len(out) + 1))
    assert [r.kmer for r in out] == sorted(r.kmer for r in out)


def test_both_strands_of_long_kmers_are_counted_in_one_row(spark):
    texts = ["ACGTACGTACGTAC", "GTACGTACGTACGT", "GTACGTACGTACGT", "AAAAAAATTTTTTT", "CCCCCCCCCCCCCC"]
    counts = kmers.count_by_type(spark.createDataFrame([(w,) for w in texts], "kmer string"), 14, "both")
    expected = Counter(("non-canonical", w) for w in texts) + Counter(("canonical", canon(w)) for w in texts)
    assert {(r.counting_type, r.kmer): r["count"] for r in counts.collect()} == expected
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
