"""FASTA-table jobs against plain-Python statements of their rules, on real and odd tables."""

import re
from collections import Counter

import pandas as pd
import pytest

from seqtally.plans import fasta_jobs as FJ
from tests.brute import count, file_units, norm

KINDS = ("header", "comment", "blank", "sequence")


def kind(line):
    if line.startswith(">"):
        return "header"
    if line.startswith(";"):
        return "comment"
    if re.fullmatch(r"\s*", line):
        return "blank"
    return "sequence"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    df = pd.read_parquet(f"{d}/fasta_lines.parquet")
    rows = list(df.itertuples(index=False, name=None))
    files = {}
    for f, n, line in sorted(set(rows)):
        files.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    return spark, d, rows, files


def records_of(lines):
    recs, no = {}, 0
    for n, line in lines:
        if line.startswith(">"):
            no += 1
            recs[no] = {"header": line[1:], "seq": [], "body": []}
        else:
            recs.setdefault(no, {"header": None, "seq": [], "body": []})
            recs[no]["body"].append(line)
            if kind(line) == "sequence":
                recs[no]["seq"].append(line)
    return recs


def test_counts_match(ctx):
    spark, d, rows, _ = ctx
    assert {r.kmer: r["count"] for r in FJ.count_non_canonical(spark, d).collect()} == count(
        file_units(rows, "continuous"), 5, "non-canonical"
    )
    assert {r.kmer: r["count"] for r in FJ.count_canonical(spark, d).collect()} == count(
        file_units(rows, "continuous"), 5, "canonical"
    )
    both = {(r.counting_type, r.kmer): r["count"] for r in FJ.count_both(spark, d).collect()}
    units = file_units(rows, "record")
    want = {("canonical", k): v for k, v in count(units, 5, "canonical").items()}
    want.update({("non-canonical", k): v for k, v in count(units, 5, "non-canonical").items()})
    assert both == want
    cont, rec = count(file_units(rows, "continuous"), 5, "x"), count(units, 5, "x")
    diff = {k: v - rec.get(k, 0) for k, v in cont.items() if v - rec.get(k, 0) > 0}
    assert {r.kmer: r["count"] for r in FJ.cross_record_kmers(spark, d).collect()} == diff
    for r in FJ.count_invariants(spark, d).collect():
        assert r.ok and r.windows == r.non_canonical_total == r.canonical_total


def test_records_clean_assemble(ctx):
    spark, d, _, files = ctx
    asm = {(r.file_id, r.record_no): r.seq for r in FJ.assemble_sequences(spark, d).collect()}
    clean = {(r.file_id, r.record_no): r.seq for r in FJ.clean_records(spark, d).collect()}
    want_asm, want_clean = {}, {}
    for f, lines in files.items():
        for no, rec in records_of(lines).items():
            if rec["seq"]:
                want_asm[(f, no)] = "".join(rec["seq"])
            text = "".join(re.sub(r";.*", "", x, flags=re.S) for x in rec["body"])
            want_clean[(f, no)] = re.sub(r"[^A-Za-z0-9]", "", text)
    assert asm == want_asm
    assert clean == want_clean
    nonempty = {k for k, v in want_clean.items() if v}
    assert {(r.file_id, r.record_no) for r in FJ.drop_empty_records(spark, d).collect()} == nonempty


def test_composition_and_bins(ctx):
    spark, d, _, files = ctx
    comp = {(r.file_id, r.base): r["count"] for r in FJ.base_composition(spark, d).collect()}
    bins = {(r.file_id, r.bin_start): (r.acgt, r.gc, r.n_count) for r in FJ.gc_windows(spark, d).collect()}
    want_c, want_b = {}, {}
    for f, lines in files.items():
        seq = "".join(norm(x) for _, x in lines if kind(x) == "sequence")
        for b, v in Counter(seq).items():
            want_c[(f, b)] = v
        for s in range(0, len(seq), 10_000):
            p = seq[s:s + 10_000]
            want_b[(f, s + 1)] = (sum(c != "N" for c in p), sum(c in "CG" for c in p), p.count("N"))
    assert comp == want_c
    assert bins == want_b


def test_summary_and_issues(ctx):
    spark, d, rows, files = ctx
    summ = {r.file_id: r for r in FJ.fasta_file_summary(spark, d).collect()}
    raw_count = Counter(f for f, _, _ in rows)
    distinct_raw = {}
    for f, n, line in set(rows):
        distinct_raw[(f, n)] = line
    for f, lines in files.items():
        s = summ[f]
        kinds = Counter(kind(x) for _, x in lines)
        seq = [x for _, x in lines if kind(x) == "sequence"]
        assert (s.lines, s.repeated_rows) == (len(lines), raw_count[f] - len(lines))
        assert (s.headers, s.comments, s.blank, s.sequence_lines) == tuple(kinds[k] for k in KINDS)
        assert s.crlf_lines == sum(v.endswith("\r") for (ff, _), v in distinct_raw.items() if ff == f)
        assert s.sequence_chars == sum(len(x) for x in seq)
        assert s.n_bases == sum(sum(c not in "ACGTacgt" for c in x) for x in seq)
        assert s.longest_line == max(len(x) for _, x in lines)
    issues = {(r.file_id, r.line_no, r.issue) for r in FJ.fasta_line_issues(spark, d).collect()}
    copies = Counter((f, n) for f, n, _ in rows)
    want = set()
    for f, lines in files.items():
        seen_header = False
        for i, (n, x) in enumerate(lines):
            if copies[(f, n)] > 1:
                want.add((f, n, "repeated_row"))
            if distinct_raw[(f, n)].endswith("\r"):
                want.add((f, n, "crlf"))
            k = kind(x)
            if k == "blank":
                want.add((f, n, "blank"))
            if k == "header":
                seen_header = True
                if ">" in x[1:]:
                    want.add((f, n, "header_with_gt"))
                nxt = [kind(y) for _, y in lines[i + 1:]]
                has_seq = False
                for kk in nxt:
                    if kk == "header":
                        break
                    if kk == "sequence":
                        has_seq = True
                        break
                if not has_seq:
                    want.add((f, n, "empty_record"))
            if k == "sequence":
                if not seen_header:
                    want.add((f, n, "before_header"))
                if re.search(r"[^ACGTUNRYKMSWBDHVacgtunrykmswbdhv]", x):
                    want.add((f, n, "bad_character"))
    assert issues == want
