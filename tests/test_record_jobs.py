"""Record-table jobs against plain-Python statements of their rules."""

import math
from collections import Counter

import pandas as pd
import pytest

from seqtally.plans import record_jobs as RJ
from tests.brute import canon, norm, revcomp, windows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    raw = pd.read_parquet(f"{d}/seq_records.parquet").drop_duplicates(subset=["record_id"])
    raw = raw.sort_values(["loaded_at", "record_id"]).groupby(["file_id", "record_no"]).tail(1)
    cur = {int(r.record_id): (int(r.file_id), None if r.seq is None else norm(r.seq), r.seq) for r in raw.itertuples()}
    return spark, d, cur


def test_current_and_normalize(ctx):
    spark, d, cur = ctx
    got = {r.record_id: r.bases for r in RJ.normalize_bases(spark, d).collect()}
    assert got == {rid: b for rid, (_, b, _) in cur.items()}
    rc = {r.record_id: r.revcomp for r in RJ.reverse_complement_job(spark, d).collect()}
    assert rc == {rid: (None if b is None else revcomp(b)) for rid, (_, b, _) in cur.items()}


def test_kmers_per_record_and_accounting(ctx):
    spark, d, cur = ctx
    got = sorted((r.record_id, r.pos, r.kmer) for r in RJ.kmers_per_record(spark, d, 5).collect())
    want = sorted(
        (rid, i + 1, b[i:i + 5]) for rid, (_, b, _) in cur.items() if b for i in range(len(b) - 4) if "N" not in b[i:i + 5]
    )
    assert got == want
    acc = {r.record_id: (r.windows, r.kept, r.dropped) for r in RJ.drop_ambiguous_kmers(spark, d, 5).collect()}
    for rid, (_, b, _) in cur.items():
        n = len(b) if b else 0
        w = max(0, n - 4)
        kept = len(windows(b, 5)) if b else 0
        assert acc[rid] == (w, kept, w - kept)


def test_counts_spectrum_sorted(ctx):
    spark, d, cur = ctx
    c = Counter(canon(w) for _, b, _ in cur.values() if b for w in windows(b, 5))
    got = {r.kmer: r["count"] for r in RJ.sorted_counts(spark, d, 5).collect()}
    assert got == dict(c)
    ranked = RJ.sorted_counts(spark, d, 5).collect()
    assert [r.kmer for r in ranked] == sorted(c)
    spec = {r.multiplicity: r.kmers for r in RJ.kmer_spectrum(spark, d, 5).collect()}
    assert spec == dict(Counter(c.values()))


def test_gc_runs_split(ctx):
    spark, d, cur = ctx
    gc = {r.record_id: (r.acgt, r.gc) for r in RJ.gc_content_per_record(spark, d).collect()}
    for rid, (_, b, _) in cur.items():
        b = b or ""
        assert gc[rid] == (sum(ch != "N" for ch in b), sum(ch in "CG" for ch in b))
    runs = sorted((r.record_id, r.start, r.length) for r in RJ.ambiguous_runs(spark, d).collect())
    want = []
    for rid, (_, b, _) in cur.items():
        i = 0
        b = b or ""
        while i < len(b):
            if b[i] == "N":
                j = i
                while j < len(b) and b[j] == "N":
                    j += 1
                want.append((rid, i + 1, j - i))
                i = j
            else:
                i += 1
    assert runs == sorted(want)
    n_rows = RJ.split_bases_job(spark, d).count()
    assert n_rows == sum(len(b) for _, b, _ in cur.values() if b)


def test_top_palindromes_positions_duplicates(ctx):
    spark, d, cur = ctx
    per_file = {}
    for f, b, _ in cur.values():
        if b:
            per_file.setdefault(f, Counter()).update(windows(b, 8))
    top = {(r.file_id, r.rank): (r.kmer, r["count"]) for r in RJ.top_kmers(spark, d).collect()}
    for f, c in per_file.items():
        best = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for i, kv in enumerate(best, start=1):
            assert top[(f, i)] == kv
    pal = {(r.file_id, r.kmer): r["count"] for r in RJ.palindromic_kmer_counts(spark, d).collect()}
    want = Counter()
    for f, b, _ in cur.values():
        for w in windows(b or "", 6):
            if w == revcomp(w):
                want[(f, w)] += 1
    assert pal == dict(want)
    hits = sorted(tuple(r) for r in RJ.kmer_positions(spark, d).collect())
    exp = []
    for rid, (_, b, _) in cur.items():
        for q in RJ.DEFAULT_QUERIES:
            for i in range(len(b or "") - len(q) + 1):
                if b[i:i + len(q)] == q:
                    exp.append((rid, i + 1, q, "+"))
                if revcomp(q) != q and b[i:i + len(q)] == revcomp(q):
                    exp.append((rid, i + 1, q, "-"))
    assert hits == sorted(exp)
    groups = {}
    for rid, (_, b, _) in cur.items():
        if b:
            groups.setdefault(canon(b), []).append(rid)
    want_d = {rid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for rid in g}
    assert {r.record_id: (r.group_id, r.group_size) for r in RJ.duplicate_sequences(spark, d).collect()} == want_d


def test_sweep_and_similarity(ctx):
    spark, d, cur = ctx
    sweep = {r.k: (r.windows, r.distinct_non_canonical, r.distinct_canonical) for r in RJ.kmer_count_sweep(spark, d, 6).collect()}
    for k in range(1, 7):
        ws = [w for _, b, _ in cur.values() if b for w in windows(b, k)]
        assert sweep[k] == (len(ws), len(set(ws)), len({canon(w) for w in ws}))
    prof = {}
    for f, b, _ in cur.values():
        for w in windows(b or "", 4):
            prof.setdefault(f, Counter())[canon(w)] += 1
    got = {(r.file_a, r.file_b): r.cosine for r in RJ.kmer_profile_similarity(spark, d).collect()}
    fs = sorted(prof)
    for i, a in enumerate(fs):
        for b in fs[i + 1:]:
            dot = sum(prof[a][x] * prof[b].get(x, 0) for x in prof[a])
            cos = dot / math.sqrt(sum(v * v for v in prof[a].values()) * sum(v * v for v in prof[b].values()))
            assert got[(a, b)] == pytest.approx(cos, abs=1e-9)


def test_sketches_within_bounds(ctx):
    spark, d, cur = ctx
    exact = {}
    for f, b, _ in cur.values():
        exact.setdefault(f, set()).update(canon(w) for w in windows(b or "", 21))
    for r in RJ.approx_distinct_kmers(spark, d).collect():
        assert abs(r.approx_distinct - len(exact[r.file_id])) <= 0.05 * len(exact[r.file_id])
    c = Counter(canon(w) for _, b, _ in cur.values() for w in windows(b or "", 11))
    total = sum(c.values())
    est = {r.kmer: r.est_count for r in RJ.approx_kmer_counts(spark, d).collect()}
    assert set(est) == set(c)
    assert all(est[k] >= v for k, v in c.items())
    assert sum(est[k] - v <= 0.0001 * total for k, v in c.items()) >= 0.99 * len(c)
    nc = Counter(w for _, b, _ in cur.values() for w in windows(b or "", 12))
    w_all = sum(nc.values())
    hh = {r.kmer: r.est_count for r in RJ.heavy_hitter_kmers(spark, d).collect()}
    for kmer, v in nc.items():
        if v >= 0.0001 * w_all:
            assert kmer in hh
    for kmer, e in hh.items():
        assert nc[kmer] >= 0.00005 * w_all
        assert nc[kmer] - 0.00005 * w_all <= e <= nc[kmer]


def test_jaccard_estimates(ctx):
    spark, d, cur = ctx
    sets = {}
    for f, b, _ in cur.values():
        for w in windows(b or "", 16):
            sets.setdefault(f, set()).add(canon(w))
    got = {(r.file_a, r.file_b): r.jaccard for r in RJ.approx_file_similarity(spark, d).collect()}
    fs = sorted(sets)
    assert set(got) == {(a, b) for i, a in enumerate(fs) for b in fs[i + 1:]}
    for (a, b), est in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(est - exact) <= 0.05


def test_smallest_distinct_k(ctx):
    spark, d, cur = ctx
    texts = {}
    for f, b, _ in cur.values():
        if any(c != "N" for c in b or ""):
            texts.setdefault(f, []).append(b)
    expected = {}
    for f, seqs in texts.items():
        found = ([w for b in seqs for w in windows(b, k)] for k in range(1, 33))
        expected[f] = next((k for k, w in enumerate(found, 1) if w and len(set(w)) >= 0.8 * len(w)), None)
    assert {r.file_id: r.k for r in RJ.min_distinct_k(spark, d).collect()} == expected


def test_smallest_distinct_k_skips_what_cannot_be_distinct(ctx, monkeypatch):
    spark, d, cur = ctx
    tried = []
    cut = RJ.record_chunks
    monkeypatch.setattr(RJ, "record_chunks", lambda records, keys, seq, k: tried.append(k) or cut(records, keys, seq, k))
    RJ.min_distinct_k(spark, d).collect()
    sizes = {}
    for f, b, _ in cur.values():
        sizes[f] = sizes.get(f, 0) + len(b or "")
    assert tried == sorted(set(tried))
    assert 1 not in tried or any(0.8 * n <= 4 for n in sizes.values())
