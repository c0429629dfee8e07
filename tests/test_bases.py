from hypothesis import given, settings
from hypothesis import strategies as st

from seqtally.functions.bases import canonical, is_palindromic, line_kind, normalize_bases, reverse_complement, strict_clean
from tests.brute import canon, norm, revcomp


def test_normalize_and_complement(spark):
    # Made-up sequences: mixed case, RNA U, IUPAC codes, junk and a non-ASCII letter.
    rows = [("acgtACGT",), ("uRYn-*",), ("ẗa",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(
        normalize_bases("s").alias("n"),
        reverse_complement(normalize_bases("s")).alias("rc"),
        canonical(normalize_bases("s")).alias("c"),
    ).collect()
    assert [r.n for r in out] == ["ACGTACGT", "NNNNNN", "NA", "", None]
    assert out[0].rc == "ACGTACGT"
    assert out[2].rc == "TN"
    assert out[4].c is None


def test_reverse_complement_of_ambiguous():
    assert revcomp("ANC") == "GNT"


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="ACGTNacgtx", min_size=0, max_size=30))
def test_laws_against_python(spark, s):
    r = spark.createDataFrame([(s,)], "s string").select(
        normalize_bases("s").alias("n"),
        reverse_complement(reverse_complement(normalize_bases("s"))).alias("twice"),
        canonical(normalize_bases("s")).alias("c"),
        canonical(canonical(normalize_bases("s"))).alias("cc"),
        is_palindromic(normalize_bases("s")).alias("p"),
    ).first()
    assert r.n == norm(s)
    assert r.twice == r.n
    assert r.c == canon(norm(s)) == r.cc
    assert r.p == (norm(s) == revcomp(norm(s)))


def test_line_kinds_and_strict_clean(spark):
    rows = [(">h",), (";c",), ("   ",), ("",), (" ;x",), ("AC-GT;cat",)]
    out = spark.createDataFrame(rows, "l string").select(line_kind("l").alias("k"), strict_clean("l").alias("c")).collect()
    assert [r.k for r in out] == ["header", "comment", "blank", "blank", "sequence", "sequence"]
    assert out[5].c == "ACGT"
