"""Sliding k-length windows and exact k-mer counts.

Windows come from a look-ahead regular expression applied to each bounded
chunk: ``(?=([ACGT]{k}))`` matches at every start whose next k bases hold no
N, so dropping ambiguous windows costs nothing extra.  Positions, when asked
for, come from ``posexplode`` over every window followed by an N filter.

Counting is a hash aggregate: each task combines its own occurrences first,
so only partial counts are shuffled.  Canonical counts for small k fold the
as-written counts (at most 4^k rows) instead of canonicalising every
occurrence; for large k each occurrence is canonicalised before the single
aggregation, which saves a second large shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtally.functions.bases import canonical, reverse_complement

# Up to this k the as-written count table (at most 4^k rows) is small enough
# that folding it is cheaper than canonicalising every occurrence.
FOLD_MAX_K = 12

COUNTING_TYPES = ("non-canonical", "canonical", "both")


def clean_window_pattern(k: int) -> str:
    return f"(?=([ACGT]{{{k}}}))"


def any_window_pattern(k: int) -> str:
    return f"(?=(.{{{k}}}))"


def kmer_array(seq: Column | str, k: int) -> Column:
    """All N-free windows of length k of ``seq``, overlaps included, in order."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.regexp_extract_all(col, F.lit(clean_window_pattern(k)), 1)


def kmers(chunked: DataFrame, k: int, keep: Sequence[str] = ()) -> DataFrame:
    """One row per N-free window: keep..., kmer."""
    return chunked.select(*keep, F.explode(kmer_array("seq", k)).alias("kmer"))


def kmers_with_pos(chunked: DataFrame, k: int, keep: Sequence[str] = ()) -> DataFrame:
    """One row per N-free window with its 1-based start: keep..., pos, kmer."""
    windows = chunked.select(
        *keep, "start", F.posexplode(F.regexp_extract_all("seq", F.lit(any_window_pattern(k)), 1)).alias("i", "kmer")
    )
    return windows.where(~F.col("kmer").contains("N")).select(
        *keep, (F.col("start") + F.col("i") + 1).alias("pos"), "kmer"
    )


def count_non_canonical(occurrences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each k-mer as written: by..., kmer, count."""
    return occurrences.groupBy(*by, "kmer").agg(F.count(F.lit(1)).alias("count"))


def fold_to_canonical(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge as-written counts into canonical counts: by..., kmer, count.

    A k-mer and its reverse complement land on the same key; a k-mer equal to
    its reverse complement keeps its own count, so it is never doubled.
    """
    return counts.groupBy(*by, canonical("kmer").alias("kmer")).agg(F.sum("count").cast("long").alias("count"))


def count_canonical(occurrences: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per canonical k-mer: by..., kmer, count."""
    if k <= FOLD_MAX_K:
        return fold_to_canonical(count_non_canonical(occurrences, by), by)
    return occurrences.groupBy(*by, canonical("kmer").alias("kmer")).agg(F.count(F.lit(1)).alias("count"))


def count_by_type(occurrences: DataFrame, k: int, counting_type: str, by: Sequence[str] = ()) -> DataFrame:
    """by..., counting_type, kmer, count for 'canonical', 'non-canonical' or 'both'.

    'both' is one plan over one scan: for small k the as-written table is
    counted once and each of its rows is emitted under both keys (its own
    k-mer and its canonical form) before a final small aggregation; for large
    k a k-mer and its reverse complement are counted side by side in one row,
    which gives all their counts.
    """
    if counting_type not in COUNTING_TYPES:
        raise ValueError(f"counting type must be one of {COUNTING_TYPES}, got {counting_type!r}")
    by = list(by)
    if counting_type == "canonical":
        return count_canonical(occurrences, k, by).select(*by, F.lit("canonical").alias("counting_type"), "kmer", "count")
    if counting_type == "non-canonical":
        return count_non_canonical(occurrences, by).select(
            *by, F.lit("non-canonical").alias("counting_type"), "kmer", "count"
        )
    row = lambda t, kmer, count: F.struct(F.lit(t).alias("counting_type"), kmer.alias("kmer"), count.alias("count"))
    if k > FOLD_MAX_K:
        sides = occurrences.select(*by, canonical("kmer").alias("pair"), "kmer").groupBy(*by, "pair").agg(
            F.count(F.when(F.col("kmer") == F.col("pair"), 1)).alias("as_is"), F.count(F.when(F.col("kmer") != F.col("pair"), 1)).alias("turned")
        )
        pair, as_is, turned = F.col("pair"), F.col("as_is"), F.col("turned")
        rows = F.array(row("canonical", pair, as_is + turned), row("non-canonical", pair, as_is), row("non-canonical", reverse_complement("pair"), turned))
        return sides.select(*by, F.explode(rows).alias("x")).select(*by, "x.*").where("count > 0")
    rows = F.array(row("canonical", canonical("kmer"), F.col("count")), row("non-canonical", F.col("kmer"), F.col("count")))
    both = count_non_canonical(occurrences, by).select(*by, F.explode(rows).alias("x")).select(*by, "x.*")
    return both.groupBy(*by, "counting_type", "kmer").agg(F.sum("count").cast("long").alias("count"))


def rank_sorted(counts: DataFrame, prefix_len: int = 8) -> DataFrame:
    """Add pos = rank of each k-mer in ascending order, from 1, without a global window.

    k-mers are bucketed by their first ``prefix_len`` bases (at most 4^8
    buckets, a bounded table).  Bucket sizes give each bucket's offset; a
    window per bucket ranks inside it.  Returns pos, kmer, count ordered by pos.
    """
    bucketed = counts.withColumn("_b", F.substring("kmer", 1, prefix_len))
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    ranked = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("kmer")))
    return (
        ranked.join(F.broadcast(offsets), "_b")
        .select((F.col("_off") + F.col("_r")).cast("long").alias("pos"), "kmer", "count")
        .orderBy("pos")
    )
