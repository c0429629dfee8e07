"""Analyses built on k-mer occurrences and count tables.

Inputs are occurrence tables (one row per window: keys..., kmer) or count
tables (keys..., kmer, count) produced by ``kmers``; everything here is a
plain composition of joins, aggregates and bounded windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtally.functions.bases import canonical, is_palindromic
from seqtally.operators.kmers import (
    any_window_pattern,
    count_non_canonical,
)
from seqtally.operators.numbers import longest_numbers

# Candidate ranking for top-N lists: each group is split into this many
# hash buckets, each bucket keeps its own top N, and only those candidates
# meet in the final per-group ranking.
TOP_BUCKETS = 64


def spectrum(counts: DataFrame) -> DataFrame:
    """How many k-mers occur exactly m times: multiplicity, kmers."""
    return counts.groupBy(F.col("count").alias("multiplicity")).agg(F.count(F.lit(1)).alias("kmers"))


def top_n(counts: DataFrame, group: str, n: int = 10, buckets: int = TOP_BUCKETS) -> DataFrame:
    """The n most frequent k-mers per group, ties by k-mer: group, rank, kmer, count.

    Two rounds keep every ranking window bounded: first inside hash buckets
    of k-mers (any bucket's top n contains its share of the group's top n),
    then over at most ``buckets * n`` candidates per group.
    """
    order = [F.col("count").desc(), F.col("kmer").asc()]
    salted = counts.withColumn("_bucket", F.pmod(F.xxhash64("kmer"), F.lit(buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    cands = first.where(F.col("_r") <= n).drop("_r", "_bucket")
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= n).select(group, F.col("rank").cast("int"), "kmer", "count")


def all_kmers(spark: SparkSession, k: int) -> DataFrame:
    """Every string of length k over A, C, G, T (4^k rows), derived from an id range."""
    digits = [
        F.substring(F.lit("ACGT"), (F.shiftright(F.col("id"), 2 * (k - 1 - j)).bitwiseAND(3) + 1).cast("int"), 1)
        for j in range(k)
    ]
    return spark.range(0, 4**k).select(F.concat(*digits).alias("kmer"))


def absent_kmers(spark: SparkSession, occurrences: DataFrame, k: int) -> DataFrame:
    """k-mers over A, C, G, T that are no window of the input: kmer."""
    present = occurrences.select("kmer").distinct()
    return all_kmers(spark, k).join(present, "kmer", "left_anti")


def strand_pairs(counts: DataFrame) -> DataFrame:
    """Split each canonical count between the k-mer and its reverse complement.

    ``counts`` holds as-written counts (kmer, count).  Output: kmer
    (canonical), forward, reverse (0 for self-complementary k-mers), total.
    """
    canon = canonical("kmer")
    tagged = counts.select(canon.alias("c"), (F.col("kmer") == canon).alias("fwd"), "count")
    out = tagged.groupBy(F.col("c").alias("kmer")).agg(
        F.sum(F.when(F.col("fwd"), F.col("count")).otherwise(0)).cast("long").alias("forward"),
        F.sum(F.when(~F.col("fwd"), F.col("count")).otherwise(0)).cast("long").alias("reverse"),
    )
    return out.withColumn("total", F.col("forward") + F.col("reverse"))


def palindromic_counts(occurrences: DataFrame, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Counts of k-mers equal to their own reverse complement, per group."""
    return count_non_canonical(occurrences.where(is_palindromic("kmer")), list(by))


def sweep(record_chunks_max: DataFrame, ks: Sequence[int], chunk: int) -> DataFrame:
    """For each k: windows, distinct as-written and distinct canonical k-mers.

    ``record_chunks_max`` are chunks cut with the largest k; each window start lies in
    the first ``chunk`` positions of one chunk.  Windows are formed once: at every
    start the longest that holds no N.  A shorter k-mer is the first part of these,
    so its counts come from the table of distinct longest ones, which has
    at most 4^k rows for each k whatever the input.
    """
    ks = list(ks)
    counts = longest_numbers(record_chunks_max, max(ks), chunk).groupBy("size", "number", "turned").agg(F.count("*").alias("count"))
    parts = counts.select("*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).where("size >= k")
    # The first k bases of a k-mer are the last k of its reverse complement.
    number = F.call_function("shiftright", "number", 2 * (F.col("size") - F.col("k")))
    turned = F.col("turned").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), 2 * F.col("k")) - 1)
    written = parts.select("k", number.alias("number"), turned.alias("turned"), "count")
    pairs = written.groupBy("k", F.least("number", "turned").alias("pair")).agg(
        F.sum("count").alias("count"), F.max((F.col("number") <= F.col("turned")).cast("int")).alias("as_is"), F.max((F.col("number") > F.col("turned")).cast("int")).alias("other")
    )
    found = pairs.groupBy("k").agg(
        F.sum("count").alias("windows"), F.sum(F.col("as_is") + F.col("other")).alias("distinct_non_canonical"), F.count("*").alias("distinct_canonical")
    )
    base = record_chunks_max.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    numbers = ["windows", "distinct_non_canonical", "distinct_canonical"]
    return base.join(found, "k", "left").select("k", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers])


def positions_of(chunked: DataFrame, queries: Sequence[str], chunk: int, key: str = "record_id") -> DataFrame:
    """Every hit of the query k-mers on either strand: key, pos, query, strand.

    ``chunked`` must be cut with k = the longest query; a chunk owns the
    window starts in its first ``chunk`` positions.  The query list is an
    argument, so the table of patterns has a known, small size and is
    broadcast.
    """
    spark = chunked.sparkSession
    rows = []
    for q in dict.fromkeys(x.upper() for x in queries):
        rc = q[::-1].translate(str.maketrans("ACGT", "TGCA"))
        rows.append((q, q, "+"))
        if rc != q:
            rows.append((rc, q, "-"))
    pats = spark.createDataFrame(rows, "pattern string, query string, strand string")
    hits = []
    for length in sorted({len(p) for p, _, _ in rows}):
        wins = chunked.select(
            key,
            "start",
            F.posexplode(F.regexp_extract_all("seq", F.lit(any_window_pattern(length)), 1)).alias("i", "pattern"),
        ).where(F.col("i") < chunk)
        wanted = [p for p, _, _ in rows if len(p) == length]
        wins = wins.where(F.col("pattern").isin(wanted))
        hits.append(
            wins.join(F.broadcast(pats), "pattern").select(
                key, (F.col("start") + F.col("i") + 1).cast("long").alias("pos"), "query", "strand"
            )
        )
    out = hits[0]
    for h in hits[1:]:
        out = out.unionByName(h)
    return out


def duplicate_groups(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Records whose canonical sequence equals another's: key, group_id, group_size.

    Groups are keyed by a SHA-256 digest of the canonical sequence plus its
    length, so only fixed-size keys are shuffled; group sizes and smallest ids
    are aggregates, never collected lists.
    """
    keyed = records.where(F.length("bases") > 0).select(
        key, F.sha2(canonical("bases"), 256).alias("_h"), F.length("bases").alias("_n")
    )
    groups = keyed.groupBy("_h", "_n").agg(
        F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return keyed.join(groups, ["_h", "_n"]).select(key, "group_id", F.col("group_size").cast("long"))


def cosine_pairs(profiles: DataFrame, dims: int, blocks: int = 8) -> DataFrame:
    """Cosine similarity of every pair of files from (file_id, idx, value) profiles.

    Each file becomes one dense unit vector of ``dims`` entries.  Files are
    spread over ``blocks`` hash blocks; each pair of blocks meets once in an
    equi-join, which produces exactly the file pairs asked for and nothing
    more.
    """
    norm = profiles.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("idx", "value"))).alias("m"))
    vec = norm.select(
        "file_id",
        F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0))).alias("v"),
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    vec = vec.select("file_id", F.transform("v", lambda x: x / length).alias("v"), F.pmod(F.xxhash64("file_id"), F.lit(blocks)).alias("blk"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vec.select(F.col("file_id").alias("file_a"), F.col("v").alias("va"), F.col("blk").alias("ba"), grid.alias("bb"))
    right = vec.select(F.col("file_id").alias("file_b"), F.col("v").alias("vb"), F.col("blk").alias("bb"), grid.alias("ba"))
    pairs = left.join(right, ["ba", "bb"]).where(F.col("file_a") < F.col("file_b"))
    dot = F.aggregate(F.arrays_zip("va", "vb"), F.lit(0.0), lambda a, z: a + z["va"] * z["vb"])
    return pairs.select("file_a", "file_b", F.least(F.greatest(dot, F.lit(0.0)), F.lit(1.0)).alias("cosine"))


def kmer_index(c) -> F.Column:
    """Base-4 number of an A/C/G/T k-mer (A=0, C=1, G=2, T=3)."""
    return F.conv(F.translate(c, "ACGT", "0123"), 4, 10).cast("long")

