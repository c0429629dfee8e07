"""Jobs over a table of sequence records (seq_records).

Records are versioned; unless stated otherwise a job works on the current
version of each (file_id, record_no).  Long sequences are cut into bounded,
overlapping chunks before any window is generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtally.functions.bases import canonical, reverse_complement, split_bases
from seqtally.operators import analyses, composition, kmers, sketches
from seqtally.operators.layout import CHUNK, record_chunks
from seqtally.operators.numbers import task_counts
from seqtally.operators.stretches import SEED, dealt_kmers
from seqtally.plans.tables import split_records
from seqtally.sources.records import current_records, with_bases
from seqtally.sources.storage import shared_folder, stored

DEFAULT_QUERIES = ("GAATTC", "GGATCC", "ACGTTG")


def seq_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/seq_records.parquet")


def genome_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/genome_files.parquet")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with their normalised ``bases``; headers and times stay unread."""
    needed = seq_records(spark, data_dir).select("record_id", "file_id", "record_no", "seq", "loaded_at")
    return with_bases(current_records(needed))


def occurrences(spark: SparkSession, data_dir: str, k: int, keep: Sequence[str] = ("record_id", "file_id")) -> DataFrame:
    """Every N-free window inside current records: keep..., kmer."""
    chunked = record_chunks(current(spark, data_dir), list(keep), "bases", k)
    return kmers.kmers(chunked, k, list(keep))


def normalize_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("record_id", "bases")


def reverse_complement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("record_id", reverse_complement("bases").alias("revcomp"))


def canonical_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("record_id", canonical("bases").alias("canonical"))


def split_bases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per base: record_id, pos, base.  Records are cut into chunks first,
    so no array ever holds more than one chunk of bases."""
    pieces = record_chunks(current(spark, data_dir), ["record_id"], "bases", 1)
    return pieces.select("record_id", "start", F.posexplode(split_bases("seq")).alias("i", "base")).select(
        "record_id", (F.col("start") + F.col("i") + 1).cast("long").alias("pos"), "base"
    )


def kmers_per_record(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    chunked = record_chunks(current(spark, data_dir), ["record_id"], "bases", k)
    return kmers.kmers_with_pos(chunked, k, ["record_id"])


def drop_ambiguous_kmers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return composition.window_accounting(current(spark, data_dir), k)


def sorted_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    # Ranking reads the counts twice; the windows are formed once.
    return kmers.rank_sorted(stored(kmers.count_canonical(occurrences(spark, data_dir, k, ()), k)))


def kmer_counts_per_record(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    return kmers.count_canonical(occurrences(spark, data_dir, k, ["record_id"]), k, ["record_id"])


def kmer_counts_per_organism(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Counted per file first, then joined to the small file catalogue and merged."""
    per_file = kmers.count_canonical(occurrences(spark, data_dir, k, ["file_id"]), k, ["file_id"])
    files = genome_files(spark, data_dir).select("file_id", "organism")
    joined = per_file.join(files, "file_id")
    return joined.groupBy("organism", "kmer").agg(F.sum("count").cast("long").alias("count"))


def kmer_spectrum(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analyses.spectrum(kmers.count_canonical(occurrences(spark, data_dir, k, ()), k))


def gc_content_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return composition.gc_content(current(spark, data_dir))


def ambiguous_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return composition.ambiguous_runs(current(spark, data_dir))


def kmer_count_sweep(spark: SparkSession, data_dir: str, k_max: int = 12) -> DataFrame:
    # Cut once with the largest k so that every k's windows fit in a chunk.
    chunked = record_chunks(current(spark, data_dir), ["record_id"], "bases", k_max, shortest=1)
    return analyses.sweep(chunked, range(1, k_max + 1), CHUNK)


def top_kmers(spark: SparkSession, data_dir: str, k: int = 8, n: int = 10) -> DataFrame:
    counts = kmers.count_non_canonical(occurrences(spark, data_dir, k, ["file_id"]), ["file_id"])
    return analyses.top_n(counts, "file_id", n)


def absent_kmers(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return analyses.absent_kmers(spark, occurrences(spark, data_dir, k, ()), k)


def strand_pair_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analyses.strand_pairs(kmers.count_non_canonical(occurrences(spark, data_dir, k, ())))


def palindromic_kmer_counts(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return analyses.palindromic_counts(occurrences(spark, data_dir, k, ["file_id"]), ["file_id"])


def kmer_profile_similarity(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    counts = kmers.count_canonical(occurrences(spark, data_dir, k, ["file_id"]), k, ["file_id"])
    profiles = counts.select("file_id", analyses.kmer_index(F.col("kmer")).alias("idx"), F.col("count").cast("double").alias("value"))
    return analyses.cosine_pairs(profiles, 4**k)


def kmer_positions(spark: SparkSession, data_dir: str, queries: Sequence[str] = DEFAULT_QUERIES) -> DataFrame:
    longest = max(len(q) for q in queries)
    chunked = record_chunks(current(spark, data_dir), ["record_id"], "bases", longest, shortest=min(len(q) for q in queries))
    return analyses.positions_of(chunked, queries, CHUNK)


def duplicate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.duplicate_groups(current(spark, data_dir))


def record_table_kmer_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return kmers.count_by_type(occurrences(spark, data_dir, k, ()), k, "both")


def genome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genome file with current records: records, length, acgt, GC and N fractions."""
    cur = current(spark, data_dir)
    per = cur.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.length("seq"), F.lit(0))).cast("long").alias("length"),
        F.sum(F.coalesce(F.length(F.regexp_replace("bases", "N", "")), F.lit(0))).cast("long").alias("acgt"),
        F.sum(F.coalesce(F.length(F.regexp_replace("bases", "[^CG]", "")), F.lit(0))).cast("long").alias("gc"),
        F.sum(F.coalesce(F.length(F.regexp_replace("bases", "[^N]", "")), F.lit(0))).cast("long").alias("nn"),
    )
    files = genome_files(spark, data_dir).select("file_id", "organism")
    return files.join(per, "file_id").select(
        "file_id",
        "organism",
        "records",
        "length",
        "acgt",
        F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt")).alias("gc_fraction"),
        F.when(F.col("length") > 0, F.col("nn") / F.col("length")).alias("n_fraction"),
    )


def record_quarantine(spark: SparkSession, data_dir: str, clean: str | None = None, quarantined: str | None = None) -> DataFrame:
    """Split the record versions into the tables ``clean`` and ``quarantined`` (new
    shared folders unless given) and list the quarantined: record_id, reason."""
    quarantined = quarantined or shared_folder(spark)
    split_records(seq_records(spark, data_dir), clean or shared_folder(spark), quarantined)
    return spark.read.parquet(quarantined).select("record_id", "reason")


def approx_distinct_kmers(spark: SparkSession, data_dir: str, k: int = 21) -> DataFrame:
    occ = occurrences(spark, data_dir, k, ["file_id"]).select("file_id", canonical("kmer").alias("kmer"))
    return sketches.approx_distinct(occ, "file_id")


def heavy_hitter_kmers(spark: SparkSession, data_dir: str, k: int = 12, support: float = 0.0001) -> DataFrame:
    """k-mers that make up at least ``support`` of all windows: kmer, est_count.

    There are at most 4^k keys whatever the data, so an ordinary count stays
    bounded.  The records are read once; all windows are the sum of the stored counts.
    """
    counts = stored(kmers.count_non_canonical(occurrences(spark, data_dir, k, ())))
    windows = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= support * windows).select("kmer", F.col("count").alias("est_count"))


def approx_kmer_counts(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """Canonical counts estimated from a count-min table; windows of short k-mers are combined in each task before they are hashed."""
    if k <= kmers.FOLD_MAX_K:
        return sketches.count_min(stored(task_counts(record_chunks(current(spark, data_dir), [], "bases", k), k)))
    return sketches.count_min(occurrences(spark, data_dir, k, ()).select(canonical("kmer").alias("kmer")))


def approx_file_similarity(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    occ = occurrences(spark, data_dir, k, ["file_id"]).select("file_id", canonical("kmer").alias("kmer"))
    return sketches.jaccard_pairs(sketches.set_sketches(occ, "file_id"), genome_files(spark, data_dir).count())


def sampled_kmer_frequencies(spark: SparkSession, data_dir: str, k: int = 3, fraction: float = 0.1) -> DataFrame:
    return sketches.sampled_counts(occurrences(spark, data_dir, k, ()), fraction)


def min_distinct_k(spark: SparkSession, data_dir: str, k_max: int = 32, share: float = 0.8) -> DataFrame:
    """Per file, the smallest k whose windows are mostly distinct k-mers.

    k is tried upward.  There are no more than 4^k k-mers, so a file with many windows is
    only counted from the first k on that can be its answer, and settled files are counted no more.
    The files themselves stay in tables; the driver only learns which k is next.
    """
    runs = stored(current(spark, data_dir).select("file_id", F.explode(F.split("bases", "N+")).alias("bases")).where("bases != ''"))
    lengths = runs.groupBy("file_id", F.length("bases").alias("n")).agg(F.count("*").alias("runs"))
    each_k = F.explode(F.sequence(F.lit(1), F.lit(k_max))).alias("k")
    windows = lengths.select("*", each_k).where("n >= k").groupBy("file_id", "k").agg(F.sum(F.col("runs") * (F.col("n") - F.col("k") + 1)).alias("windows"))
    possible = stored(windows.where(F.pow(F.lit(4.0), "k") >= share * F.col("windows")))

    def distinct(files: DataFrame, k: int) -> DataFrame:
        cut = record_chunks(runs.join(files, "file_id", "left_semi"), ["file_id"], "bases", k)
        # Long k-mers are mostly distinct, so stretches of sequence are moved instead.
        found = kmers.kmers(cut, k, ["file_id"]) if k < SEED else dealt_kmers(cut, k, ["file_id"])
        return found.distinct().groupBy("file_id").agg(F.count("*").alias("distinct"))

    settled = spark.createDataFrame([], f"file_id {runs.schema['file_id'].dataType.simpleString()}, k int")
    k = 0
    while k := possible.where(F.col("k") > k).join(settled, "file_id", "left_anti").agg(F.min("k")).first()[0]:
        tried = possible.where(F.col("k") == k).join(settled.select("file_id"), "file_id", "left_anti")
        done = distinct(tried, k).join(tried, "file_id").where(F.col("distinct") >= share * F.col("windows"))
        settled = settled.unionByName(stored(done.select("file_id", "k")))
    return runs.select("file_id").distinct().join(settled, "file_id", "left")


def organism_from_kmer_profile(spark: SparkSession, data_dir: str, k: int = 4, test_modulus: int = 5) -> DataFrame:
    """Predict each current record's organism from its sequence's k-mer profile.

    Training uses labelled records (organism known from the file catalogue)
    whose record_id is not a multiple of ``test_modulus``; those multiples
    are held out so accuracy can be measured on records the model never saw.
    """
    from seqtally.operators import learn

    cur = current(spark, data_dir).where(F.col("seq").isNotNull())
    # Characters that stand for no base, white space included, are no gaps either.
    plain = with_bases(cur.withColumn("seq", F.regexp_replace("seq", "[^ACGTNRYKMSWBDHVacgtnrykmswbdhv]", "")))
    occ = kmers.kmers(record_chunks(plain, ["record_id"], "bases", k), k, ["record_id"])
    # Iterative training reads the features many times: keep them materialised.
    feats = stored(learn.profiles(occ, k))
    labels = cur.join(genome_files(spark, data_dir).select("file_id", "organism"), "file_id").where(
        F.col("organism").isNotNull()
    ).select("record_id", F.col("organism").alias("label"))
    train_ids = labels.where(F.col("record_id") % test_modulus != 0).select("record_id")
    predicted = learn.train_and_predict(feats, labels, train_ids)
    # Records without a single window get the most common training label.
    top = labels.join(train_ids, "record_id", "left_semi").groupBy("label").count().orderBy(
        F.col("count").desc(), "label"
    ).limit(1).collect()
    fallback = F.lit(top[0]["label"] if top else None)
    return (
        cur.select("record_id")
        .join(predicted, "record_id", "left")
        .select("record_id", F.coalesce(F.col("organism"), fallback).alias("organism"))
    )


def record_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, clusters: int = 8) -> DataFrame:
    """Group current records by similar canonical k-mer profile with k-means: record_id, cluster."""
    from seqtally.operators import learn

    occ = occurrences(spark, data_dir, k, ["record_id"])
    return learn.cluster(stored(learn.profiles(occ, k)), clusters)
