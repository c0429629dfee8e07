"""Jobs over a table of raw FASTA lines (file_id, line_no, line).

Each job takes the folder holding the Parquet tables and returns a
DataFrame; nothing is collected.  Lines may repeat and carry carriage
returns; ``layout`` takes care of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtally.functions.bases import normalize_bases
from seqtally.operators import composition, kmers
from seqtally.operators.layout import CHUNK, chunks, distinct_lines, layout
from seqtally.operators.prefix import idiv
from seqtally.sources import fasta
from seqtally.sources.storage import shared_folder, stored


def fasta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/fasta_lines.parquet").select("file_id", "line_no", "line")


def occurrences(lines: DataFrame, k: int, scope: str, clean: bool = False, keep=("file_id",)) -> DataFrame:
    """Every N-free window of the files: keep..., kmer."""
    return kmers.kmers(chunks(layout(lines, clean=clean), k, scope), k, list(keep))


def kmers_continuous(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every window of each file read as one sequence: file_id, pos, kmer."""
    return kmers.kmers_with_pos(chunks(layout(fasta_lines(spark, data_dir)), k, "continuous"), k, ["file_id"])


def count_non_canonical(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """As-written counts over all files, windows across records: kmer, count."""
    return kmers.count_non_canonical(occurrences(fasta_lines(spark, data_dir), k, "continuous", keep=()))


def count_canonical(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Canonical counts over all files, windows across records: kmer, count."""
    return kmers.count_canonical(occurrences(fasta_lines(spark, data_dir), k, "continuous", keep=()), k)


def count_both(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Both counting types from one pass, windows inside records: counting_type, kmer, count."""
    occ = occurrences(fasta_lines(spark, data_dir), k, "record", keep=())
    return kmers.count_by_type(occ, k, "both")


def multi_file_kmer_counts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """As-written counts per file: file_id, kmer, count."""
    return kmers.count_non_canonical(occurrences(fasta_lines(spark, data_dir), k, "continuous"), ["file_id"])


def cross_record_kmers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Occurrences that exist only because windows run across records: kmer, count.

    Only windows that hold the last base of one record and the first of
    another are formed, at most k-1 for each record.
    """
    placed = layout(fasta_lines(spark, data_dir))
    border = (F.col("kind") == "sequence") & (F.col("n") > 0) & (F.col("rec_pos") == 0) & (F.col("pos") > 0)
    crossing = F.explode(F.sequence(F.greatest(F.col("pos") - (k - 1), F.lit(0)), F.col("pos") - 1))
    starts = placed.where(border).select("file_id", crossing.alias("s")).groupBy("file_id", (idiv(F.col("s"), CHUNK) * CHUNK).alias("start")).agg(F.collect_set("s").alias("starts"))
    near = chunks(placed, k, "continuous").join(starts, ["file_id", "start"]).withColumn("bytes", F.col("seq").cast("binary"))
    window = lambda s: F.substring("bytes", (s - F.col("start") + 1).cast("int"), F.lit(k)).cast("string")
    found = near.select(F.explode(F.transform("starts", window)).alias("kmer")).where(F.col("kmer").rlike(f"^[ACGT]{{{k}}}$"))
    return kmers.count_non_canonical(found)


def count_invariants(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per file: windows, both count totals, distinct k-mers, and whether totals agree.

    The number of windows follows from the lengths of the stretches without N,
    not from the windows that were counted.
    """
    placed = layout(fasta_lines(spark, data_dir))
    files = placed.where(F.col("kind") == "sequence").select("file_id").distinct()
    cut = chunks(placed, k, "continuous")
    expected = F.aggregate(F.split("seq", "N+"), F.lit(0), lambda n, part: n + F.greatest(F.length(part) - (k - 1), F.lit(0)))
    windows = cut.groupBy("file_id").agg(F.sum(expected).alias("windows"))
    counts = stored(kmers.count_by_type(kmers.kmers(cut, k, ["file_id"]), k, "both", ["file_id"]))
    of = lambda kind, f: F.coalesce(f(F.when(F.col("counting_type") == kind, F.col("count"))), F.lit(0)).cast("long")
    totals = counts.groupBy("file_id").agg(
        of("non-canonical", F.sum).alias("non_canonical_total"), of("canonical", F.sum).alias("canonical_total"),
        of("non-canonical", F.count).alias("distinct_non_canonical"), of("canonical", F.count).alias("distinct_canonical"),
    )
    out = files.join(windows, "file_id", "left").join(totals, "file_id", "left").na.fill(0)
    agree = (F.col("non_canonical_total") == F.col("windows")) & (F.col("canonical_total") == F.col("windows"))
    return out.select("file_id", "windows", *totals.columns[1:], agree.alias("ok"))


def base_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (file_id, base): count of A, C, G, T and N in sequence lines."""
    lines = distinct_lines(fasta_lines(spark, data_dir))
    based = lines.withColumn("bases", F.when(F.col("kind") == "sequence", normalize_bases("line")).otherwise(""))
    return composition.base_composition(based)


def gc_windows(spark: SparkSession, data_dir: str, bin_size: int = 10_000) -> DataFrame:
    """GC track per file in bins of ``bin_size`` positions."""
    return composition.gc_windows(layout(fasta_lines(spark, data_dir)), bin_size)


def fasta_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file profile of the raw lines."""
    raw = fasta_lines(spark, data_dir)
    return composition.fasta_file_summary(raw, distinct_lines(raw))


def fasta_line_issues(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every (file_id, line_no, issue) found in the raw lines, written to ``table`` (a new shared folder unless given)."""
    table = table or shared_folder(spark)
    composition.fasta_line_issues(layout(fasta_lines(spark, data_dir))).write.parquet(table)
    return spark.read.parquet(table)


def drop_comment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fasta.drop_comment_lines(fasta_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fasta.drop_header_lines(fasta_lines(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fasta.clean_records(fasta_lines(spark, data_dir))


def drop_empty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fasta.drop_empty_records(fasta.clean_records(fasta_lines(spark, data_dir)))


def assemble_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return fasta.assemble_sequences(fasta_lines(spark, data_dir))
