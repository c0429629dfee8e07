"""Base composition, GC content, gaps and line checks.

All per-row work uses built-in string expressions; totals are hash
aggregates with map-side combining, so a file or record holding a third of
all rows is summed by many tasks before one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtally.functions.bases import IUPAC_LETTERS, count_matches
from seqtally.operators.layout import CHUNK, record_chunks
from seqtally.operators.prefix import idiv

BASE_LETTERS = ("A", "C", "G", "T", "N")


def base_counts(bases_col: str = "bases") -> list:
    """Five columns a, c, g, t, n counting each letter of normalised bases."""
    return [count_matches(bases_col, f"[^{b}]").alias(b.lower()) for b in BASE_LETTERS]


def _letter_count(c: str, letter: str):
    return F.length(F.regexp_replace(c, f"[^{letter}]", ""))


def base_composition(placed: DataFrame) -> DataFrame:
    """Per (file_id, base): occurrences of A, C, G, T and N in sequence lines (count >= 1)."""
    seq = placed.where(F.col("kind") == "sequence")
    sums = seq.groupBy("file_id").agg(
        *[F.sum(_letter_count("bases", b)).cast("long").alias(b) for b in BASE_LETTERS]
    )
    stacked = sums.select(
        "file_id",
        F.explode(F.array(*[F.struct(F.lit(b).alias("base"), F.col(b).alias("count")) for b in BASE_LETTERS])).alias("x"),
    )
    return stacked.select("file_id", "x.base", "x.count").where(F.col("count") >= 1)


def gc_content(records: DataFrame, key: str = "record_id") -> DataFrame:
    """Per record: acgt, gc and gc_fraction (NULL when no known base)."""
    acgt = F.coalesce(F.length(F.regexp_replace("bases", "N", "")), F.lit(0)).cast("long")
    gc = F.coalesce(_letter_count("bases", "CG"), F.lit(0)).cast("long")
    out = records.select(key, acgt.alias("acgt"), gc.alias("gc"))
    return out.withColumn("gc_fraction", F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt")))


def gc_windows(placed: DataFrame, bin_size: int = 10_000) -> DataFrame:
    """GC track along each file's joined sequence in fixed bins of positions.

    Each sequence line is cut at bin borders (by position, in bytes) and the
    pieces are summed per (file_id, bin).  Output: file_id, bin_start (1-based
    first position), acgt, gc, n_count, gc_fraction.
    """
    seq = placed.where((F.col("kind") == "sequence") & (F.col("n") > 0)).select(
        "file_id", "pos", "n", F.col("bases").cast("binary").alias("b")
    )
    lo = idiv(F.col("pos"), bin_size)
    hi = idiv(F.col("pos") + F.col("n") - 1, bin_size)
    parts = seq.select("file_id", "pos", "n", "b", F.explode(F.sequence(lo, hi)).alias("bin"))
    s = F.greatest(F.col("pos"), F.col("bin") * bin_size)
    e = F.least(F.col("pos") + F.col("n"), (F.col("bin") + 1) * bin_size)
    piece = F.substring("b", (s - F.col("pos") + 1).cast("int"), (e - s).cast("int")).cast("string")
    pieces = parts.select("file_id", "bin", piece.alias("p"))
    sums = pieces.groupBy("file_id", "bin").agg(
        F.sum(F.length(F.regexp_replace("p", "N", ""))).cast("long").alias("acgt"),
        F.sum(_letter_count("p", "CG")).cast("long").alias("gc"),
        F.sum(_letter_count("p", "N")).cast("long").alias("n_count"),
    )
    return sums.select(
        "file_id",
        (F.col("bin") * bin_size + 1).cast("long").alias("bin_start"),
        "acgt",
        "gc",
        "n_count",
        F.when(F.col("acgt") > 0, F.col("gc") / F.col("acgt")).alias("gc_fraction"),
    )


def ambiguous_runs(records: DataFrame, key: str = "record_id", chunk: int = CHUNK) -> DataFrame:
    """Every maximal run of N per record: key, start (1-based), length.

    Records are cut into bounded chunks; inside a chunk the text is split at
    every N/base border and each piece's offset is summed on the spot, so only
    runs are shuffled.  Runs cut by a chunk border are then joined back with a
    gaps-and-islands pass over them.
    """
    chunked = record_chunks(records.where(F.col("bases").contains("N")), [key], "bases", 1, chunk).where(F.col("seq").contains("N"))
    pieces = chunked.withColumn("pieces", F.split("seq", "(?<=N)(?=[ACGT])|(?<=[ACGT])(?=N)"))
    offsets = F.aggregate(
        "pieces", F.array(F.col("start")), lambda acc, s: F.concat(acc, F.array(F.element_at(acc, -1) + F.length(s)))
    )
    placed = pieces.select(key, F.explode(F.filter(
        F.zip_with("pieces", offsets, lambda s, at: F.struct(s.startswith("N").alias("gap"), at.alias("s0"), F.length(s).cast("long").alias("len"))),
        lambda x: x["gap"],
    )).alias("x"))
    runs = placed.select(key, "x.s0", "x.len")
    w2 = Window.partitionBy(key).orderBy("s0")
    prev_end = F.lag(F.col("s0") + F.col("len")).over(w2)
    islands = runs.withColumn("new", F.when(prev_end == F.col("s0"), 0).otherwise(1))
    islands = islands.withColumn("island", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy(key, "island").agg(F.min("s0").alias("s0"), F.sum("len").alias("length"))
    return merged.select(key, (F.col("s0") + 1).cast("long").alias("start"), F.col("length").cast("long"))


def window_accounting(records: DataFrame, k: int, key: str = "record_id") -> DataFrame:
    """Per record: windows = max(0, length - k + 1), kept (no N), dropped.

    kept sums, over the N-free stretches of the sequence, max(0, len - k + 1).
    """
    n = F.coalesce(F.length("bases"), F.lit(0))
    windows = F.greatest(n - k + 1, F.lit(0)).cast("long")
    stretches = F.split(F.coalesce(F.col("bases"), F.lit("")), "N+")
    kept = F.aggregate(
        stretches, F.lit(0).cast("long"), lambda acc, s: acc + F.greatest(F.length(s) - k + 1, F.lit(0)).cast("long")
    )
    return records.select(key, windows.alias("windows"), kept.alias("kept")).withColumn(
        "dropped", F.col("windows") - F.col("kept")
    )


def fasta_file_summary(raw_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: lines, repeated rows, line kinds, CRLF endings and base letters.

    ``raw_lines`` is the table as delivered; ``lines`` is ``distinct_lines``
    of it (one row per line, classified, carriage return removed).
    """
    raw = raw_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    kind = F.col("kind")
    is_seq = kind == "sequence"
    per = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((kind == "header").cast("long")).alias("headers"),
        F.sum((kind == "comment").cast("long")).alias("comments"),
        F.sum((kind == "blank").cast("long")).alias("blank"),
        F.sum(is_seq.cast("long")).alias("sequence_lines"),
        F.sum(F.col("crlf").cast("long")).alias("crlf_lines"),
        F.sum(F.when(is_seq, F.length("line")).otherwise(0)).cast("long").alias("sequence_chars"),
        F.sum(F.when(is_seq, F.length(F.regexp_replace("line", "[ACGTacgt]", ""))).otherwise(0))
        .cast("long")
        .alias("n_bases"),
        F.max(F.length("line")).cast("long").alias("longest_line"),
    )
    return per.join(raw, "file_id").select(
        "file_id",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeated_rows"),
        "headers",
        "comments",
        "blank",
        "sequence_lines",
        "crlf_lines",
        "sequence_chars",
        "n_bases",
        "longest_line",
    )


def fasta_line_issues(placed: DataFrame) -> DataFrame:
    """One row per (file_id, line_no, issue) for structural and character problems.

    ``placed`` is the layout of the lines, with ``copies`` and ``crlf`` kept.
    """
    kind = F.col("kind")
    line = F.col("line")
    seq_lines = placed.where(kind == "sequence").groupBy("file_id", "record_no").agg(F.count(F.lit(1)).alias("seqs"))
    hdrs = placed.where(kind == "header").join(seq_lines, ["file_id", "record_no"], "left")
    empty = hdrs.where(F.col("seqs").isNull()).select("file_id", "line_no", F.lit("empty_record").alias("issue"))
    bad = f"[^{IUPAC_LETTERS}{IUPAC_LETTERS.lower()}]"
    flags = placed.select(
        "file_id",
        "line_no",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("copies") > 1, F.lit("repeated_row")),
                    F.when(F.col("crlf"), F.lit("crlf")),
                    F.when(kind == "blank", F.lit("blank")),
                    F.when((kind == "header") & F.expr("instr(substring(line, 2), '>') > 0"), F.lit("header_with_gt")),
                    F.when((kind == "sequence") & (F.col("record_no") == 0), F.lit("before_header")),
                    F.when((kind == "sequence") & F.regexp_like(line, F.lit(bad)), F.lit("bad_character")),
                )
            )
        ).alias("issue"),
    )
    return flags.unionByName(empty)
