"""FASTA text files in, numbered lines and records out.

``read_fasta_lines`` reads plain or gzip files (local paths or any Hadoop
file system URI) with ``spark.read.text`` and numbers lines in file order
without sending a file through one task: the reader's splits are contiguous
byte ranges, so lines are numbered inside each split and offset by the line
counts of the earlier splits of the same file.  A gzip file is a single
split; the layout step that follows repartitions its lines by block, which
spreads the decompressed lines over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqtally.functions.bases import strict_clean
from seqtally.operators.layout import layout

# Suffixes of codecs whose files cannot be split between tasks.
UNSPLITTABLE = (".gz", ".zst", ".lz4", ".snappy", ".deflate")


def read_fasta_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Numbered lines of FASTA files: file (path), line_no (from 1, no gaps), line.

    Lines are split on line feeds only; a final carriage return is dropped.
    Every line is kept, headers, comments and blank lines included.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    numbered = number_lines(
        raw.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split_start"))
    )
    if any(f.endswith(UNSPLITTABLE) for f in raw.inputFiles()):
        # A compressed file is read by one task; spread its lines by block of
        # line numbers before any further work.
        numbered = numbered.repartition("file", F.shiftright("line_no", 12))
    return numbered


def number_lines(raw: DataFrame) -> DataFrame:
    """Number text lines (value, file, split_start) in file order: file, line_no, line.

    ``raw`` must come straight from a text scan, so that rows of one split
    are contiguous and in file order inside their partition.
    """
    tagged = raw.select(
        "file",
        "split_start",
        F.monotonically_increasing_id().alias("row_id"),
        F.regexp_replace("value", "\r\\z", "").alias("line"),
    )
    splits = tagged.groupBy("file", "split_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("rows")
    )
    # One row per split: a file of 1 TB has about 8,000, so a window per file is small.
    earlier = Window.partitionBy("file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "split_start", "first_row", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("lines_before")
    )
    numbered = tagged.join(splits, ["file", "split_start"])
    return numbered.select(
        "file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1).cast("long").alias("line_no"),
        "line",
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """One row per record: file_id, record_no, header, seq.

    A '>' at the start of a line starts a record (1, 2, ...); sequence lines
    before any header form record 0 with a NULL header.  seq joins the
    record's sequence lines in order, characters unchanged; comment and blank
    lines are skipped; a record without sequence lines has seq ''.
    """
    placed = layout(lines)
    hdr = placed.where(F.col("kind") == "header").select(
        "file_id", "record_no", F.expr("substring(line, 2)").alias("header")
    )
    seq = assemble(placed)
    return (
        hdr.join(seq, ["file_id", "record_no"], "full")
        .select("file_id", "record_no", "header", F.coalesce("seq", F.lit("")).alias("seq"))
    )


def assemble(placed: DataFrame, text: str = "line") -> DataFrame:
    """Join each record's sequence lines, in line order, with nothing between.

    Only records with at least one sequence line appear.  Output: file_id,
    record_no, seq.
    """
    seq = placed.where(F.col("kind") == "sequence")
    return seq.groupBy("file_id", "record_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.col(text).alias("t")))), lambda x: x["t"]),
            "",
        ).alias("seq")
    )


def assemble_sequences(lines: DataFrame) -> DataFrame:
    """Records with sequence, their lines joined unchanged: file_id, record_no, seq."""
    return assemble(layout(lines))


def clean_records(lines: DataFrame) -> DataFrame:
    """The strict record cleaning, one row per record: file_id, record_no, seq.

    Per record the header line is removed, text from the first ';' to the
    end of every other line is removed, lines are joined and every character
    outside A-Z, a-z, 0-9 is deleted.  Case is kept; seq may be ''.  Record 0
    holds the lines before the first header, when there are any.
    """
    placed = layout(lines)
    body = placed.where(F.col("kind") != "header").withColumn("cleaned", strict_clean("line"))
    parts = body.groupBy("file_id", "record_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.col("cleaned").alias("t")))), lambda x: x["t"]),
            "",
        ).alias("seq")
    )
    heads = placed.where(F.col("kind") == "header").select("file_id", "record_no")
    return heads.join(parts, ["file_id", "record_no"], "full").select(
        "file_id", "record_no", F.coalesce("seq", F.lit("")).alias("seq")
    )


def drop_empty_records(records: DataFrame) -> DataFrame:
    """Records whose cleaned sequence has at least one character."""
    return records.where(F.length("seq") > 0)


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose first character is not ';'."""
    return lines.dropDuplicates(["file_id", "line_no"]).where(~F.col("line").startswith(";"))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose first character is not '>'."""
    return lines.dropDuplicates(["file_id", "line_no"]).where(~F.col("line").startswith(">"))

