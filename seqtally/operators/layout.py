"""Where every base of a FASTA file sits, and bounded chunks to slide over.

FASTA order lives in rows: a line's bases start where the previous line's
ended, and a '>' line starts a new record.  ``layout`` turns a table of
numbered lines into one row per line carrying its record number, its
0-based offset in the file's joined sequence and in its record.  Offsets are
running totals computed per block of lines (see ``prefix``), so a large file
is spread over many tasks instead of one.

``chunks`` then cuts each unit (a whole file for continuous scope, a record
for record scope) into position-aligned pieces of ``CHUNK`` bases, each
extended with the next k-1 bases.  Every k-length window lies inside exactly
one chunk, the one holding its first base, so windows can be generated row
by row with no row ever larger than ``CHUNK + k - 1`` bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtally.functions.bases import line_kind, normalize_bases, strict_clean, strip_line_end
from seqtally.operators.prefix import idiv

BLOCK_LINES = 4096
CHUNK = 16384

SCOPES = ("continuous", "record")


def distinct_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Keep one copy of each (file_id, line_no), drop a final carriage return and classify.

    Rows are hash-partitioned by (file_id, block of line numbers) once; the
    de-duplication and the per-block windows of ``layout`` reuse that
    partitioning, so the lines cross the network a single time.
    Output: file_id, block, line_no, line, crlf (a carriage return was
    removed), copies (rows delivered for this line), kind.
    """
    blocked = lines.select(
        "file_id", "line_no", "line", F.coalesce(idiv(F.col("line_no"), block_lines), F.lit(0)).alias("block")
    ).repartition("file_id", "block")
    deduped = blocked.groupBy("file_id", "block", "line_no").agg(
        F.first("line").alias("raw"), F.count(F.lit(1)).alias("copies")
    )
    return deduped.select(
        "file_id",
        "block",
        "line_no",
        strip_line_end("raw").alias("line"),
        F.col("raw").endswith("\r").alias("crlf"),
        "copies",
    ).withColumn("kind", line_kind("line"))


def layout(lines: DataFrame, clean: bool = False, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per distinct line with its place in the file.

    Input: file_id, line_no, line (raw, possibly with a final carriage return
    and repeated rows).  Output columns: file_id, block, line_no, line, crlf, copies, kind,
    bases (the line's normalised bases; '' for non-sequence lines), n (their
    count), record_no (0 before the first header, then 1, 2, ...), pos (bases
    before this line in the file) and rec_pos (bases before it in its record).

    With ``clean`` the strict cleaning is applied to sequence lines first:
    text from ';' on and every character that is not a letter or digit are
    deleted, so neighbours join up instead of being split by N.
    """
    lines = distinct_lines(lines, block_lines)
    text = strict_clean("line") if clean else F.col("line")
    is_seq = F.col("kind") == "sequence"
    # Normalising keeps the length, so block totals need no normalised bases.
    based = lines.withColumn("bases", F.when(is_seq, normalize_bases(text)).otherwise(F.lit(""))).withColumn(
        "n", F.when(is_seq, F.length(text)).otherwise(0).cast("long")
    ).withColumn("is_hdr", (F.col("kind") == "header").cast("long"))

    w = Window.partitionBy("file_id", "block").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = based.withColumn("in_pos", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long")).withColumn(
        "in_hdr", F.sum("is_hdr").over(upto)
    )
    staged = staged.withColumn(
        "in_hdr_pos", F.max(F.when(F.col("is_hdr") == 1, F.col("in_pos"))).over(upto)
    )
    blocks = staged.groupBy("file_id", "block").agg(
        F.sum("n").alias("b_bases"),
        F.sum("is_hdr").alias("b_hdrs"),
        F.max(F.when(F.col("is_hdr") == 1, F.col("in_pos"))).alias("b_hdr_pos"),
    )
    blocks = _block_offsets(blocks)

    # Inner joins put the same conditions on both sides, and a block is never null,
    # so that Spark finds the same filter everywhere and reads and shuffles the lines only once.
    joined = staged.join(blocks, ["file_id", "block"])
    pos = F.col("off_pos") + F.col("in_pos")
    last_hdr = F.greatest(F.col("prev_hdr_pos"), F.col("off_pos") + F.col("in_hdr_pos"))
    return joined.select(
        "file_id",
        "block",
        "line_no",
        "line",
        "crlf",
        "copies",
        "kind",
        "bases",
        "n",
        (F.col("off_hdr") + F.col("in_hdr")).cast("long").alias("record_no"),
        pos.cast("long").alias("pos"),
        (pos - F.coalesce(last_hdr, F.lit(0))).cast("long").alias("rec_pos"),
    )


def _block_offsets(blocks: DataFrame) -> DataFrame:
    """Per block: bases and headers in earlier blocks of the file, and the
    file position of the last header before the block.

    Blocks are grouped by ``block // FAN_OUT``; a window inside each group and
    a second, small window over group totals per file give the running sums
    and the running maximum of header positions in one pass, with no window
    ever spanning a whole large file.
    """
    from seqtally.operators import prefix

    fan = prefix.FAN_OUT
    staged = blocks.withColumn("g", idiv(F.col("block"), fan))
    w = Window.partitionBy("file_id", "g").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inner = staged.withColumn("in_off", F.coalesce(F.sum("b_bases").over(w), F.lit(0))).withColumn(
        "in_hdrs", F.coalesce(F.sum("b_hdrs").over(w), F.lit(0))
    )
    inner = inner.withColumn("in_hdr_max", F.max(F.col("in_off") + F.col("b_hdr_pos")).over(w))
    totals = inner.groupBy("file_id", "g").agg(
        F.sum("b_bases").alias("g_bases"),
        F.sum("b_hdrs").alias("g_hdrs"),
        F.max(F.col("in_off") + F.col("b_hdr_pos")).alias("g_hdr_max"),
    )
    ow = Window.partitionBy("file_id").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    outer = totals.withColumn("o_off", F.coalesce(F.sum("g_bases").over(ow), F.lit(0))).withColumn(
        "o_hdrs", F.coalesce(F.sum("g_hdrs").over(ow), F.lit(0))
    )
    outer = outer.withColumn("o_hdr_max", F.max(F.col("o_off") + F.col("g_hdr_max")).over(ow)).select(
        "file_id", "g", "o_off", "o_hdrs", "o_hdr_max"
    )
    both = inner.join(outer, ["file_id", "g"])
    return both.select(
        "file_id",
        "block",
        (F.col("o_off") + F.col("in_off")).alias("off_pos"),
        (F.col("o_hdrs") + F.col("in_hdrs")).alias("off_hdr"),
        F.greatest(F.col("o_hdr_max"), F.col("o_off") + F.col("in_hdr_max")).alias("prev_hdr_pos"),
    )


def _check(k: int, scope: str) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")


def tasks(df: DataFrame) -> int:
    """Into how many parts work is dealt that takes long for its bytes."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def chunks(placed: DataFrame, k: int, scope: str = "continuous", chunk: int = CHUNK) -> DataFrame:
    """Cut laid-out sequence lines into overlapping, position-aligned chunks.

    Output: file_id, [record_no,] start (0-based offset of the chunk's first
    base in its unit), seq (up to ``chunk + k - 1`` bases).  Windows starting
    in [start, start + chunk) are exactly the windows of seq.
    """
    _check(k, scope)
    unit = ["file_id"] if scope == "continuous" else ["file_id", "record_no"]
    p = F.col("pos") if scope == "continuous" else F.col("rec_pos")
    seq = placed.where((F.col("kind") == "sequence") & (F.col("n") > 0)).select(
        *unit, p.alias("p"), "n", F.col("bases").cast("binary").alias("b")
    )
    lo = idiv(F.greatest(F.col("p") - (k - 1), F.lit(0)), chunk)
    hi = idiv(F.col("p") + F.col("n") - 1, chunk)
    pieces = seq.select(*unit, "p", "n", "b", F.explode(F.sequence(lo, hi)).alias("c"))
    s = F.greatest(F.col("p"), F.col("c") * chunk)
    e = F.least(F.col("p") + F.col("n"), (F.col("c") + 1) * chunk + (k - 1))
    pieces = pieces.select(
        *unit,
        "c",
        F.struct(s.alias("s"), F.substring("b", (s - F.col("p") + 1).cast("int"), (e - s).cast("int")).alias("piece")).alias(
            "x"
        ),
    ).where(e > s)
    # Few bytes of sequence give many windows, so they are dealt over all tasks.
    pieces = pieces.repartition(tasks(placed), *unit, "c")
    assembled = pieces.groupBy(*unit, "c").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    return assembled.select(
        *unit,
        (F.col("c") * chunk).cast("long").alias("start"),
        F.array_join(F.transform("xs", lambda x: x["piece"].cast("string")), "").alias("seq"),
    )


def record_chunks(
    records: DataFrame, keys: list[str], seq_col: str, k: int, chunk: int = CHUNK, shortest: int | None = None
) -> DataFrame:
    """Cut each row's normalised sequence into chunks overlapping by k-1 bases.

    To read windows of several lengths from the same chunks, give the longest
    as k and the shortest as ``shortest``: chunks then go on to the last window
    of the shortest length.

    Chunks are dealt over all tasks, as few bytes of sequence give many windows.
    The sequence is handled as bytes (normalised bases are
    ASCII), so each cut is constant time even for a chromosome-length value.
    Output: keys..., start (0-based), seq.
    """
    _check(k, "record")
    n = F.length(seq_col)
    least = k if shortest is None else shortest
    nch = F.when(n >= least, F.ceil((n - least + 1) / chunk)).otherwise(F.lit(0))
    idx = F.when(nch > 0, F.sequence(F.lit(0).cast("long"), (nch - 1).cast("long"))).otherwise(
        F.array().cast("array<long>")
    )
    staged = records.select(*keys, F.col(seq_col).cast("binary").alias("_b"), F.explode(idx).alias("_i"))
    return staged.select(
        *keys,
        (F.col("_i") * chunk).alias("start"),
        F.substring("_b", (F.col("_i") * chunk + 1).cast("int"), chunk + k - 1).cast("string").alias("seq"),
    ).repartition(tasks(records))
