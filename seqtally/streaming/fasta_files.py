"""Count k-mers of FASTA files as they land in a folder, once per file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqtally.operators import kmers
from seqtally.operators.layout import chunks, layout
from seqtally.sources.fasta import number_lines
from seqtally.sources.storage import read_written


def start_file_counts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    file_key: Callable[[Column], Column] = F.element_at,
    k: int = 5,
    bytes_per_batch: int = 1 << 30,
) -> StreamingQuery:
    """Append per-file as-written k-mer counts (file_key, kmer, count) to ``table``.

    The file source remembers which paths it has read, and each micro-batch
    also skips files whose key already has counts in the table, so a file
    landing again under another name is not counted twice.  A replayed batch
    overwrites its own ``batch=<id>`` folder.  Batches are parted by size, so that
    many small files don't make many batches.  ``file_key`` maps the path
    column to the file's identity (by default the path itself).
    """

    def key_of(path: Column) -> Column:
        return path if file_key is F.element_at else file_key(path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = number_lines(batch).select(key_of(F.col("file")).alias("file_id"), "line_no", "line")
        # A replayed batch must not take its own earlier output for finished work.
        counted = read_written(session, table, f"file_id {lines.schema['file_id'].dataType.simpleString()}, batch long")
        lines = lines.join(counted.where(F.col("batch") != batch_id).select("file_id").distinct(), "file_id", "left_anti")
        # Two landings of one file in the same batch share (file_id, line_no)
        # with identical lines, and the layout keeps one copy of each line.
        occ = kmers.kmers(chunks(layout(lines), k, "continuous"), k, ["file_id"])
        counts = kmers.count_non_canonical(occ, ["file_id"])
        counts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    stream = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(landing)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split_start"))
    )
    return stream.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
