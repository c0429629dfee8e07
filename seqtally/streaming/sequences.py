"""k-mer counts of FASTA files that are still arriving, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqtally.operators import kmers
from seqtally.operators.layout import chunks, layout
from seqtally.sources.storage import read_written, stored

LINE_SCHEMA = "file_id long, line_no long, line string"
END_SCHEMA = "file_id long, line_no long, tail string, batch long"
COUNT_SCHEMA = "file_id long, kmer string, count long, batch long"


def known_ends(spark: SparkSession, ends: str, before: int) -> DataFrame:
    """Where each file stood before a batch: file_id, line_no of its last line and tail, the last bases of its open sequence."""
    last = read_written(spark, ends, END_SCHEMA).where(F.col("batch") < before).groupBy("file_id").agg(F.max_by(F.struct("line_no", "tail"), "batch").alias("x"))
    return last.select("file_id", "x.line_no", "x.tail")


def count_arrivals(lines: DataFrame, counts: str, ends: str, batch_id: int, k: int = 5) -> None:
    """Count the windows that a batch of lines completes, and note where each of its files stands then.

    A file's last k-1 bases are put before its new lines, so windows that
    run from one batch into the next are counted once, with the later one.  Lines up to
    the last one seen have come before and are passed over.  Both results are written under the
    batch's number and replaced if it is replayed.
    """
    spark = lines.sparkSession
    before = stored(known_ends(spark, ends, batch_id))
    fresh = lines.select("file_id", "line_no", "line").join(before.select("file_id", F.col("line_no").alias("last")), "file_id", "left")
    fresh = fresh.where(F.col("last").isNull() | (F.col("line_no") > F.col("last"))).drop("last")
    carried = before.where("tail != ''").join(fresh.select("file_id").distinct(), "file_id", "left_semi")
    placed = stored(layout(fresh.unionByName(carried.withColumnRenamed("tail", "line"))).select("file_id", "line_no", "kind", "bases", "n", "record_no", "pos", "rec_pos"))
    found = kmers.count_canonical(kmers.kmers(chunks(placed, k, "record"), k, ["file_id"]), k, ["file_id"])
    found.write.mode("overwrite").parquet(f"{counts}/batch={batch_id}")

    reached = placed.groupBy("file_id").agg(F.max("line_no").alias("last"), F.max("record_no").alias("record_no"), F.max(F.struct("record_no", (F.col("rec_pos") + F.col("n")).alias("size"))).alias("open"))
    closing = placed.join(reached, ["file_id", "record_no"]).where((F.col("n") > 0) & (F.col("rec_pos") + F.col("n") > F.col("open.size") - (k - 1)))
    # At most k-1 lines of a file reach into its last k-1 bases.
    tails = closing.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("line_no", F.right("bases", F.lit(k - 1)).alias("b")))).alias("parts"))
    tail = F.right(F.array_join(F.transform("parts", lambda x: x["b"]), ""), F.lit(k - 1))
    now = reached.join(tails, "file_id", "left").select("file_id", F.col("last").alias("line_no"), F.coalesce(tail, F.lit("")).alias("tail"))
    now.write.mode("overwrite").parquet(f"{ends}/batch={batch_id}")


def start_live_counts(spark: SparkSession, landing: str, counts: str, ends: str, checkpoint: str, k: int = 5, files_per_batch: int = 1) -> StreamingQuery:
    """Keep canonical k-mer counts of each file up to date while Parquet files with its lines land in a folder.

    Each file's lines must arrive in order; copies may follow later.  After
    a stop the query goes on where it was, and a replayed batch replaces its own results.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        stream.writeStream.foreachBatch(lambda batch, number: count_arrivals(batch, counts, ends, number, k))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def live_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The counts so far, also of files that are not complete yet: file_id, kmer, count."""
    return read_written(spark, counts, COUNT_SCHEMA).groupBy("file_id", "kmer").agg(F.sum("count").alias("count"))
