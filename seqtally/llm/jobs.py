"""The operators over a folder of tables, as production runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtally.llm import byte_pairs, decontamination, importance, licences, packing, placement, quality, sentence_spans, simhash, token_lengths, vector_graph, warc
from seqtally.sources.storage import shared_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth, for a look at neighbourhoods across the corpus."""
    vectors = read(spark, folder, "embeddings")
    return vector_graph.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the corpus that states a licence."""
    return licences.licence_notices(read(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates to which each document belongs."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 96 shards on which each document is kept."""
    docs = read(spark, folder, "documents").select("doc_id")
    return placement.place_rows(docs, ["doc_id"], [f"shard-{i:03d}" for i in range(96)])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and what the archives then state of each."""
    path = shared_folder(spark)
    warc.write_archives(read(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return records.select(
        number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        number(F.col("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stood in an earlier one."""
    return sentence_spans.without_repeated_passages(read(spark, folder, "documents")).select("doc_id", "text", "removed_sentences")


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens each context length holds."""
    return token_lengths.length_report(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    ranks = importance.importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, as a check that nothing was lost."""
    ids = read(spark, folder, "documents").select("doc_id", byte_pairs.token_ids("text").alias("ids"))
    both = ids.select("doc_id", "ids", byte_pairs.token_text("ids").alias("decoded"))
    return both.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
