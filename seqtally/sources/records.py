"""Sequence records held in a table.

Records arrive as versions: the same (file_id, record_no) may be loaded
again later with corrected bases, and rows may be delivered twice.  The
current version of a record is the one with the latest ``loaded_at``, ties
going to the larger ``record_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtally.functions.bases import normalize_bases
from seqtally.operators.layout import CHUNK, record_chunks

RECORD_COLUMNS = ("record_id", "file_id", "record_no", "header", "seq", "sequenced_at", "loaded_at")


def current_records(records: DataFrame) -> DataFrame:
    """One row per (file_id, record_no): its newest version.

    A single aggregation keyed by record; each task keeps only its best
    candidate per key before the shuffle, so repeated deliveries and old
    versions are dropped map-side.
    """
    cols = [c for c in records.columns]
    best = records.groupBy("file_id", "record_no").agg(
        F.max_by(F.struct(*cols), F.struct("loaded_at", "record_id")).alias("_r")
    )
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def distinct_versions(records: DataFrame) -> DataFrame:
    """Every record version once (exact repeated rows dropped)."""
    return records.dropDuplicates(["record_id"])


def with_bases(records: DataFrame) -> DataFrame:
    """Add ``bases``, the normalised sequence (NULL when seq is NULL)."""
    return records.withColumn("bases", normalize_bases("seq"))


def current_record_chunks(records: DataFrame, k: int, keys: list[str] | None = None, chunk: int = CHUNK) -> DataFrame:
    """Chunks of the current records' normalised bases, ready for window generation."""
    keys = keys or ["record_id", "file_id"]
    cur = with_bases(current_records(records))
    return record_chunks(cur, keys, "bases", k, chunk)
