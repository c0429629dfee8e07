"""Benchmark passages inside training documents, found even where a few words were replaced."""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.llm.words import mixed, slices, word_hashes

#: Word positions that count in a seed (1) or are ignored (0). In 13 words of which any two
#: were replaced, one of these masks still fits between or over the replaced ones.
MASKS = ("11101011", "11001111")
SPAN = 8
#: Bits of the filter that every task holds: 4 MB, whatever the benchmark's size.
FILTER_BITS = 25


def short_masks(size: int, similarity: float) -> list[str]:
    """Masks over a whole item of `size` words, one of which fits whichever words were replaced.

    The replaced words lie in at most as many groups of words as there are of
    them, and each mask keeps some of the groups. Under SPAN words, none may be replaced.
    """
    replaced = size - ceil(size * similarity - 1e-9) if size >= SPAN else 0
    groups = min(size, replaced + 2)
    return ["".join("01"[i * groups // size in kept] for i in range(size)) for kept in combinations(range(groups), groups - replaced)]


def seeds(hashes: np.ndarray, owners: np.ndarray, mask: str, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where a mask fits into one text, and the hashes of the words it keeps."""
    fits = len(hashes) - len(mask) + 1
    if fits <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.flatnonzero(owners[:fits] == owners[len(mask) - 1:])
    total = np.full(len(at), salt, dtype=np.uint64)
    for i, kept in enumerate(mask):
        if kept == "1":
            total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i])
    return at, total


def seed_rows(df: DataFrame, key: str, text: str, window: int, similarity: float, sizes: list[int], bitmap: np.ndarray | None = None) -> DataFrame:
    """One row (key, seed, position, around) for each seed of an item, or for those of a document that may be in the bitmap.

    `sizes` are the lengths under `window` that items may have; those items have seeds over all their words.
    `around` holds the word hashes from window - SPAN words before the seed to
    as many behind it, with 0 outside the text; `words` is the text's length.
    """
    chosen = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["key"], *T._parse_datatype_string("seed long, position int, words int, around array<long>").fields])
    side = window - SPAN
    masks = [(0, mask, k) for k, mask in enumerate(MASKS, 1)] + [(n, mask, 1000 * n + k) for n in sizes for k, mask in enumerate(short_masks(n, similarity))]

    def found(batches):
        import pyarrow as pa

        for batch in batches:
            for first, texts in slices(batch.column(1).to_pylist()):
                hashes, owners = word_hashes(texts)
                starts = np.searchsorted(owners, np.arange(len(texts) + 1))
                for size, mask, salt in masks:
                    at, seed = seeds(hashes, owners, mask, salt)
                    if bitmap is None:
                        lengths = np.diff(starts)[owners[at]]
                        own = lengths == size if size else lengths >= window
                        at, seed = at[own], seed[own]
                    else:
                        slot = (seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        hit = (bitmap[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
                        at, seed = at[hit], seed[hit]
                        if "0" not in mask:
                            # Further copies in the same text say no more than the first.
                            once = np.sort(np.unique(np.stack([owners[at].astype(np.uint64), seed]), axis=1, return_index=True)[1])
                            at, seed = at[once], seed[once]
                    for low in range(0, len(at), 1 << 14):
                        a, s = at[low:low + (1 << 14)], seed[low:low + (1 << 14)]
                        owner = owners[a]
                        places = a[:, None] + np.arange(-side, SPAN + side)[None, :]
                        inside = (places >= starts[owner][:, None]) & (places < starts[owner + 1][:, None])
                        around = np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], np.uint64(0))
                        yield pa.record_batch(
                            [
                                batch.column(0).take(pa.array(owner + first)),
                                pa.array(s.view(np.int64)),
                                pa.array((a - starts[owner]).astype(np.int32)),
                                pa.array((starts[owner + 1] - starts[owner]).astype(np.int32)),
                                pa.array(list(around.view(np.int64)), pa.list_(pa.int64())),
                            ],
                            [f.name for f in schema],
                        )

    return chosen.mapInArrow(found, schema)


def seed_filter(tests: DataFrame) -> np.ndarray:
    """A bitmap of the seeds' first bits. Spark merges them, so that at most 2**19 numbers come to the driver."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = tests.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    merged = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bitmap[merged["word"].to_numpy(dtype=np.int64)] = merged["bits"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint64)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, position, matched): documents that hold part of a benchmark item.

    A document holds an item if `window` consecutive words of both, side by
    side, are the same in at least `similarity` of the places. Of items of fewer
    words, all words are compared, and under 8 words all must be the same. Case and punctuation don't count. `position` is
    the word of the document at which the first such hit was seen and
    `matched` the most equal words in a window. Null and empty texts match
    nothing. Repeated rows give one result; other columns play no part.
    """
    tests = seed_rows(benchmark, item_id, item_text, window, similarity, list(range(1, window)))
    sizes = sorted(r.words for r in tests.where(F.col("words") < window).select("words").distinct().collect())
    hits = seed_rows(docs, doc_id, text, window, similarity, sizes, seed_filter(tests))
    tests = tests.select(F.col("key").alias("item_id"), "seed", F.col("words").alias("item_words"), F.col("around").alias("item_around")).distinct()
    met = hits.select(F.col("key").alias("doc_id"), "seed", "position", "around").join(tests, "seed")

    same = F.zip_with("around", "item_around", lambda a, b: F.when((a == b) & (b != 0), 1).otherwise(0))
    size = F.least("item_words", F.lit(window))
    ahead = F.sequence(F.lit(1), F.lit(2 * window - SPAN + 1) - F.col("size"))
    counts = F.transform(ahead, lambda i: F.aggregate(F.slice("same", i, F.col("size")), F.lit(0), lambda s, v: s + v))
    return (
        met.withColumns({"same": same, "size": size})
        .withColumn("matched", F.array_max(counts))
        .where(F.col("matched") >= F.ceil(F.col("size") * similarity - 1e-9))
        .groupBy("doc_id", "item_id")
        .agg(F.min("position").alias("position"), F.max("matched").alias("matched"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """docs without those that hold part of a benchmark item; columns and other rows stay as they are."""
    leaks = benchmark_overlaps(docs, benchmark, doc_id=doc_id, **options).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col(doc_id).eqNullSafe(F.col("_leak")), "left_anti")
