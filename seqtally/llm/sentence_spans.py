"""Removal of passages that documents share, by runs of consecutive sentences and parts of long ones."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.llm.words import BASE, mixed

#: A sentence ends at a full stop, question or exclamation mark before white space, or at a line's end.
#: Runs of marks are taken whole, so that a text of many of them takes no longer than another.
SENTENCE = re.compile(r"(?:[^\n.!?]++|[.!?]++(?!\s))*+(?:[.!?]++|\n++|$)\s*+")
WORD = re.compile(r"\s*\S+\s*")
#: Sentences of so many words are split, each part beginning where a word pair's hash is the least of this many on both sides.
LONG, REACH = 40, 16


def sentences(text: str) -> list[str]:
    """The text in pieces, one for each sentence with the white space behind it; joined, they are the text."""
    return [s for s in SENTENCE.findall(text) if s]


def units(text: str) -> tuple[list[str], list[int]]:
    """The text in sentences and parts of long ones, and for each the number of its sentence.

    Where a long sentence is cut depends only on the words around that place, so
    that equal passages are cut alike whatever stands before and behind them.
    """
    whole = sentences(text)
    split = {i: plain for i, s in enumerate(whole) if len(s) >= 2 * LONG - 1 and len(plain := s.lower().split()) >= LONG}
    if not split:
        return whole, list(range(len(whole)))
    hashes, begins = [0] * REACH, {}
    for i, plain in split.items():
        begins[i] = len(hashes)
        hashes += [zlib.crc32(w.encode("utf-8", "surrogatepass")) + 1 for w in plain]
        hashes += [0] * REACH
    words = np.array(hashes, dtype=np.uint64)
    pairs = np.where(words > 0, mixed(words * np.uint64(BASE) + np.append(words[1:], np.uint64(0))), np.iinfo(np.uint64).max)
    pairs[list(begins.values())] = np.iinfo(np.uint64).max
    # least[i] becomes the least of the REACH pairs from i on; REACH is a power of two.
    least = pairs
    for k in range(REACH.bit_length() - 1):
        least = np.minimum(least[:-(1 << k)], least[1 << k:])
    inner = pairs[REACH:-REACH]
    cuts = np.flatnonzero((inner < least[:len(inner)]) & (inner <= least[REACH + 1:])) + REACH
    pieces, owners = [], []
    for i, s in enumerate(whole):
        new = [s]
        if i in split:
            found = WORD.findall(s)
            low, high = np.searchsorted(cuts, [begins[i], begins[i] + len(found)])
            at = [0, *(cuts[low:high] - begins[i]).tolist(), len(found)]
            new = ["".join(found[x:y]) for x, y in zip(at, at[1:])]
        pieces += new
        owners += [i] * len(new)
    return pieces, owners


def runs(pieces: list[str], least: int, words: int) -> list[tuple[int, int, int]]:
    """(hash, first piece, pieces) of the shortest runs that begin or end at each piece and have enough pieces and words."""
    import xxhash

    plain = [" ".join(p.lower().split()) for p in pieces]
    filled = [i for i, p in enumerate(plain) if p]
    counts = np.cumsum([0, *(plain[i].count(" ") + 1 for i in filled)])
    hashes = [xxhash.xxh64_digest(plain[i].encode("utf-8", "surrogatepass")) for i in filled]
    n = len(filled)
    stops = np.maximum(np.searchsorted(counts, counts[:-1] + words), np.arange(n) + least).tolist()
    starts = np.minimum(np.searchsorted(counts, counts[1:] - words, side="right") - 1, np.arange(1, n + 1) - least).tolist()
    found = {(i, stop) for i, stop in enumerate(stops) if stop <= n} | {(i, stop) for stop, i in enumerate(starts, 1) if i >= 0}
    return [(xxhash.xxh64_intdigest(b"".join(hashes[i:stop])) - (1 << 63), filled[i], filled[stop - 1] - filled[i] + 1) for i, stop in sorted(found)]


def without_repeated_passages(docs: DataFrame, least: int = 1, words: int = 15, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with every repeated passage left only where it stands first, and `removed_sentences`.

    Sentences, and parts of long ones, are the pieces of a text. Runs of
    consecutive pieces, the shortest of at least `least` pieces and `words`
    words that begin or end at each piece, are hashed and compared across all
    documents without regard to case and white space. One sentence of enough
    words is a run by itself. Where a run stood before (in a smaller doc_id, or
    earlier in the same document), its pieces go. `removed_sentences` counts the
    sentences that lost any. Null texts stay null; a text may become empty. Rows
    with equal id and text are one document and keep the same text. All columns
    stay; a column of the name `removed_sentences` is replaced.
    """
    keyed = docs.drop("removed_sentences").withColumn("_text_hash", F.xxhash64(text))
    chosen = keyed.select(F.col(doc_id).alias("doc_id"), "_text_hash", F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], *T._parse_datatype_string("_text_hash long, run long, first int, sentences int").fields])

    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = [runs(units(t)[0], least, words) if t else [] for t in part.column(2).to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                flat = np.array([r for f in found for r in f], dtype=np.int64).reshape(-1, 3)
                yield pa.record_batch(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(flat[:, 0]), pa.array(flat[:, 1].astype(np.int32)), pa.array(flat[:, 2].astype(np.int32))],
                    [f.name for f in schema],
                )
        pa.default_memory_pool().release_unused()

    # A passage that very many documents hold is dealt over up to 32 parts, so that no task gets all of it.
    spans = chosen.mapInArrow(hashed, schema).withColumn("part", F.pmod(F.xxhash64("doc_id", "_text_hash", "first"), F.lit(32)).cast("int"))
    place = F.struct("doc_id", "_text_hash", "first")
    repeated = (
        spans.groupBy("run")
        .agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
        .where(~F.col("kept").eqNullSafe(F.col("last")))
        .select("run", "kept", F.explode(F.expr("filter(sequence(0, 31), p -> getbit(parts, p) = 1)")).alias("part"))
    )
    covered = (
        spans.join(repeated, ["run", "part"])
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct("first", "sentences")).alias("_covered"))
    )

    @F.pandas_udf("text string, removed int")
    def cut(texts, covers):
        import pandas as pd
        import pyarrow as pa

        out = []
        for t, cover in zip(texts, covers, strict=True):
            if t is None or cover is None:
                out.append((t, 0))
                continue
            pieces, owners = units(t)
            gone = {i for c in cover for i in range(c["first"], c["first"] + c["sentences"])}
            out.append(("".join(p for i, p in enumerate(pieces) if i not in gone), len({owners[i] for i in gone})))
        pa.default_memory_pool().release_unused()
        return pd.DataFrame(out, columns=["text", "removed"])

    joined = keyed.join(covered, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    # Without the mark, a filter on the result would have Spark cut every text twice, in workers of their own.
    cleaned = joined.withColumn("_cut", cut.asNondeterministic()(F.col(text), F.col("_covered")))
    return cleaned.select(*[F.col("_cut.text").alias(text) if c == text else F.col(c) for c in docs.columns if c != "removed_sentences"], F.col("_cut.removed").alias("removed_sentences"))
