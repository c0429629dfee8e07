"""Packing of documents into training sequences, each filled to the same mixture of sources."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.sources.storage import stored
from seqtally.llm.tokens import WordEncoder, default_tokenizer

END_ID = 1
#: Credits are kept in this fraction of a token.
FINE = 1 << 16


class Rounds:
    """Deficit round-robin over queues of known length, as a function of the round.

    Each round gives every queue credit for its share of one sequence. A queue
    is served whole units of `unit` tokens as soon as its credit covers them
    and carries the rest on. What a queue has been served after any round is
    therefore a formula, so any task can place any token by itself.
    """

    def __init__(self, totals: list[int], shares: list[float], length: int, unit: int):
        self.totals = np.array(totals, dtype=np.int64)
        self.credit = np.maximum(1, np.rint(np.array(shares) * length * FINE).astype(np.int64))
        self.length, self.unit = length, unit

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens served to each queue (columns) after each of `rounds` (rows)."""
        units = rounds[:, None] * self.credit[None, :] // (self.unit * FINE)
        return np.minimum(self.totals[None, :], units * self.unit)

    def pieces(self, queue: int, start: int, tokens: int) -> list[tuple[int, int, int, int]]:
        """(start in the document, length, sequence, offset) for tokens start.. of a queue."""
        units = np.arange(start // self.unit, (start + tokens - 1) // self.unit + 1)
        rounds = -((units + 1) * self.unit * FINE // -self.credit[queue])
        before, after = self.served(rounds - 1), self.served(rounds)
        at = before[:, queue:].sum(1) + after[:, :queue].sum(1) + units * self.unit - before[:, queue]
        out: list[tuple[int, int, int, int]] = []
        for unit, place in zip(units.tolist(), at.tolist(), strict=True):
            a, b = max(start, unit * self.unit), min(start + tokens, (unit + 1) * self.unit)
            place += a - unit * self.unit
            while a < b:
                n = min(b - a, self.length - place % self.length)
                sequence, offset = divmod(place, self.length)
                if out and out[-1][2] == sequence and out[-1][3] + out[-1][1] == offset:
                    out[-1] = (out[-1][0], out[-1][1] + n, sequence, out[-1][3])
                else:
                    out.append((a - start, n, sequence, offset))
                a, place = a + n, place + n
        return out


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str, text: str, source: str) -> DataFrame:
    """Ids of each document, and its place behind those of the same source in its own task's block."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], *T._parse_datatype_string("source string, block int, before long, doc_tokens long, ids binary").fields])

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        block, ahead, encoder = TaskContext.get().partitionId(), {}, WordEncoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = [np.append(x, np.uint32(END_ID)).astype("<u4") for x in encoder.encode(part.column(2).to_pylist())]
                before = []
                for name, x in zip(part.column(1).to_pylist(), ids, strict=True):
                    before.append(ahead.get(name, 0))
                    ahead[name] = before[-1] + len(x)
                yield pa.record_batch(
                    [part.column(0), part.column(1).cast(pa.string()), pa.array([block] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "source", "block", "before", "doc_tokens", "ids"],
                )
        pa.default_memory_pool().release_unused()

    return chosen.mapInArrow(encode, schema)


def interleaved(rest: DataFrame, even: bool, slots: int = 1024) -> DataFrame:
    """rest with `at`, its place in one queue that all its sources share.

    Each stretch of the queue holds the same part of every source or, if `even`,
    as many tokens of each that has not run out. A source's documents keep their
    order; a fraction by its name keeps short sources from all standing in front.
    """
    from pyspark.ml.feature import Bucketizer

    fraction = F.pmod(F.xxhash64(F.coalesce("source", F.lit(""))), F.lit(1 << 20)) / (1 << 20)
    reached = F.col("base") + F.col("before") + fraction * F.col("doc_tokens")
    keyed = rest.withColumn("reached", reached if even else reached / F.col("source_tokens"))
    edges = keyed.agg(F.percentile_approx("reached", [i / slots for i in range(1, slots)], 10 * slots)).first()[0] or []
    keyed = Bucketizer(splits=[-float("inf"), *sorted(set(edges)), float("inf")], inputCol="reached", outputCol="slot").transform(keyed)
    ahead = lambda w: F.coalesce(F.sum("doc_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each slot, so this window stays small whatever the corpus.
    firsts = keyed.groupBy("slot").agg(F.sum("doc_tokens").alias("doc_tokens")).select("slot", ahead(Window.partitionBy(F.lit(0)).orderBy("slot")).alias("first"))
    within = ahead(Window.partitionBy("slot").orderBy("reached", "source", "block", "before"))
    return keyed.withColumn("within", within).join(F.broadcast(firsts), "slot").withColumn("at", F.col("first") + F.col("within"))


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    unit: int = 256,
    shares: dict[str | None, float] | None = None,
    queues: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Pieces of documents that fill sequences of `length` tokens to one mixture of sources.

    `shares` gives each source's part of a sequence (others share equally what
    is left); without it, sources keep the parts that they have of all tokens.
    A source that runs out leaves its room to the others. The `queues` largest
    sources and those in `shares` have a queue each; the rest are interleaved in
    one, so that they keep their parts too. Every document ends
    in id 1. Only the last sequence is not full.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids
    (little-endian unsigned 32-bit). Null texts count as empty, a null source
    is a source, rows with equal ids are separate documents, other columns
    play no part, and an empty table gives no rows.
    """
    encoded = stored(encode_documents(docs, tokenizer or default_tokenizer(), doc_id, text, source))
    blocks = encoded.groupBy("source", "block").agg(F.sum("doc_tokens").alias("tokens"))
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = sources.orderBy(F.desc("tokens"), "source").limit(queues).collect()
    if shares:
        known = {r.source for r in largest}
        named = F.col("source").isin([n for n in shares if n is not None])
        largest += [r for r in sources.where(named | F.col("source").isNull() if None in shares else named).collect() if r.source not in known]
    every, count = sources.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count("*")).first()
    names = [r.source for r in largest]
    totals = [r.tokens for r in largest] + [every - sum(r.tokens for r in largest)]
    if shares:
        left = max(0.0, 1 - sum(shares.get(n, 0) for n in names)) / max(1, count - sum(n in shares for n in names))
        parts = [shares.get(n, left) for n in names] + [left * (count - len(names))]
    else:
        parts = [t / max(1, every) for t in totals]
    rounds = Rounds(totals, parts, length, unit)

    place = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("source")).cast("int")
    number = F.when(F.col("source").isNull(), names.index(None) if None in names else len(names)).when(place > 0, place - 1).otherwise(len(names))
    of_source = Window.partitionBy("source")
    bases = blocks.select(
        F.col("source").alias("of_source"), F.col("block").alias("of_block"), number.alias("queue"), F.sum("tokens").over(of_source).alias("source_tokens"),
        F.coalesce(F.sum("tokens").over(of_source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
    )
    joined = encoded.join(bases, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
    columns = ["doc_id", "queue", "at", "doc_tokens", "ids"]
    placed = joined.withColumn("at", F.col("base") + F.col("before")).select(columns)
    if totals[-1]:
        shared = F.col("queue") == len(names)
        placed = placed.where(~shared).unionByName(interleaved(joined.where(shared), bool(shares)).select(columns))
    schema = T.StructType([placed.schema["doc_id"], *T._parse_datatype_string("start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").fields])

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, took = [], []
                for i, (queue, at, n, ids) in enumerate(zip(*(part.column(k).to_pylist() for k in (1, 2, 3, 4)), strict=True)):
                    for start, size, sequence, offset in rounds.pieces(queue, at, n):
                        took.append(i)
                        rows.append((start, size, n, sequence, offset, ids[4 * start:4 * (start + size)]))
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch(
                    [part.column(0).take(pa.array(took)), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                    [f.name for f in schema],
                )

    return placed.mapInArrow(cut, schema)
