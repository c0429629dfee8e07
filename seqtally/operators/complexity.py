"""Low-complexity regions: stretches in which few triplets of bases repeat often."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seqtally.operators.layout import record_chunks


def simple_regions(bases: bytes, longest: int = 64, limit: float = 2.0) -> list[tuple[int, int]]:
    """Runs (start, end) of positions that lie in a simple interval of normalised bases.

    An interval's score is the number of pairs of equal triplets in it, divided
    by its triplets less one.  It is simple when that is above ``limit`` and no
    interval inside it scores higher.  All intervals of one length are scored at once, from those one
    and two triplets shorter.
    """
    letters = np.frombuffer(bases, dtype=np.uint8)
    if len(letters) < 4:
        return []
    triplets = letters[:-2].astype(np.int64) << 16 | letters[1:-1].astype(np.int64) << 8 | letters[2:]
    known = np.ones(len(triplets), dtype=bool)
    for i in range(3):
        known &= letters[i:len(letters) - 2 + i] != ord("N")
    whole, pairs, inner = known, np.zeros(len(triplets), np.int64), np.zeros(len(triplets) + 1, np.int64)
    best, edges = np.zeros(len(triplets)), np.zeros(len(letters) + 1, np.int64)
    for size in range(2, min(longest - 2, len(triplets)) + 1):
        pairs, inner = pairs[:-1] + pairs[1:] - inner[1:-1] + (triplets[:1 - size] == triplets[size - 1:]), pairs
        whole = whole[:-1] & known[size - 1:]
        score, inside = np.where(whole, pairs / (size - 1), 0), np.maximum(best[:-1], best[1:])
        starts = np.flatnonzero((score > limit) & (score >= inside))
        edges[starts] += 1
        np.subtract.at(edges, starts + size + 2, 1)
        best = np.maximum(score, inside)
    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True))


def low_complexity(records: DataFrame, key: str = "record_id", bases: str = "bases", longest: int = 64) -> DataFrame:
    """Simple regions of each record's chunks: key, start_pos, end_pos (1-based, both included).

    A chunk goes on for as long as an interval that begins in it may, so every
    interval is seen whole; regions of neighbouring chunks may overlap or touch.
    """
    cut = record_chunks(records, [key], bases, longest, shortest=4)
    schema = T.StructType([records.schema[key], *T._parse_datatype_string("start_pos long, end_pos long").fields])

    def find(batches):
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, rows, found = batch.slice(at, 64), [], []
                for i, (start, seq) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)):
                    regions = simple_regions(seq.encode(), longest)
                    rows += [i] * len(regions)
                    found += [(start + a + 1, start + b) for a, b in regions]
                yield pa.record_batch([part.column(0).take(pa.array(rows, pa.int64())), *(pa.array([f[i] for f in found], pa.int64()) for i in range(2))], schema.names)

    return cut.select(key, "start", "seq").mapInArrow(find, schema)
