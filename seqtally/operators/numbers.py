"""k-mers as numbers, two bits a base (A=0, C=1, G=2, T=3), formed for many sequences at once.

Numbers are compared and counted much faster than text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from seqtally.functions.bases import BASES

#: Chunks that are read at once.
ROWS = 64

DIGITS = np.full(256, 4, np.uint8)
DIGITS[list(BASES.encode())] = range(4)


def joined(texts: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all texts, 4 for N and behind each text, with k more at the end, and where each text starts."""
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return DIGITS[np.frombuffer(("N".join(texts) + "N" * k).encode(), np.uint8)], starts


def whole_windows(digits: np.ndarray, k: int) -> np.ndarray:
    """The places at which k digits without N start."""
    unknown = np.concatenate([[0], np.cumsum(digits == 4)])
    return np.flatnonzero(unknown[k:] == unknown[:-k])


def numbers(digits: np.ndarray, k: int) -> np.ndarray:
    """The number that each k neighbouring digits form; N counts as A."""
    digits = (digits & 3).astype(np.uint64)
    out = np.zeros(len(digits) - k + 1, np.uint64)
    for i in range(k):
        out = out << np.uint64(2) | digits[i : i + len(out)]
    return out


def turned_numbers(digits: np.ndarray, k: int) -> np.ndarray:
    """The numbers of the reverse complements."""
    return numbers(3 - (digits[::-1] & 3), k)[::-1]


def from_texts(chunked: DataFrame, keep: Sequence[str], made: str, make: Callable) -> DataFrame:
    """keep... and the columns ``made`` (names with types), which ``make`` gives for a list of texts, after the text's row."""
    names = [*keep, *[field.split()[0] for field in made.split(", ")]]

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                row, *columns = make(rows.column("seq").to_pylist())
                yield pa.RecordBatch.from_arrays([*rows.select(list(keep)).take(pa.array(row)).columns, *map(pa.array, columns)], names)

    fields = [f"`{c}` {chunked.schema[c].dataType.simpleString()}" for c in keep]
    return chunked.select(*keep, "seq").mapInArrow(read, ", ".join([*fields, made]))


def longest_numbers(chunked: DataFrame, k: int, chunk: int) -> DataFrame:
    """At each of the first ``chunk`` places of a chunk, the longest window without N of up to k bases: size, number and turned, its reverse complement."""

    def make(texts):
        digits, starts = joined(texts, k)
        place = np.arange(len(digits))
        end = np.minimum.accumulate(np.where(digits == 4, place, len(digits))[::-1])[::-1]
        at = np.flatnonzero(digits[: len(digits) - k + 1] != 4)
        row = np.searchsorted(starts, at, "right") - 1
        owned = at - starts[row] < chunk
        at, row = at[owned], row[owned]
        size = np.minimum(end[at] - at, k)
        bits = (2 * size).astype(np.uint64)
        number = numbers(digits, k)[at] >> np.uint64(2 * k) - bits
        turned = turned_numbers(digits, k)[at] & (np.uint64(1) << bits) - np.uint64(1)
        return row, size.astype(np.int32), number.view(np.int64), turned.view(np.int64)

    return from_texts(chunked, [], "size int, number long, turned long", make)


def task_counts(chunked: DataFrame, k: int) -> DataFrame:
    """Canonical k-mers as text with their counts, each task's own: kmer, count.  A task needs memory for 4^k numbers, so k must be small."""

    def read(batches):
        import pyarrow as pa

        total = np.zeros(4**k, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                digits, _ = joined(batch["seq"].slice(at, ROWS).to_pylist(), k)
                least = np.minimum(numbers(digits, k), turned_numbers(digits, k))[whole_windows(digits, k)]
                total += np.bincount(least.view(np.int64), minlength=4**k)
        found = np.flatnonzero(total)
        letters = np.frombuffer(BASES.encode(), np.uint8)
        for at in range(0, len(found), 1 << 16):
            some = found[at : at + (1 << 16)]
            texts = letters[some[:, None] >> 2 * np.arange(k)[::-1] & 3].tobytes()
            ends = pa.py_buffer(np.arange(0, len(texts) + 1, k, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(len(some), ends, pa.py_buffer(texts)), pa.array(total[some])], ["kmer", "count"])

    return chunked.select("seq").mapInArrow(read, "kmer string, count long")
