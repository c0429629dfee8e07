"""Importance resampling: documents drawn so that their n-grams resemble those of a target set."""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.sources.storage import stored

BUCKETS = 10000
#: ASCII digits and small letters, and every byte of other characters.
IN_WORD = np.array([b > 127 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
#: The five prime numbers of xxhash64.
PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Texts are counted in stretches of about so many bytes.
STRETCH = 1 << 18


def spans_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """The eight bytes from start + step on of each n-gram, as one number; bytes behind its end count as zero."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    size = np.clip(ends - starts - step, 0, 8).astype(np.uint64)
    at = np.minimum(starts + step, len(data) - 8)
    mask = np.where(size == 8, FULL, (np.uint64(1) << (size % np.uint64(8) * np.uint64(8))) - np.uint64(1))
    return eight[at] & mask


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The xxhash64 of each n-gram. Those under 32 bytes, nearly all, are hashed together, eight bytes of each at a time."""
    import xxhash

    def mix(h, x, turn, by, plus):
        h = h ^ x
        return (h << np.uint64(turn) | h >> np.uint64(64 - turn)) * by + plus

    p1, p2, p3, p4, p5 = (np.uint64(p) for p in PRIMES)
    size = ends - starts
    h = size.astype(np.uint64) + p5
    for step in (0, 8, 16):
        whole = np.flatnonzero(size >= step + 8)
        x = spans_at(data, starts[whole], ends[whole], step) * p2
        h[whole] = mix(h[whole], (x << np.uint64(31) | x >> np.uint64(33)) * p1, 27, p1, p4)
    rest = spans_at(data, starts + size // 8 * 8, ends, 0)
    four = np.flatnonzero(size & 4)
    h[four] = mix(h[four], (rest[four] & np.uint64(0xFFFFFFFF)) * p1, 23, p2, p3)
    rest[four] >>= np.uint64(32)
    for i in range(3):
        one = np.flatnonzero(size & 3 > i)
        h[one] = mix(h[one], (rest[one] >> np.uint64(8 * i) & np.uint64(255)) * p5, 11, p1, np.uint64(0))
    h = (h ^ h >> np.uint64(33)) * p2
    h = (h ^ h >> np.uint64(29)) * p3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(size >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return h


def table_slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram data[start:end] its slot, and for each slot one n-gram that fills it.

    An open-addressed table with the xxhash64 of an n-gram as key: all n-grams
    try their slot at once, those that find other bytes there go on to the next
    slot. Slots are numbered without gaps in the result.
    """
    data = np.append(data, np.zeros(8, np.uint8))
    keys, sizes = xxhash64(data, starts, ends), ends - starts
    size = 1 << max(4, (2 * len(keys)).bit_length())
    owner = np.full(size, -1, dtype=np.int64)
    place = (keys & np.uint64(size - 1)).astype(np.int64)
    open_ones = np.arange(len(keys))
    while len(open_ones):
        at = place[open_ones]
        free = owner[at] < 0
        owner[at[free]] = open_ones[free]
        first = owner[at]
        same = (keys[first] == keys[open_ones]) & (sizes[first] == sizes[open_ones])
        left, step = np.flatnonzero(same & (first != open_ones)), 0
        while len(left):
            mine, theirs = open_ones[left], first[left]
            equal = spans_at(data, starts[mine], ends[mine], step) == spans_at(data, starts[theirs], ends[theirs], step)
            same[left[~equal]] = False
            step += 8
            left = left[equal & (sizes[mine] > step)]
        open_ones = open_ones[~same]
        place[open_ones] = (place[open_ones] + 1) & (size - 1)
    filled = np.flatnonzero(owner >= 0)
    number = np.zeros(size, dtype=np.int64)
    number[filled] = np.arange(len(filled))
    return number[place], owner[filled]


class Features:
    """The n-grams of up to `longest` words of some texts, each distinct one in a slot with its bucket and count."""

    def __init__(self, data: np.ndarray, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int, fresh: int = 0, buckets: int = BUCKETS):
        runs = [(i, i + n) for n in range(longest) for i in [np.arange(max(0, len(starts) - n))]]
        first, last = (np.concatenate(x) for x in zip(*runs, strict=True))
        # A run stays within its text, and one of the words carried over from the stretch before is counted there.
        kept = (owners[first] == owners[last]) & (last >= fresh)
        first, last = first[kept], last[kept]
        self.owners = owners[first]
        self.slots, chosen = table_slots(data, starts[first], ends[last])
        raw = data.tobytes()
        self.buckets = np.array([zlib.crc32(raw[a:b]) % buckets for a, b in zip(starts[first[chosen]].tolist(), ends[last[chosen]].tolist(), strict=True)], dtype=np.int64)
        self.counts = np.bincount(self.slots, minlength=len(chosen))


def plain_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of UTF-8 bytes with one space behind each, their starts and ends there, and their starts in data. Only A-Z lose their case."""
    data = LOWER[data]
    inside = np.append(IN_WORD[data], False)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    origin, stops = edges[::2], edges[1::2]
    data = np.append(data, np.uint8(32))
    data[stops] = 32
    inside[stops] = True
    sizes = stops - origin
    ends = np.cumsum(sizes + 1) - 1
    return data[inside], ends - sizes, ends, origin


def text_features(texts, longest: int):
    """(number of each stretch's first text, texts, words of each, Features) over stretches of an Arrow array of strings, long texts in several."""
    import pyarrow as pa

    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        count = max(1, int(np.searchsorted(bounds, bounds[first] + STRETCH, side="right")) - 1 - first)
        low, high, carried = bounds[first], bounds[first + count], np.zeros(0, np.uint8)
        while True:
            stop = high
            if high - low > 2 * STRETCH:
                # A long text ends its stretch behind a word.
                breaks = np.flatnonzero(~IN_WORD[LOWER[content[low + STRETCH:high]]][:STRETCH])
                stop = low + STRETCH + breaks[0] if len(breaks) else high
            # Texts are parted by a space that belongs to neither.
            shift = np.arange(count)
            part = np.insert(content[low:stop], bounds[first + 1:first + count] - low, 32) if count > 1 else content[low:stop]
            data, starts, ends, origin = plain_words(np.concatenate([carried, part]))
            owners = np.searchsorted(bounds[first:first + count] - low + shift, origin, side="right") - 1 if count > 1 else np.zeros(len(starts), np.int64)
            fresh = int(np.searchsorted(origin, len(carried)))
            yield first, count, np.bincount(owners[fresh:], minlength=count), Features(data, owners, starts, ends, longest, fresh)
            if stop == high:
                break
            keep = max(0, len(starts) - longest + 1)
            carried = data[starts[keep]:] if keep < len(starts) else np.zeros(0, np.uint8)
            low = stop
        first += count


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 2) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; only these sums reach the driver."""
    def count(batches):
        import pyarrow as pa

        sums = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, _, found in text_features(batch.column(0), longest):
                np.add.at(sums, found.buckets, found.counts)
        full = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(full), pa.array(sums[full])], ["bucket", "n"])

    sums = np.zeros(BUCKETS, dtype=np.int64)
    for r in docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[r.bucket] = r.n
    return sums


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, rounded down."""
    s, t = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = 2) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of a text's n-grams rounded down (0 without any)."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], *T._parse_datatype_string("n_words long, n_features long, weight long").fields])

    def weigh(batches):
        import pyarrow as pa

        for batch in batches:
            words, features, total = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for first, count, new, found in text_features(batch.column(1), longest):
                words[first:first + count] += new
                features[first:first + count] += np.bincount(found.owners, minlength=count)
                np.add.at(total, first + found.owners, gains[found.buckets][found.slots])
            yield pa.record_batch([batch.column(0), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))], schema.names)

    return chosen.mapInArrow(weigh, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on seed and id alone, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw(weighted: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    """weighted with `score` and `rank`: the highest scores of `percent` per cent of the documents with enough words, from 1; others have none."""
    scored = stored(weighted.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    enough = F.col("n_words") >= least_words
    # Scores are whole thousandths of logarithms, so this table has at most some 100,000 rows at any corpus size.
    counts = scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    highest = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))
    above = stored(counts.select("score", (F.sum("n").over(highest) - F.col("n")).alias("above"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("all")))
    reached = above.where(F.col("above") < F.floor(F.col("all") * percent / 100)).withColumn("places", F.floor(F.col("all") * percent / 100))
    lowest = reached.agg(F.min("score")).first()[0]
    drawn = enough & (F.col("score") >= F.lit(lowest)) if lowest is not None else F.lit(False)
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(drawn).join(F.broadcast(reached), "score").withColumn("rank", rank)
    columns = [*scored.columns]
    return ranked.select(*columns, F.when(rank <= F.col("places"), rank).cast("long").alias("rank")).unionByName(
        scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, seed: int = 7, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    A document weighs more the more its n-grams are those of the `target` texts.
    With a random part that depends on its id alone, this makes its score; of the
    documents with `least_words` words, the `percent` per cent of highest scores
    are drawn without replacement and ranked from 1, ties by doc_id. Texts are
    read twice, for the sums of all n-grams and for the weights, so that
    nothing of their size is stored.

    Null and empty texts have no words and weight 0; whole texts count, long ones in
    stretches. Rows with equal ids are separate documents. Other columns play no
    part. An empty target makes all documents about equal; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))
    return draw(document_weights(docs, gains, doc_id, text, longest), percent, least_words, seed)
