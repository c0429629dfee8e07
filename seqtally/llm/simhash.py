"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqtally.sources.storage import shared_folder

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of a whole text.

    A-Z count as a-z and ASCII white space parts words. Each run of `words`
    words, repeats included, has its XXH64 as hash (a shorter text has one run);
    a bit is set if it is in over half the hashes. No words: 0.
    """
    import xxhash

    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return 0
    joined, size = b" ".join(split), min(words, len(split))
    ends = (np.cumsum([len(w) + 1 for w in split]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends)]
    digest, counts, runs = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64), len(split) - size + 1
    for at in range(0, runs, 1 << 14):
        stop = min(runs, at + (1 << 14))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:stop], ends[at + size - 1:stop + size - 1], strict=True)], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and `print`, the signed fingerprint, of every document."""
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([chosen.schema["doc_id"], T.StructField("print", T.LongType())])

    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([fingerprint(t.as_py(), words) for t in batch.column(1)], pa.int64())], ["doc_id", "print"])

    return chosen.mapInArrow(hashed, schema)


def links(prints: DataFrame, distance: int = 2, dense: int = 64) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most `distance` bits apart, enough to join every group.

    The 64 bits lie on a ring of 2 * distance + 1 segments. If two
    fingerprints differ in at most `distance` bits, then from some segment on
    every chain of n segments holds at most n * distance / (2 * distance + 1)
    differences: none in the first two. Fingerprints therefore meet on two
    neighbouring segments, pairs whose longer chains exceed their budget go,
    and the full distance decides on the rest.

    Where more than `dense` fingerprints meet, pairs would grow with the
    square. There, each fingerprint names every value within one bit of it and
    links to the smallest that names the same value, which joins the same groups.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2 bits")
    segments = 2 * distance + 1
    cuts = [BITS * i // segments for i in range(segments + 1)]

    def mask(first: int, count: int):
        bits = sum(((1 << (cuts[k % segments + 1] - cuts[k % segments])) - 1) << cuts[k % segments] for k in range(first, first + count))
        return F.lit(bits - (1 << 64) if bits >> 63 else bits)

    keyed = prints.select("print", F.explode(F.array(*(F.struct(F.lit(i).alias("first"), F.col("print").bitwiseAND(mask(i, 2)).alias("shared")) for i in range(segments)))).alias("k")).select("print", "k.*")
    met = keyed.groupBy("first", "shared").agg(F.count("*").alias("n")).where("n > 1")
    members = keyed.join(met, ["first", "shared"])
    few = members.where(F.col("n") <= dense)
    pairs = few.select("first", "shared", F.col("print").alias("a")).join(few.select("first", "shared", F.col("print").alias("b")), ["first", "shared"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= distance
    for count in range(3, segments):
        chain = F.lit(None)
        for first in range(segments):
            chain = F.when(F.col("first") == first, F.bit_count(differ.bitwiseAND(mask(first, count)))).otherwise(chain)
        within = (chain <= count * distance // segments) & within
    near = pairs.where(within).select("a", "b")
    changes = F.array(F.lit(0).cast("long"), *(F.lit((1 << b) - (1 << 64) if b == 63 else 1 << b) for b in range(BITS)))
    named = members.where(F.col("n") > dense).select("print").distinct().select("print", F.explode(changes).alias("change")).select("print", F.col("print").bitwiseXOR(F.col("change")).alias("value"))
    if distance == 1:
        # One bit apart: one of the two names the other itself.
        named = named.join(prints.select(F.col("print").alias("value")), "value", "left_semi")
    hubs = named.groupBy("value").agg(F.min("print").alias("a"), F.max("print").alias("most")).where("a < most").select("value", "a")
    stars = named.join(hubs, "value").select("a", F.col("print").alias("b")).where("a < b")
    return near.unionByName(stars).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node of its component.

    In turn, every node's larger and then its smaller neighbours are tied to the
    smallest that it knows, until nothing changes. Each step is one aggregate
    and one join and is kept in the checkpoint folder.
    """
    def signed(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, before = signed(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b"))
    while before[0]:
        # Larger neighbours go to the smallest of the node and all its neighbours.
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        least = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        # Smaller neighbours and the node itself go to the smallest of them.
        least = large.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
        small = large.join(least, large.b == least.u).select(F.col("m").alias("a"), F.explode(F.array("a", "u")).alias("b")).where("a < b")
        edges, after = signed(small)
        if after == before:
            break
        before = after
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(edges.select("a", "a").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most `distance` bits are linked;
    component_id is the smallest doc_id that links reach, the document's own
    included (null only where all of them are null). Texts that are null or
    hold no words have fingerprint zero and are linked like any other. Repeated
    rows stay, other columns play no part, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    every = fingerprints(docs, words, doc_id, text).checkpoint()
    distinct = every.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = components(links(distinct.select("print"), distance))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(ids, "root").select("print", "component_id")
    return every.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
