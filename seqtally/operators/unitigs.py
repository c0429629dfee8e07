"""Unitigs: the longest sequences of overlapping k-mers without a branch.

A junction is what two neighbouring k-mers share, k-1 bases.  It joins them
when only one k-mer ends in it and only one starts with it.  Sequences are cut
at all junctions that don't, and at those where any sequence starts or ends.
Two pieces that share a k-mer are then equal, on either strand, so each
distinct piece is kept once.  Only pieces that met at the end of a sequence
are left to be joined, far fewer than k-mers; their chains are followed by
pointer doubling, in as many rounds as the logarithm of the longest one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtally.functions.bases import canonical, reverse_complement
from seqtally.operators.kmers import kmers
from seqtally.operators.layout import record_chunks, tasks
from seqtally.operators.numbers import joined, numbers, turned_numbers
from seqtally.operators.stretches import SEED, dealt
from seqtally.sources.storage import stored

#: Bits of a junction by the digits of the bases before it and behind it: four for each side, and one where a sequence starts or ends.
SEQUENCE_END = 256
BEFORE, BEHIND = np.array([1, 2, 4, 8, SEQUENCE_END]), np.array([16, 32, 64, 128, SEQUENCE_END])
#: The same bits read on the other strand.
TURNED_BEFORE, TURNED_BEHIND = np.array([128, 64, 32, 16, SEQUENCE_END]), np.array([8, 4, 2, 1, SEQUENCE_END])
ONE_BASE = np.array([n.bit_count() == 1 for n in range(16)])
#: Junctions that one task compares, about.
JUNCTIONS = 1 << 22


def names(digits: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands for the ``size`` bases at each place, and for their reverse complement; both sort like numbers."""
    if size <= 32:
        return numbers(digits, size)[places], turned_numbers(digits, size)[places]
    steps = [(at, min(32, size - at)) for at in range(0, size, 32)]
    as_is = [numbers(digits, n)[places + at] for at, n in steps]
    turned = [turned_numbers(digits, n)[places + size - at - n] for at, n in steps]
    text = lambda words: np.stack(words, 1).astype(">u8").view(f"S{8 * len(words)}").ravel()
    return text(as_is), text(turned)


def read_junctions(texts: list[str], size: int):
    """All junctions of stretches that have one more character at either end: the stretch, the place in it, canonical name and bits."""
    digits, starts = joined(texts, size + 1)
    count = np.diff(starts) - size - 2
    row = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + 1
    at = starts[row] + place
    name, other = names(digits, at, size)
    before, behind = digits[at - 1], digits[at + size]
    bits = np.where(name <= other, BEFORE[before] | BEHIND[behind], 0) | np.where(name >= other, TURNED_BEFORE[before] | TURNED_BEHIND[behind], 0)
    return row, place, np.where(name <= other, name, other), bits.astype(np.int16)


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each junction once, in order, with all its bits."""
    name, bits = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(name)
    name = name[order]
    first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    return name[first], np.bitwise_or.reduceat(bits[order], first)


def cut_places(runs: DataFrame, k: int) -> DataFrame:
    """The places at which sequences are cut: run_id, pos (from 1), and the junction there if it joins the pieces on both sides.

    Stretches of sequence are moved to where all equal junctions meet, in so many parts that each stays small.
    A task keeps its stretches and each distinct junction once.
    """
    size = k - 1
    edged = record_chunks(runs.select("run_id", F.concat(F.lit("N"), "run", F.lit("N")).alias("run")), ["run_id"], "run", k + 1)
    bases = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    stretches = dealt(edged, size, ["run_id"], seed=min(SEED, size), beside=1, parts=max(tasks(runs), bases // JUNCTIONS))

    def read(batches):
        import pyarrow as pa

        held, found, waiting = [], [], 0
        for batch in batches:
            held.append(batch)
            found.append(read_junctions(batch["seq"].to_pylist(), size)[2:])
            waiting += len(found[-1][0])
            if waiting > max(JUNCTIONS // 4, len(found[0][0])):
                found, waiting = [merged(found)], 0
        if not held:
            return
        known, bits = merged(found)
        joins = ONE_BASE[bits & 15] & ONE_BASE[bits >> 4 & 15]
        cuts = ~joins | (bits >= SEQUENCE_END)
        for batch in held:
            texts = batch["seq"].to_pylist()
            row, place, name, _ = read_junctions(texts, size)
            which = np.searchsorted(known, name)
            here = np.flatnonzero(cuts[which])
            row, place, joining = row[here], place[here], joins[which[here]]
            junctions = [texts[r][p : p + size] if j else None for r, p, j in zip(row.tolist(), place.tolist(), joining.tolist(), strict=True)]
            pos = batch["start"].to_numpy(zero_copy_only=False)[row] + place
            yield pa.RecordBatch.from_arrays([batch["run_id"].take(pa.array(row)), pa.array(pos), pa.array(junctions, pa.string())], ["run_id", "pos", "junction"])

    return stretches.select("run_id", "start", "seq").mapInArrow(read, "run_id long, pos long, junction string")


def pieces(runs: DataFrame, cuts: DataFrame, k: int) -> DataFrame:
    """The distinct sequences between neighbouring cut junctions, junctions included, in canonical form."""
    of_run = cuts.groupBy("run_id").agg(F.array_sort(F.collect_list("pos")).alias("at"))
    part = lambda i: F.substring(F.col("bytes"), F.get("at", i).cast("int"), (F.get("at", i + 1) - F.get("at", i) + k - 1).cast("int")).cast("string")
    cut = runs.join(of_run, "run_id").select("at", F.col("run").cast("binary").alias("bytes"))
    return cut.select(F.explode(F.transform(F.sequence(F.lit(0), F.size("at") - 2), part)).alias("piece")).select(canonical("piece").alias("piece")).distinct()


def followed(links: DataFrame) -> DataFrame:
    """The place of every node in its chain, from links (before, behind) of nodes that have at most one of each.

    Returns node, head, place (from 0) and closed.  Each round doubles how far
    back a node sees.  A chain without a start is closed; its least node is then its head.
    """
    nodes = links.select(F.col("behind").alias("node"), F.col("before").alias("top"), F.lit(1).cast("long").alias("place"), F.lit(False).alias("done"))
    heads = links.select(F.col("before").alias("node")).join(nodes, "node", "left_anti")
    known = nodes.unionByName(heads.select("node", F.col("node").alias("top"), F.lit(0).cast("long").alias("place"), F.lit(True).alias("done")))
    known = stored(known.withColumn("least", F.least("node", "top")).withColumn("news", ~F.col("done")))
    while not known.where("news").isEmpty():
        ahead = known.select(F.col("node").alias("top"), F.col("top").alias("far"), F.col("place").alias("more"), F.col("done").alias("end"), F.col("least").alias("low"))
        least = F.least("least", "low")
        known = stored(
            known.where("done").withColumn("news", F.lit(False)).unionByName(
                known.where("not done").join(ahead, "top").select(
                    "node", F.col("far").alias("top"), (F.col("place") + F.col("more")).alias("place"), F.col("end").alias("done"), least.alias("least"),
                    (F.col("end") | (least < F.col("least"))).alias("news"),
                )
            )
        )
    chains = known.where("done").select("node", F.col("top").alias("head"), "place", F.lit(False).alias("closed"))
    rings = known.where("not done").select(F.col("node").alias("behind"), "least")
    if rings.isEmpty():
        return chains
    single = rings.where("behind = least").select(F.col("least").alias("node"), F.col("least").alias("head"), F.lit(0).cast("long").alias("place"))
    opened = followed(links.join(rings.where("behind != least"), "behind").select("before", "behind")).select("node", "head", "place")
    return chains.unionByName(opened.unionByName(single).distinct().withColumn("closed", F.lit(True)))


def rotated(rings: DataFrame, k: int) -> DataFrame:
    """Closed sequences (head, sequence), of which only those stay that hold the least k-mer of both strands as written, begun there."""
    least = kmers(record_chunks(rings, ["head"], "sequence", k), k, ["head"]).groupBy("head").agg(F.min("kmer").alias("first"), F.min(canonical("kmer")).alias("of_both"))
    size = F.length("sequence") - (k - 1)
    around = F.expr(f"repeat(left(sequence, length(sequence) - {k - 1}), cast(ceil({k} / (length(sequence) - {k - 1})) as int) + 2)")
    kept = rings.join(least.where("first = of_both"), "head")
    return kept.select(F.substring(around, F.call_function("instr", F.col("sequence"), F.col("first")), size + k - 1).alias("sequence"))


def unitigs(sequences: DataFrame, k: int = 21, bases: str = "bases") -> DataFrame:
    """The unitigs of all k-mers without N in a column of normalised bases: sequence and length.

    A unitig and its reverse complement make one row, the smaller of the two.
    A closed one begins with the least k-mer of both and goes once around.
    Every k-mer lies in one row only.  k must be odd, so that no k-mer is its own
    reverse complement.  Sequences that are null or shorter than k give nothing.
    """
    if k < 3 or k % 2 == 0:
        raise ValueError(f"k must be odd and at least 3, got {k}")
    apart = sequences.select(F.explode(F.split(bases, "N+")).alias("run")).where(F.length("run") >= k).distinct()
    runs = stored(apart.withColumn("run_id", F.monotonically_increasing_id()))
    cuts = stored(cut_places(runs, k))
    parts = stored(pieces(runs, cuts, k))

    # Each piece is read in both directions; its first k-mer names it, as no other piece has that one.
    both = parts.select("piece", F.explode(F.array_distinct(F.array("piece", reverse_complement("piece")))).alias("text"))
    ends = both.select("piece", F.left("text", F.lit(k)).alias("node"), F.left("text", F.lit(k - 1)).alias("head"), F.right("text", F.lit(k - 1)).alias("tail"))
    joining = cuts.where("junction is not null").select(F.explode(F.array("junction", reverse_complement("junction"))).alias("tail")).distinct()
    links = stored(ends.join(joining, "tail").select(F.col("node").alias("before"), "tail").join(ends.select(F.col("head").alias("tail"), F.col("node").alias("behind")), "tail").select("before", "behind"))
    chains = stored(followed(links))
    text = both.withColumn("node", F.left("text", F.lit(k)))
    alone = parts.withColumn("node", F.left("piece", F.lit(k))).join(chains, "node", "left_anti").select(F.col("piece").alias("sequence"))
    rest = F.when(F.col("place") == 0, F.col("text")).otherwise(F.substring("text", k, 2**31 - 1))
    whole = text.join(chains, "node").groupBy("head", "closed").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", rest.alias("t")))), lambda x: x["t"]), "").alias("sequence")
    )
    whole = stored(whole)
    open_ones = whole.where("not closed").select(canonical("sequence").alias("sequence")).distinct()
    return alone.unionByName(open_ones).unionByName(rotated(whole.where("closed"), k)).select("sequence", F.length("sequence").cast("long").alias("length"))
