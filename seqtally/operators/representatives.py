"""Choice of one representative for each group of near-identical genomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtally.sources.storage import stored


def representatives(held: DataFrame, genomes: DataFrame, least: float = 0.9) -> DataFrame:
    """The representative of every genome: genome, representative, similarity.

    ``held`` has a row for each distinct k-mer of a genome (genome, kmer and, if k-mers were
    dealt out, part), ``genomes`` all genomes.  k-mers that exactly the same genomes hold are
    counted together first, so that what each round reads does not grow with long genomes.  Genomes are taken by the size of their k-mer set, largest first, ties
    the smaller genome first; each joins the most similar representative before it
    if their Jaccard similarity is at least ``least``, and is one itself otherwise.

    No genomes are compared but with representatives.  A genome that is similar to an
    earlier one shares at least the part ``least`` of its k-mers with it, so one
    that is the first open holder of more than the rest must be a representative.
    All such genomes, at least the first open one, are chosen in one round,
    and each round takes away the genomes that are similar to them.  Rounds grow
    with the longest chain of genomes that each wait for the one before, not with their number.
    """
    of_kmer = held.groupBy([c for c in held.columns if c != "genome"]).agg(F.array_sort(F.collect_set("genome")).alias("genomes"))
    alike = of_kmer.groupBy("genomes").agg(F.count("*").alias("kmers"))
    held = stored(alike.withColumn("kmer", F.monotonically_increasing_id())).select("kmer", "kmers", F.explode("genomes").alias("genome"))
    sizes = genomes.select("genome").distinct().join(held.groupBy("genome").agg(F.sum("kmers").alias("size")), "genome", "left")
    waiting = stored(sizes.select("genome", F.coalesce("size", F.lit(0)).alias("size")))
    own = lambda of: of.select("genome", F.col("genome").alias("representative"), F.lit(1.0).alias("similarity"))
    found = [own(waiting.where("size = 0"))]
    waiting = waiting.where("size > 0")
    sets = stored(held.join(waiting, "genome"))
    while not waiting.isEmpty():
        order = F.struct((-F.col("size")).alias("behind"), "genome")
        firsts = sets.join(waiting.select("genome"), "genome", "left_semi").groupBy("kmer", "kmers").agg(F.min(order).alias("first")).groupBy("first").agg(F.sum("kmers").alias("alone"))
        # The small margin keeps rounding from choosing a genome too early.
        chosen = stored(firsts.select("first.genome", (-F.col("first.behind")).alias("size"), "alone").where(F.col("alone") > (1 - least + 1e-9) * F.col("size")).drop("alone"))
        theirs = sets.join(chosen.select("genome"), "genome", "left_semi").select("kmer", F.col("genome").alias("representative"), F.col("size").alias("most"))
        behind = (F.col("size") < F.col("most")) | ((F.col("size") == F.col("most")) & (F.col("genome") > F.col("representative")))
        met = sets.join(theirs, "kmer").where(behind & (F.col("size") >= (least - 1e-9) * F.col("most")))
        shared = met.groupBy("genome", "size", "representative", "most").agg(F.sum("kmers").alias("shared"))
        similarity = F.col("shared") / (F.col("size") + F.col("most") - F.col("shared"))
        near = stored(shared.select("genome", "representative", similarity.alias("similarity")).where(F.col("similarity") >= least))
        found += [own(chosen), near]
        waiting = stored(waiting.join(chosen, "genome", "left_anti").join(near, "genome", "left_anti"))
    best = F.max_by(F.struct("representative", "similarity"), F.struct("similarity", (-F.col("representative")).alias("first"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("genome").agg(best).select("genome", "best.*")
