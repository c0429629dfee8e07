"""Exact histogram of encoded document lengths, with the totals of every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqtally.llm.tokens import WordEncoder, default_tokenizer
from seqtally.sources.storage import stored

BLOCK = 64


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """One row `tokens` per document: the number of ids of its whole text; null texts have 0."""
    path = tokenizer or default_tokenizer()

    def lengths(batches):
        import pyarrow as pa

        encoder = WordEncoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                texts = batch.column(0).slice(at, 128).to_pylist()
                yield pa.record_batch([pa.array(encoder.lengths(texts), pa.int64())], ["tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(lengths, "tokens long")


def length_report(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """One row per distinct length L, shortest first in meaning, with exact totals.

    `documents` have exactly L tokens and `longer` have more; `share_within`
    is the share of documents of at most L tokens, so the first L at which it
    reaches q is the q-quantile; `total_tokens` is the sum over all documents,
    and `truncated_tokens` what is left of it when each is cut to L tokens.
    For a limit between two lengths, add `longer` tokens for each step above
    the lower one. An empty table gives no rows.
    """
    # Both uses of the histogram below read it from storage, so that texts are encoded once.
    counts = stored(encoded_lengths(docs, tokenizer, text).groupBy("tokens").agg(F.count("*").alias("documents")))
    counts = counts.withColumn("block", F.floor(F.col("tokens") / BLOCK))
    sums = [F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("tokens")).alias("t")]
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    # One row for each block of lengths, so the ordering of all of them is small.
    blocks = counts.groupBy("block").agg(*sums).select(
        "block",
        F.coalesce(F.sum("n").over(after), F.lit(0)).alias("n_after"),
        F.sum("n").over(every).alias("n_all"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
        F.sum("t").over(every).alias("t_all"),
    )
    above = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("n_after") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.col("t_after") + F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(above), F.lit(0))
    return (
        counts.join(blocks, "block")
        .select("tokens", "documents", "n_all", "t_all", longer.alias("longer"), longer_tokens.alias("longer_tokens"))
        .select(
            "tokens",
            "documents",
            "longer",
            (1 - F.col("longer") / F.col("n_all")).alias("share_within"),
            F.col("t_all").alias("total_tokens"),
            (F.col("t_all") - F.col("longer_tokens") + F.col("longer") * F.col("tokens")).alias("truncated_tokens"),
        )
    )
