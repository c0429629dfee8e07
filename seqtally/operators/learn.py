"""Learning from k-mer profiles with Spark ML.

A record's profile is its vector of canonical k-mer frequencies (counts
divided by the record's windows), built by ordinary aggregations and turned
into an ML vector on the JVM side.  Training and prediction use Spark ML
estimators, so they scale with the cluster like any other job.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqtally.operators.analyses import kmer_index
from seqtally.operators.kmers import count_canonical


def profiles(occurrences: DataFrame, k: int, key: str = "record_id") -> DataFrame:
    """key, features: dense vector of 4^k canonical k-mer frequencies (a vector per record)."""
    counts = count_canonical(occurrences, k, [key])
    totals = counts.groupBy(key).agg(F.sum("count").alias("_w"))
    freq = counts.join(totals, key).select(key, kmer_index(F.col("kmer")).cast("int").alias("idx"), (F.col("count") / F.col("_w")).alias("f"))
    dims = 4**k
    grouped = freq.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("idx", "f"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    return grouped.select(key, array_to_vector(dense).alias("features"))


def train_and_predict(features: DataFrame, labels: DataFrame, train_ids: DataFrame, key: str = "record_id") -> DataFrame:
    """Fit a multinomial logistic regression on the training records and label every record.

    ``labels`` holds key, label for labelled records; ``train_ids`` the keys
    allowed for training.  Returns key, organism (one of the trained labels).
    """
    train = features.join(labels, key).join(train_ids, key, "left_semi")
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=1e-4, family="multinomial").fit(
        indexer.transform(train)
    )
    predicted = model.transform(features)
    back = IndexToString(inputCol="prediction", outputCol="organism", labels=indexer.labels)
    return back.transform(predicted).select(key, "organism")


def cluster(features: DataFrame, clusters: int, key: str = "record_id", seed: int = 3) -> DataFrame:
    """k-means over profiles (Lloyd iterations, k-means|| start): key, cluster."""
    model = KMeans(featuresCol="features", k=clusters, seed=seed, maxIter=30).fit(features)
    return model.transform(features).select(key, F.col("prediction").cast("int").alias("cluster"))
