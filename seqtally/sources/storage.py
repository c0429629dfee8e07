"""Paths and intermediate tables on storage that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What has been written to a Parquet table so far: no rows if it was never begun, or stopped within its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def shared_folder(spark: SparkSession) -> str:
    """The path of a new folder, not yet made, under the cluster's `spark.checkpoint.dir`.

    A local session without that setting gets a folder of its own; on a
    cluster the setting is needed, as executors do not see each other's disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = "file://" + tempfile.mkdtemp(prefix="seqtally-")
        spark.conf.set("spark.checkpoint.dir", base)
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """df, computed once, written as Parquet to the shared folder and read again.

    Later reads take only the columns that they need and survive the loss of
    any executor. The files stay for as long as the cluster keeps its
    checkpoint folder, since the returned table reads them.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_files(rows: DataFrame, table: str) -> None:
    """Replace the rows of all files that occur in ``rows``, in a table partitioned by file_id.

    Each file's rows are brought together first and parted again only where they are many, so that
    the number of part files follows the data, not tasks times files.
    """
    writer = rows.hint("rebalance", "file_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_id").parquet(table)
