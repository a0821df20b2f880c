"""Physical layout: partition placement, profiling and storage by bucket."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import quoted
from tessera.session import new_work_dir


def tag_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the index of the partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())


def partition_by(df: DataFrame, n: int, key: str | Column, direct: bool = False) -> DataFrame:
    """Place rows by key: by hash of the key, or (``direct``) in partition ``key mod n``."""
    k = quoted(key) if isinstance(key, str) else key
    if direct:
        return df.repartitionById(n, F.pmod(k, F.lit(n)).cast("int"))
    return df.repartition(n, k)


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows and key range per partition, for spotting skew."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(quoted(key)).alias("min_key"), F.max(quoted(key)).alias("max_key")
    )


def bucket_of(key: str | Column, n: int) -> Column:
    """Non-negative remainder of ``key`` divided by ``n``."""
    k = quoted(key) if isinstance(key, str) else key
    return F.pmod(k, F.lit(n)).cast("int")


def write_by_bucket(df: DataFrame, path: str, bucket_col: str, mode: str = "overwrite",
                    fmt: str = "parquet") -> None:
    """Store each bucket in its own folder (``bucket_col=<b>``).

    Rows are not funnelled into one task per bucket: every task writes the
    buckets it holds, so a hot bucket is written in parallel.  Sorting within
    partitions keeps one open file per task at a time.
    """
    (df.sortWithinPartitions(bucket_col).write.mode(mode).format(fmt)
     .partitionBy(bucket_col).save(path))


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Compute a shared intermediate table once for several actions."""
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared work folder and read it back.

    Iterative algorithms (k-means, trees, ALS) scan their input many times;
    a frozen input is computed once and, unlike a cache, survives the loss of
    an executor without recomputing the whole lineage.  A Parquet table is
    written in a single pass, where a reliable RDD checkpoint runs its input
    twice (once to count, once to save) unless it is also cached.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "frozen")
    df.write.parquet(path)
    return spark.read.parquet(path)
