"""Receipt-level utilities: sampling, global numbering, bucket layout and order statistics.

Repeated receipts are drawn separately.  Samplers draw by each receipt's position
in its file, so a seed gives the same rows as long as the files stay as they are;
draws with replacement go by the receipts' values alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.layout import bucket_of, freeze, partition_by, partition_profile, write_by_bucket
from tessera.operators.ordering import kth_smallest, sequential_id
from tessera.operators.sampling import (
    draw_n, number_copies, sample_fraction, sample_n, sample_with_replacement, scan_position,
)
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

DEFAULT_SEED = 7


def number_by_time(receipts: DataFrame) -> DataFrame:
    """``row_id`` 0..N-1 by ``dateTS`` (nulls last), then ``orderID`` (binary)."""
    return sequential_id(receipts, [F.col("dateTS").asc_nulls_last(), F.col("orderID").asc()], "row_id")


def store_buckets(receipts: DataFrame, n: int = 8) -> DataFrame:
    """``orderID``, ``storeID`` and ``bucket`` = storeID mod ``n`` (non-negative)."""
    return receipts.select("orderID", "storeID", bucket_of("storeID", n).alias("bucket"))


def store_bucket_layout(spark: SparkSession, receipts: DataFrame, path: str, n: int = 8) -> DataFrame:
    """Write receipts with each store bucket in its own folder and read the layout back."""
    write_by_bucket(store_buckets(receipts, n), path, "bucket")
    return spark.read.parquet(path).select("orderID", "storeID", F.col("bucket").cast("int"))


def store_partition_profile(receipts: DataFrame, n: int = 8) -> DataFrame:
    """Rows and store-id range of each partition after placing receipts in
    partition ``storeID mod n``; a partition far above the others marks a
    skewed store bucket before a large write or join."""
    placed = partition_by(receipts.select("storeID"), n, "storeID", direct=True)
    return partition_profile(placed, "storeID").select(
        F.col("partition").cast("int"), "rows", F.col("min_key").alias("min_store"),
        F.col("max_key").alias("max_store"))


def draw_receipts(receipts: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` receipts drawn with replacement; the same receipts give the same draws, whatever files they lie in."""
    numbered = freeze(number_copies(receipts, "__copy"))
    return draw_n(numbered, n, seed, by=numbered.columns).drop("__copy")


def amount_kth_smallest(receipts: DataFrame, k: int = 3) -> DataFrame:
    """The exact ``k``-th smallest non-null receipt amount."""
    return kth_smallest(receipts, "receivable", k)


# ---------------------------------------------------------------- jobs over a folder of tables

def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")


def sample_fraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_fraction(_receipts(spark, tables_dir), 0.1, DEFAULT_SEED, by=scan_position())


def sample_with_replacement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_with_replacement(_receipts(spark, tables_dir), 1.5, DEFAULT_SEED, by=scan_position())


def sample_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_n(_receipts(spark, tables_dir), 1000, DEFAULT_SEED, by=scan_position())


def draw_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return draw_receipts(_receipts(spark, tables_dir), 1000)


def sequential_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_by_time(_receipts(spark, tables_dir))


def partition_by_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_bucket_layout(spark, _receipts(spark, tables_dir), new_work_dir(spark, "store_buckets"))


def partition_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_partition_profile(_receipts(spark, tables_dir))


def kth_smallest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_kth_smallest(_receipts(spark, tables_dir))


SEQUENTIAL_ID_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY dateTS ASC NULLS LAST, orderID ASC) - 1 AS BIGINT) AS row_id, *
FROM receipts"""

PARTITION_BY_STORE_SQL = "SELECT orderID, storeID, CAST(storeID % 8 AS INTEGER) AS bucket FROM receipts"

PARTITION_PROFILE_SQL = """
SELECT CAST(((storeID % 8) + 8) % 8 AS INTEGER) AS partition, COUNT(*) AS rows, MIN(storeID) AS min_store,
       MAX(storeID) AS max_store
FROM receipts GROUP BY 1"""

KTH_SMALLEST_SQL = """
SELECT receivable AS value FROM receipts WHERE receivable IS NOT NULL
ORDER BY receivable LIMIT 1 OFFSET 2"""
