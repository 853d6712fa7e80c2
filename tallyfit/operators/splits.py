"""Train / test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Seeded random split, each row in exactly one part. Part sizes are
    approximate and depend on the partitioning of ``df``."""
    return df.randomSplit(list(weights), seed)


def hash_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of a key: the first 8 hex digits of MD5("<seed>:<key>")
    read as an unsigned integer, modulo ``buckets``. It depends only on the key,
    never on partitioning or row order."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def hash_split(df: DataFrame, key: str, train_share: int = 80, seed: int = 42) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' when bucket < train_share, else 'test')."""
    return (df.withColumn("bucket", hash_bucket(key, seed))
              .withColumn("split", F.when(F.col("bucket") < train_share, "train").otherwise("test")))
