"""Bucket and partition DataFrames by key, without adding or removing rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkrank.functions.buckets import key_bucket
from linkrank.plans.skew import SALT, profile_keys

BUCKET = "bucket"


def with_bucket(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add a ``bucket`` column derived from a string key."""
    return df.withColumn(BUCKET, key_bucket(col(key), num_buckets))


def rebalance_by_bucket(df: DataFrame) -> DataFrame:
    """Co-locate each bucket's rows for writing; Spark splits oversized buckets."""
    return df.hint("rebalance", BUCKET)


def partition_by_key(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``key`` into at least ``num_partitions``, salting only the hot keys."""
    profile = profile_keys(df, [key], num_partitions)
    salted = profile.spread(df, by=df.columns)
    return salted.repartition(profile.partitions, *profile.salted_keys).drop(SALT)
