"""Compact surrogate keys, computed without a join, for jobs that do not depend on id order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from linkrank.operators.edges import page_ids
from linkrank.plans.checkpoints import as_scratch_table


def assign_surrogate_keys(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from page ``id`` to a unique 64-bit ``key``, and the edges using those keys.

    A key is a hash of the id. Colliding ids are rehashed until all keys are unique. Ten billion
    pages produce about three initial collisions.
    """
    ids = as_scratch_table(page_ids(edges))
    collisions_by_attempt: list[list[int]] = []

    def build_key(col_name: str) -> Column:
        page = col(col_name).cast(ids.schema["id"].dataType)
        key_expr = _hashed(page, len(collisions_by_attempt))
        for attempt, collisions in reversed(list(enumerate(collisions_by_attempt))):
            hashed = _hashed(page, attempt)
            key_expr = when(hashed.isin(collisions), key_expr).otherwise(hashed)
        return key_expr

    while (
        collisions := ids.groupBy(build_key("id")).count().filter("count > 1").collect()
    ):
        collisions_by_attempt.append([row[0] for row in collisions])
    endpoints = [build_key(endpoint).alias(endpoint) for endpoint in ("src", "dst")]
    return ids.withColumn("key", build_key("id")), edges.select(endpoints)


def _hashed(page: Column, attempt: int) -> Column:
    return xxhash64(lit(attempt), page)
