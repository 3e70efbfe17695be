"""DataFrame helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from linkrank.plans.checkpoints import as_scratch_table
from linkrank.plans.settings import get_broadcast_threshold, overridden

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_MAX_BROADCAST_KEYS = 500_000
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to a scratch table in shared storage and return that table.

    After an executor loss, at most the current step is recomputed. Spark removes the step's shuffle
    files once the table is written. Spark can split a skewed join key only if both sides are
    shuffled for that join, so materialize an aggregate before joining skewed rows to it.
    """
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        return as_scratch_table(df)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count materialized, fixed-width ``keys`` and broadcast them if there are at most 500,000.

    A broadcast join filters the texts without a shuffle. Above the limit, or if the session
    disables broadcasts, the join shuffles them.
    """
    broadcast_enabled = get_broadcast_threshold(keys.sparkSession) > 0
    return (
        broadcast(keys)
        if broadcast_enabled and keys.count() <= _MAX_BROADCAST_KEYS
        else keys
    )


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitized_text`."""
    return documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    text_hash = xxhash64(sanitized_text()).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash)


def row_digest() -> Column:
    """Return a 128-bit digest of all columns, used to join results back to their source rows."""
    return unhex(md5(to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
