"""Hash bucketing based on ``String.hashCode``, so any JVM program can compute an id's bucket."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, shiftright, split, when

_HASH_MULTIPLIER = 31
_HASH_MODULUS = 2**32

# UTF-16 encodes code points from U+10000 up as a surrogate pair, with ten bits in each surrogate.
_FIRST_SUPPLEMENTARY = 0x10000
_HIGH_SURROGATE = 0xD800
_LOW_SURROGATE = 0xDC00


def _update_hash(state: Column, character: Column) -> Column:
    code_point = F.ascii(character)
    offset = code_point - _FIRST_SUPPLEMENTARY
    high = shiftright(offset, 10) + _HIGH_SURROGATE
    low = offset.bitwiseAND(0x3FF) + _LOW_SURROGATE
    bmp_hash = state * _HASH_MULTIPLIER + code_point
    surrogate_pair_hash = (state * _HASH_MULTIPLIER + high) * _HASH_MULTIPLIER + low
    return when(offset < 0, bmp_hash).otherwise(surrogate_pair_hash) % _HASH_MODULUS


def string_hash(text: Column) -> Column:
    """Compute the signed 32-bit ``String.hashCode``: ``31 * h + unit`` over UTF-16 code units."""
    return aggregate(
        split(text, ""),
        lit(0).cast("long"),
        _update_hash,
        lambda unsigned: when(
            unsigned >= _HASH_MODULUS // 2, unsigned - _HASH_MODULUS
        ).otherwise(unsigned),
    )


def bucket_of_hash(hash_value: Column, num_buckets: Column | int) -> Column:
    """Return ``abs(hash_value) % num_buckets``, which differs from ``pmod`` for negative hashes."""
    return (F.abs(hash_value) % num_buckets).cast("int")


def key_bucket(key: Column, num_buckets: int) -> Column:
    """Return the bucket id for a string key, from 0 to ``num_buckets - 1``."""
    if num_buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {num_buckets}")
    return bucket_of_hash(string_hash(key), num_buckets)
