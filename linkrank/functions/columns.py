"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so Catalyst does not inline it into each filter."""
    return explode(array(value))


def stack(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """Return a generator that emits one row per mapping of column names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in r.items()]) for r in rows
    ]
    return inline(array(*structs))


def deterministic_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudorandom number in (0, 1] that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 11) + 1) / float(2**53)
