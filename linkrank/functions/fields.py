"""Column expressions for parsing tab-separated lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    rtrim,
    split,
    substring_index,
    when,
)

SEPARATOR = "\t"
COMMENT_PREFIX = "#"


def is_comment(line: Column) -> Column:
    """Return whether the line starts with the comment prefix, with no leading whitespace."""
    return line.startswith(COMMENT_PREFIX)


def split_fields(line: Column) -> Column:
    """Split a line into fields, trimming only trailing tabs. A blank line yields one field.

    Trimming decodes every character, so it is applied only to the few lines that end in a tab.
    """
    trimmed = when(line.endswith(SEPARATOR), rtrim(line, lit(SEPARATOR))).otherwise(
        line
    )
    return split(trimmed, SEPARATOR)


def first_field(line: Column) -> Column:
    """Return the text before the first tab, or the whole line if it has no tab."""
    return substring_index(line, SEPARATOR, 1)


def field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based ``index``, or an empty string if it is missing.

    The result is non-nullable, so downstream joins do not add a null check that would recompute it.
    """
    return coalesce(get(fields, index), lit(""))
