"""Column expressions for parsing and normalizing page titles and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
)

NAMESPACE_SEPARATOR = ":"
CATEGORY_PREFIX = "category:"

# Matches underscores, Unicode spaces and separators, and the next-line (NEL) control character.
_SPACING_PATTERN = r"[_\p{Z}\x{85}]+"


def has_namespace(title: Column) -> Column:
    """Return whether a wiki title contains a colon, as file, template and category titles do."""
    return title.contains(NAMESPACE_SEPARATOR)


def namespace_of(title: Column) -> Column:
    """Return the text before the first colon in a title."""
    return substring_index(title, NAMESPACE_SEPARATOR, 1)


def is_category(title: Column) -> Column:
    """Return whether a wiki title is in the category namespace (case-insensitive)."""
    return has_namespace(title) & lower(title).startswith(CATEGORY_PREFIX)


def tidy_title(title: Column) -> Column:
    """Normalize underscores and whitespace in a wiki title and strip any ``#section`` suffix.

    A leading ``#`` is kept as part of the title.
    """
    normalized = trim(regexp_replace(title, _SPACING_PATTERN, " "))
    return regexp_replace(normalized, "(?s)(?<=.) ?#.*", "")


def host_of(url: Column) -> Column:
    """Return a URL's lowercase host without the port, or an empty string if it has no host."""
    return coalesce(lower(regexp_extract(url, "://([^/:?#]*)", 1)), lit(""))
