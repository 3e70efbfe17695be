"""Column expressions to format and parse ``(id,rank)`` lines and to round scores for sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, substring, substring_index

# Matches a saved rank line: an unescaped id and a finite, non-negative double in JVM string format.
_RANK_LINE_PATTERN = r"(?s)\A\(.*,[0-9]+\.[0-9]+(E-?[0-9]{1,2})?\)\z"


def format_rank_line(page_id: Column, rank: Column) -> Column:
    """Format an ``(id,rank)`` line with enough precision for the double to round-trip."""
    return concat(lit("("), page_id, lit(","), rank.cast("string"), lit(")"))


def is_rank_line(line: Column) -> Column:
    """Return whether the entire line is a well-formed ``(id,rank)`` pair."""
    return line.rlike(_RANK_LINE_PATTERN)


def parse_rank_line(line: Column) -> tuple[Column, Column]:
    """Split a valid line into ``id`` and ``rank`` at the last comma, as ids may contain commas."""
    suffix = substring_index(line, ",", -1)
    page_id = substring(line, 2, length(line) - length(suffix) - 2)
    rank = substring_index(suffix, ")", 1).try_cast("double")
    return page_id.alias("id"), rank.alias("rank")


def round_score(score: Column) -> Column:
    """Round a score to six decimals so floating-point summation order cannot affect sorting.

    Scores often fall exactly halfway between two six-decimal values; adding a small epsilon makes
    these ties all round in the same direction.
    """
    return F.round(score + 1e-11, 6)
