"""Parsing of raw lines into edges. Columns other than ``line`` are passed through.

Two formats are supported. A web *edge list* allows comments, preserves ids exactly and ignores
extra fields. A *wiki dump* is lowercased, and lines that are not plain article links are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string, lower, size, when

from linkrank.functions.columns import evaluate_once
from linkrank.functions.fields import field, is_comment, split_fields
from linkrank.functions.names import has_namespace, is_category

_WEIGHT_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z"


def drop_comments(lines: DataFrame) -> DataFrame:
    """Drop lines that start with ``#``, anywhere in the file."""
    return lines.filter(~is_comment(col("line")))


def lowercase(df: DataFrame, *columns: str) -> DataFrame:
    """Lowercase ``columns``, merging ids that differ only in case."""
    return df.withColumns({name: lower(name) for name in columns})


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into a new ``fields`` array column."""
    return lines.withColumn("fields", evaluate_once(split_fields(col("line"))))


def keep_two_fields(tokenized_lines: DataFrame) -> DataFrame:
    """Keep the tokenized lines with exactly two fields."""
    return tokenized_lines.filter(size("fields") == 2)


def parse_edges(tokenized_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace each tokenized line with its first two fields, ``src`` and ``dst``.

    Lines with fewer fields are dropped or, if ``strict``, fail any action. The check is a filter
    because Catalyst would prune it if it were in an unused column.
    """
    fields = col("fields")
    is_edge = size(fields) >= 2
    if strict:
        error_message = format_string(
            "edge line has fewer than two fields: '%s'", "line"
        )
        is_edge = assert_true(is_edge, error_message).isNull()
    edges = tokenized_lines.filter(is_edge).withColumns(
        {"src": field(fields, 0), "dst": field(fields, 1)}
    )
    return edges.drop("line", "fields")


def drop_namespaces(edges: DataFrame, keep_categories: bool = False) -> DataFrame:
    """Drop edges whose target (not source) contains a colon, optionally keeping categories."""
    target = col("dst")
    is_article = ~has_namespace(target)
    return edges.filter(
        is_article | is_category(target) if keep_categories else is_article
    )


def edge_list_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a web edge list. Malformed lines are skipped or, if ``strict``, fail the job."""
    return parse_edges(split_lines(drop_comments(lines)), strict)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the edge-list lines that are neither comments nor edges, including blank lines."""
    return split_lines(drop_comments(lines)).filter(size("fields") < 2).drop("fields")


def weighted_edge_list_edges(lines: DataFrame) -> DataFrame:
    """Parse an edge list with the third field as ``weight``, or 1 if it is not a plain decimal."""
    raw_weight = field(col("fields"), 2)
    weight = when(
        raw_weight.rlike(_WEIGHT_PATTERN), raw_weight.try_cast("double")
    ).otherwise(1.0)
    tokenized_lines = split_lines(drop_comments(lines))
    return parse_edges(tokenized_lines.withColumn("weight", evaluate_once(weight)))


def raw_wiki_links(lines: DataFrame) -> DataFrame:
    """Parse all links in a wiki dump, without lowercasing or namespace filtering."""
    return parse_edges(keep_two_fields(split_lines(lines)))


def wiki_edges(lines: DataFrame, keep_categories: bool = False) -> DataFrame:
    """Parse a wiki dump into lowercase edges. Lowercasing runs last to skip dropped lines."""
    return lowercase(
        drop_namespaces(raw_wiki_links(lines), keep_categories), "src", "dst"
    )


def category_members(lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of a wiki ``category`` and the ``id`` of a page linking to it."""
    links = lowercase(
        raw_wiki_links(lines).filter(is_category(col("dst"))), "src", "dst"
    )
    return links.select(col("dst").alias("category"), col("src").alias("id")).distinct()
