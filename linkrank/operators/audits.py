"""Data quality reports on records that cleaning drops, merges or would fail on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    size,
    struct,
    when,
)

from linkrank.functions.columns import evaluate_once
from linkrank.functions.fields import field, first_field
from linkrank.functions.names import has_namespace, is_category, namespace_of
from linkrank.operators import cleaning
from linkrank.operators.edges import edge_ends


def edge_list_problems(lines: DataFrame) -> DataFrame:
    """Return invalid edge-list lines, their ``problem`` and whether it is ``fatal`` in strict mode."""
    fields = col("fields")
    has_too_few_fields = size(fields) < 2
    is_src_empty = field(fields, 0) == ""
    problem = (
        when(has_too_few_fields & is_src_empty, "blank")
        .when(has_too_few_fields, "one_field")
        .when(is_src_empty | (field(fields, 1) == ""), "empty_id")
    )
    return (
        cleaning.split_lines(cleaning.drop_comments(lines))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .withColumn("fatal", col("problem") != "empty_id")
        .drop("fields")
    )


def wiki_line_outcomes(lines: DataFrame, group_col: str = "shard") -> DataFrame:
    """Count the wiki lines kept, and those dropped by reason, for each value of ``group_col``."""
    fields = col("fields")
    target = field(fields, 1)
    ordered_conditions = {
        "too_few": size(fields) < 2,
        "too_many": size(fields) > 2,
        "category_links": is_category(target),
        "other_colon_links": has_namespace(target),
        "kept": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in ordered_conditions.items()]
    )
    counts = [
        count_if(col("outcome") == name).alias(name) for name in ordered_conditions
    ]
    return (
        cleaning.split_lines(lines)
        .select(group_col, evaluate_once(outcome).alias("outcome"))
        .groupBy(group_col)
        .agg(count("*").alias("total_lines"), *counts)
    )


def namespace_counts(lines: DataFrame) -> DataFrame:
    """Count the wiki links removed by the namespace filter, grouped by the target's ``prefix``."""
    removed_links = cleaning.raw_wiki_links(lines).filter(has_namespace(col("dst")))
    return (
        cleaning.lowercase(removed_links, "src", "dst")
        .groupBy(namespace_of(col("dst")).alias("prefix"))
        .agg(
            count("*").alias("links"),
            count_distinct("src").alias("sources"),
            count_distinct("dst").alias("targets"),
        )
    )


def case_collisions(lines: DataFrame) -> DataFrame:
    """Return the wiki ids that collide when lowercased, with their most frequent spelling."""
    links = cleaning.drop_namespaces(cleaning.raw_wiki_links(lines))
    spelling_counts = edge_ends(links).groupBy(col("id").alias("spelling")).count()
    most_frequent = F.min(struct(-col("count"), "spelling"))["spelling"]
    return (
        spelling_counts.groupBy(lower("spelling").alias("id"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("mentions"),
            most_frequent.alias("usual_spelling"),
        )
        .filter(col("spellings") > 1)
    )


def missing_pages(lines: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return the linked wiki titles that are neither a source in the dump nor a redirect."""
    source_titles = lines.select(first_field(col("line")).alias("dst"))
    existing_titles = cleaning.lowercase(
        source_titles.union(redirects.select("from_title")), "dst"
    ).distinct()
    return (
        cleaning.wiki_edges(lines)
        .groupBy("dst")
        .agg(count("*").alias("links"), count_distinct("src").alias("sources"))
        # Use an outer join to avoid skew: Catalyst would push an anti join below the aggregate,
        # shuffling all links to a hub into one task.
        .join(existing_titles.withColumn("exists", lit(True)), "dst", "left")
        .filter(col("exists").isNull())
        .drop("exists")
    )
