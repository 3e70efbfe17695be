"""Rank aggregation over a wiki's category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from linkrank.functions.names import is_category
from linkrank.plans.checkpoints import as_scratch_table
from linkrank.plans.skew import lookup_join


def roll_up(ranks: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate ``subcategories``, ``ranked_pages`` and ``total_rank`` for each ``category``.

    Members at any depth are counted once, even if reachable through multiple paths or cycles. Only
    the hierarchy is iterated; the much larger set of pages is filtered to ranked pages and joined
    to it once.
    """
    members = as_scratch_table(members.select("category", "id"))
    hierarchy = _transitive_closure(members.filter(is_category(col("id"))))
    ranked_members = as_scratch_table(
        lookup_join(members, ranks.select("id", "rank"), ["id"])
    )
    category_ranks = (
        ranked_members.unionByName(_propagate_to_ancestors(ranked_members, hierarchy))
        .distinct()
        .select("category", "rank")
    )
    subcategories = hierarchy.filter("id != category").withColumnRenamed(
        "id", "subcategory"
    )
    return (
        members.select("category")
        .unionByName(subcategories, allowMissingColumns=True)
        .unionByName(category_ranks, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            count("subcategory").alias("subcategories"),
            count("rank").alias("ranked_pages"),
            zeroifnull(F.sum("rank")).alias("total_rank"),
        )
    )


def _transitive_closure(hierarchy: DataFrame) -> DataFrame:
    """Compute all ancestor-descendant pairs in logarithmically many steps (Ioannidis, 1986).

    ``frontier`` holds the pairs exactly 1, 2, 4, ... levels apart, and ``closure`` all closer ones.
    """
    closure = hierarchy.filter(lit(False))
    frontier = hierarchy
    while not frontier.isEmpty():
        closure = as_scratch_table(
            closure.union(frontier)
            .unionByName(_propagate_to_ancestors(closure, frontier))
            .distinct()
        )
        frontier = as_scratch_table(
            _propagate_to_ancestors(frontier, frontier).subtract(closure)
        )
    return closure


def _propagate_to_ancestors(members: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Map each row of ``members`` to every ancestor that ``hierarchy`` lists for its category."""
    with_parents = lookup_join(
        members, hierarchy.toDF("parent", "category"), ["category"]
    )
    return with_parents.withColumn("category", col("parent")).select(members.columns)
