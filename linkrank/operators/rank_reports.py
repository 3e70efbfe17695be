"""Reports on PageRank results: top pages, percentiles, run comparisons and contributors.

Ranks are compared to six decimal places, with ties broken by ascending id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
)

from linkrank.functions.ranks import round_score
from linkrank.operators.pagerank import WIKI_ITERATIONS, Ranking, validate_iterations
from linkrank.plans.checkpoints import checkpoint, checkpoint_with_metrics
from linkrank.plans.links import lay_out
from linkrank.plans.ordering import SortOrder, top_per_group, with_running_total
from linkrank.plans.skew import lookup_join


def top_pages(
    ranks: DataFrame, edges: DataFrame, urls: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top ``count`` pages by rank with their ``place``, ``url`` and ``in_degree``.

    Only those ``count`` rows are broadcast, to filter the edges and URLs as they are scanned.
    """
    top_ranks = ranks.orderBy(*_rank_desc_order()).limit(count)
    top = checkpoint(
        top_ranks.withColumn(
            "place", row_number().over(Window.orderBy(*_rank_desc_order()))
        )
    )
    top_ids = broadcast(top.select("id"))
    in_links = edges.select(col("dst").alias("id")).join(top_ids, "id", "left_semi")
    top_urls = urls.select(col("page_id").alias("id"), "url").join(
        top_ids, "id", "left_semi"
    )
    return (
        top.join(in_links.groupBy("id").count(), "id", "left")
        .join(top_urls, "id", "left")
        .select(
            "place", "id", "url", "rank", coalesce("count", lit(0)).alias("in_degree")
        )
    )


def with_percentiles(ranks: DataFrame) -> DataFrame:
    """Add each page's overall ``place`` and ``percentile``; tied pages share both."""
    higher_count = col("ahead")
    total_count = col("everyone")
    return _with_rank_counts(ranks).select(
        *ranks.columns,
        (higher_count + 1).alias("place"),
        (100.0 * (total_count - higher_count) / total_count).alias("percentile"),
    )


def compare_rank_runs(old_ranks: DataFrame, new_ranks: DataFrame) -> DataFrame:
    """Return a one-row comparison of two runs, to validate the new one before publishing.

    ``in_both``, ``only_old`` and ``only_new`` are page counts. ``spearman`` is the rank correlation
    over the pages in both runs, and is null if their ranks have no variance in either run.
    """
    old, new = col("old"), col("new")
    joined, metrics = checkpoint_with_metrics(
        old_ranks.select("id", col("rank").alias("old")).join(
            new_ranks.select("id", col("rank").alias("new")), "id", "full"
        ),
        in_both=F.count(old + new),
        only_old=count_if(new.isNull()),
        only_new=count_if(old.isNull()),
    )

    def compute_fractional_ranks(rank_col: str) -> DataFrame:
        rank_counts = _with_rank_counts(
            joined.dropna().select("id", col(rank_col).alias("rank"))
        )
        return rank_counts.select(
            "id", (col("ahead") + col("tied") / 2).alias(rank_col)
        )

    spearman = try_divide(covar_pop(old, new), stddev_pop(old) * stddev_pop(new))
    counts = [lit(count).cast("long").alias(name) for name, count in metrics.items()]
    return (
        compute_fractional_ranks("old")
        .join(compute_fractional_ranks("new"), "id")
        .agg(*counts, spearman.alias("spearman"))
    )


def estimate_quantiles(ranks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the ``rank`` at each ``pct`` from 1 to 99, with relative error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "rank", [pct / 100 for pct in range(1, 100)], accuracy
    )
    exploded = ranks.agg(quantiles.alias("cut_offs")).select(posexplode("cut_offs"))
    return exploded.select((col("pos") + 1).alias("pct"), col("col").alias("rank"))


def top_by_category(ranks: DataFrame, members: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` pages per ``category``, with its number of ``ranked_members``."""
    ranked = checkpoint(lookup_join(members, ranks, ["id"]))
    sizes = ranked.groupBy("category").agg(F.count("*").alias("ranked_members"))
    return (
        top_per_group(ranked, ["category"], _rank_desc_order(), count)
        .join(sizes, "category")
        .select("category", "place", "id", "rank", "ranked_members")
    )


def top_contributors(
    edges: DataFrame, iterations: int = WIKI_ITERATIONS, count: int = 3
) -> DataFrame:
    """Return each page's top ``count`` contributors in the last iteration, with their ``share``."""
    validate_iterations(iterations, at_least=1)
    with lay_out(edges) as links:
        ranking = Ranking(links)
        contributions = ranking.contributions(ranking.run(iterations - 1))
        pair_totals = checkpoint(
            contributions.groupBy("src", "id").agg(F.sum("rank").alias("contribution"))
        )
    contribution = col("contribution")
    page_totals = pair_totals.groupBy("id").agg(F.sum(contribution).alias("received"))
    return (
        top_per_group(
            pair_totals, ["id"], [round_score(contribution).desc(), "src"], count
        )
        .join(page_totals, "id")
        .withColumn("share", contribution / col("received"))
        .select("id", "place", "src", "contribution", "share")
    )


def _with_rank_counts(ranks: DataFrame) -> DataFrame:
    """Add counts of higher-ranked (``ahead``), equal (``tied``) and all (``everyone``) pages.

    Pages are counted by score first, and the running total is computed across sorted ranges, so no
    single task processes all ranks.
    """
    scored = ranks.withColumn("score", round_score(col("rank")))
    tie_count = col("count")
    score_counts = with_running_total(
        scored.groupBy("score").count(), [], [desc("score")], tie_count
    )
    rank_counts = score_counts.select(
        "score", col("running_total") - tie_count, tie_count, "group_total"
    )
    return lookup_join(
        scored, rank_counts.toDF("score", "ahead", "tied", "everyone"), ["score"]
    )


def _rank_desc_order() -> SortOrder:
    return [round_score(col("rank")).desc(), "id"]
