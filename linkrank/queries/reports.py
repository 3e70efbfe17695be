"""Reports that sort, aggregate and explain a dataset's ranks."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import categories, cleaning, convergence, hosts, rank_reports
from linkrank.operators.saved_ranks import parse_saved_ranks
from linkrank.queries import sql
from linkrank.queries.inputs import (
    load_web_graph,
    compute_web_ranks,
    load_wiki_graph,
    compute_wiki_ranks,
)
from linkrank.sources.tables import read_table

_BY_RANK = sql.comparable("rank")


def top_ranked_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl's 100 highest-ranked pages, with their URLs and in-degrees."""
    urls_df = read_table(spark, sf_dir, "web_urls")
    return rank_reports.top_pages(
        compute_web_ranks(spark, sf_dir), load_web_graph(spark, sf_dir), urls_df
    )


TOP_PAGES_SQL = sql.build_query(
    f"""SELECT row_number() OVER (ORDER BY {_BY_RANK} DESC, id)::INTEGER AS place, id, url, rank,
           (SELECT count(*) FROM web WHERE dst = id) AS in_degree
    FROM ranks LEFT JOIN web_urls ON page_id = id QUALIFY place <= 100""",
    sql.WEB_RANKS,
)


def rank_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each ranked wiki page's global position and percentile for comparison across runs."""
    return rank_reports.with_percentiles(compute_wiki_ranks(spark, sf_dir))


RANK_PERCENTILES_SQL = sql.build_query(
    f"""SELECT id, rank, rank() OVER (ORDER BY {_BY_RANK} DESC) AS place,
           100 * cume_dist() OVER (ORDER BY {_BY_RANK}) AS percentile
    FROM ranks""",
    sql.WIKI_RANKS,
)


def approx_rank_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the wiki's ranks, for use as tier thresholds."""
    return rank_reports.estimate_quantiles(compute_wiki_ranks(spark, sf_dir))


def rank_run_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the wiki's recomputed and saved ranks by page overlap and Spearman correlation."""
    saved_ranks_df = parse_saved_ranks(read_table(spark, sf_dir, "saved_rank_lines"))
    return rank_reports.compare_rank_runs(
        saved_ranks_df, compute_wiki_ranks(spark, sf_dir)
    )


RUN_AGREEMENT_SQL = sql.build_query(
    """SELECT count(*) AS in_both, (SELECT count(*) FROM saved) - count(*) AS only_old,
           (SELECT count(*) FROM ranks) - count(*) AS only_new,
           nullif(corr(old_place, new_place), 'NaN') AS spearman
    FROM (SELECT rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) / 2 AS old_place,
                 rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) / 2 AS new_place
          FROM paired)""",
    sql.WIKI_RANKS,
    sql.SAVED,
    f"""paired AS (
    SELECT {sql.comparable("saved.rank")} AS x, {sql.comparable("ranks.rank")} AS y
    FROM saved JOIN ranks USING (id))""",
)


def rank_iteration_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the crawl's ranked page count, total rank and rank change for each iteration."""
    return convergence.trace_iterations(load_web_graph(spark, sf_dir))


ITERATION_TRACE_SQL = sql.build_query(
    """SELECT step::INTEGER AS round_no, count(rank) AS ranked_ids,
           coalesce(sum(rank), 0) AS total_rank,
           coalesce(sum(rank) FILTER (id NOT IN (SELECT src FROM web)), 0) AS dead_end_rank,
           sum(abs(coalesce(rank, 0) - coalesce(earlier, 0))) AS total_change
    FROM range(1, 11) numbers(step) LEFT JOIN moves USING (step) GROUP BY step""",
    sql.WEB_RANKS,
    """moves AS (
    SELECT step, id, rank, earlier
    FROM ranks_steps FULL JOIN (SELECT step + 1 AS step, id, rank AS earlier FROM ranks_steps)
         USING (step, id))""",
)


def vanished_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find crawled pages missing from the final ranks, and the iteration that dropped each."""
    return convergence.vanished_pages(load_web_graph(spark, sf_dir))


VANISHED_PAGES_SQL = sql.build_query(
    """SELECT id, coalesce(max(step), 0) + 1 AS lost_in_round,
           (SELECT count(*) FROM web WHERE src = id) AS out_degree
    FROM ids LEFT JOIN ranks_steps USING (id) GROUP BY id HAVING lost_in_round <= 10""",
    sql.WEB_RANKS,
    sql.WEB_PAGES,
)


def top_rank_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributors to each wiki page's rank in the final iteration."""
    return rank_reports.top_contributors(load_wiki_graph(spark, sf_dir))


TOP_CONTRIBUTORS_SQL = sql.build_query(
    f"""SELECT id, row_number() OVER (
               PARTITION BY id ORDER BY {sql.comparable("contribution")} DESC, src
           )::INTEGER AS place,
           src, contribution, contribution / sum(contribution) OVER (PARTITION BY id) AS share
    FROM given QUALIFY place <= 3""",
    sql.WIKI,
    sql.pagerank_ctes("wiki", 4),
    """given AS (
    SELECT dst AS id, src, sum(rank * share) AS contribution
    FROM ranks JOIN ranks_links ON src = ranks.id GROUP BY dst, src)""",
)


def category_hierarchy_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the total rank of each wiki category, including all its subcategories."""
    members_df = cleaning.category_members(read_table(spark, sf_dir, "wiki_link_lines"))
    return categories.roll_up(compute_wiki_ranks(spark, sf_dir), members_df)


CATEGORY_TOTALS_SQL = sql.build_query(
    """SELECT category,
           count(*) FILTER (starts_with(id, 'category:') AND id <> category) AS subcategories,
           count(rank) AS ranked_pages, coalesce(sum(rank), 0) AS total_rank
    FROM members LEFT JOIN ranks USING (id) GROUP BY category""",
    sql.WIKI_RANKS,
    """filed AS MATERIALIZED (
    SELECT DISTINCT dst AS category, src AS id
    FROM wiki_links WHERE starts_with(dst, 'category:'))""",
    """members(category, id) AS (
    SELECT * FROM filed
    UNION SELECT m.category, f.id FROM members m JOIN filed f ON f.category = m.id)""",
)


def category_top_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-ranked pages in each wiki category."""
    members_df = cleaning.category_members(read_table(spark, sf_dir, "wiki_link_lines"))
    return rank_reports.top_by_category(compute_wiki_ranks(spark, sf_dir), members_df)


CATEGORY_TOP_PAGES_SQL = sql.build_query(
    f"""SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY {_BY_RANK} DESC, id)::INTEGER AS place,
           id, rank, count(*) OVER (PARTITION BY category) AS ranked_members
    FROM members JOIN ranks USING (id) QUALIFY place <= 5""",
    sql.WIKI_RANKS,
    """members AS (
    SELECT DISTINCT dst AS category, src AS id FROM wiki_links
    WHERE starts_with(dst, 'category:'))""",
)


def host_rank_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the crawl's ranks by host to show each site's share of the total."""
    return hosts.sum_ranks_by_host(
        compute_web_ranks(spark, sf_dir), read_table(spark, sf_dir, "web_urls")
    )


HOST_TOTALS_SQL = sql.build_query(
    """SELECT coalesce(host, '') AS host, count(*) AS ranked_pages, sum(rank) AS total_rank,
           max(rank) AS max_rank, sum(rank) / sum(sum(rank)) OVER () AS share
    FROM ranks LEFT JOIN hosts USING (id) GROUP BY 1""",
    sql.WEB_RANKS,
    sql.HOSTS,
)
