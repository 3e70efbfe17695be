"""Queries that run PageRank variants on a dataset's graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkrank.operators import (
    changes,
    convergence,
    hosts,
    rank_variants,
    redirects,
    topics,
)
from linkrank.operators.cleaning import weighted_edge_list_edges
from linkrank.operators.edges import reverse
from linkrank.operators.identities import merge_duplicate_urls, merge_title_variants
from linkrank.operators.pagerank import WIKI_ITERATIONS, pagerank
from linkrank.operators.saved_ranks import parse_saved_ranks
from linkrank.operators.spam import compute_majority_labels
from linkrank.plans.checkpoints import checkpoint
from linkrank.queries import sql
from linkrank.queries.inputs import load_recrawl_graph, load_web_graph, load_wiki_graph
from linkrank.queries.tables import bucketed_link_table
from linkrank.sources.tables import read_table

# (reset, damping) pairs for low, standard and high damping.
DAMPING_SETTINGS = ((0.5, 0.5), (0.15, 0.85), (0.05, 0.95))


def pagerank_edge_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run three PageRank iterations on newly added wiki links to find pages editors now favour."""
    added_edges = changes.added_links(read_table(spark, sf_dir, "link_changes"))
    return pagerank(checkpoint(added_edges), iterations=3, src="src", dst="dst")


ADDED_LINK_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    """added AS (
    SELECT DISTINCT change_id, src, dst FROM link_changes
    WHERE change_type = 'add' AND src IS NOT NULL AND dst IS NOT NULL)""",
    sql.pagerank_ctes("added", 3),
)


def pagerank_damping_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the crawl with three damping factors to show each page's sensitivity to damping."""
    ranks = rank_variants.damping_sweep(load_web_graph(spark, sf_dir), DAMPING_SETTINGS)
    damping_pct = F.round(100 * col("damping")).cast("int").alias("damping_pct")
    return ranks.select(damping_pct, "id", "rank")


RANKS_BY_DAMPING_SQL = sql.build_query(
    """SELECT 50 AS damping_pct, * FROM low
    UNION ALL SELECT 85, * FROM ranks UNION ALL SELECT 95, * FROM high""",
    sql.WEB_RANKS,
    sql.pagerank_ctes("web", 10, "low", reset="0.5", damping="0.5"),
    sql.pagerank_ctes("web", 10, "high", reset="0.05", damping="0.95"),
)


def pagerank_warm_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the wiki in five iterations, starting from saved ranks to speed up convergence."""
    saved_ranks = parse_saved_ranks(read_table(spark, sf_dir, "saved_rank_lines"))
    return rank_variants.rank_with_warm_start(
        load_wiki_graph(spark, sf_dir), saved_ranks
    )


WARM_STARTED_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WIKI,
    sql.SAVED,
    sql.pagerank_ctes(
        "wiki", 5, start="coalesce((SELECT rank FROM saved WHERE saved.id = src), 1)"
    ),
)


def pagerank_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the crawl until every rank converges within a relative tolerance of 0.001."""
    return convergence.rank_until_converged(load_web_graph(spark, sf_dir))


CONVERGED_RANKS_SQL = sql.build_query(
    """SELECT id, rank, step AS rounds, step IN (SELECT step FROM settled) AS converged
    FROM ranks_steps WHERE step = (SELECT coalesce(min(step), 100) FROM settled)""",
    sql.WEB,
    sql.pagerank_ctes("web", 100),
    """settled AS (
    SELECT step
    FROM ranks_steps FULL JOIN (SELECT step + 1 AS step, id, rank AS earlier FROM ranks_steps)
         USING (step, id)
    GROUP BY step HAVING bool_and(coalesce(abs(rank - earlier) <= 0.001 * earlier, false)))""",
)


def pagerank_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute normalized PageRank as a probability distribution over all wiki pages."""
    return convergence.normalized_pagerank(load_wiki_graph(spark, sf_dir))


RANK_PROBABILITIES_SQL = sql.build_query(
    "SELECT * FROM p5",
    sql.WIKI,
    sql.WIKI_PAGES,
    sql.pagerank_ctes("(SELECT DISTINCT src, dst FROM wiki)", 0),
    "p0 AS (SELECT id, 1 / count(*) OVER () AS rank FROM ids)",
    *[f"""p{n + 1} AS MATERIALIZED (
        SELECT id, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
            SELECT coalesce(sum(rank), 0) FROM p{n} WHERE id NOT IN (SELECT src FROM wiki))
            ) / count(*) OVER () AS rank
        FROM ids LEFT JOIN (
            SELECT dst, sum(rank * share) AS received FROM ranks_links JOIN p{n} ON id = src
            GROUP BY dst) ON dst = id)""" for n in range(5)],
)


def pagerank_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the second crawl, distributing rank in proportion to edge weights."""
    lines = read_table(spark, sf_dir, "web_recrawl_lines")
    return pagerank(weighted_edge_list_edges(lines), weight="weight")


WEIGHTED_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.RECRAWL,
    r"""weighted AS (
    SELECT src, dst, CASE WHEN regexp_full_match(third, '[0-9]{1,9}(\.[0-9]{1,9})?')
                          THEN third::DOUBLE ELSE 1 END AS weight
    FROM recrawl)""",
    sql.pagerank_ctes("weighted WHERE weight > 0", 10, weight="weight"),
)


def pagerank_reversed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the reversed wiki graph to find the pages from which most of the wiki is reachable."""
    return pagerank(reverse(load_wiki_graph(spark, sf_dir)), WIKI_ITERATIONS)


REVERSED_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WIKI,
    sql.pagerank_ctes("(SELECT dst AS src, src AS dst FROM wiki)", 5),
)


def pagerank_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank on the wiki, personalized to each topic's seed pages."""
    return topics.compute_topic_ranks(
        load_wiki_graph(spark, sf_dir), read_table(spark, sf_dir, "topic_pages")
    )


TOPIC_SCORES_SQL = sql.build_query(
    "SELECT * FROM s5",
    sql.WIKI,
    sql.WIKI_PAGES,
    sql.TOPIC_SEEDS,
    sql.pagerank_ctes("wiki", 0),
    "s0 AS (SELECT topic, id, base AS score FROM seeds)",
    *[f"""s{n + 1} AS (
        SELECT topic, id, sum(part) AS score
        FROM (SELECT topic, id, 0.15 * base AS part FROM seeds
              UNION ALL
              SELECT topic, dst, 0.85 * score * share FROM s{n} JOIN ranks_links ON src = id)
        GROUP BY topic, id)""" for n in range(5)],
)


def pagerank_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the crawl's hosts by the links between them."""
    return hosts.rank_hosts(
        load_web_graph(spark, sf_dir), read_table(spark, sf_dir, "web_urls")
    )


HOST_RANKS_SQL = sql.build_query(
    "SELECT id AS host, rank FROM ranks",
    sql.WEB,
    sql.HOSTS,
    sql.pagerank_ctes("(SELECT src_host AS src, dst_host AS dst FROM crossing)", 10),
)


def pagerank_redirects_resolved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the wiki after resolving redirect links to their final targets."""
    wiki_redirects = read_table(spark, sf_dir, "wiki_redirects")
    edges = redirects.follow_redirects(load_wiki_graph(spark, sf_dir), wiki_redirects)
    return pagerank(edges, WIKI_ITERATIONS, weight="links")


REDIRECTED_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WIKI,
    sql.REDIRECTS,
    """followed AS (
    SELECT src, coalesce(final_title, dst) AS dst FROM wiki LEFT JOIN resolved ON from_title = dst
    WHERE loops IS NOT true)""",
    sql.pagerank_ctes("followed WHERE NOT contains(dst, ':')", 5),
)


def pagerank_titles_tidied(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the wiki, merging titles that differ only in whitespace, underscores or section."""
    return pagerank(
        merge_title_variants(load_wiki_graph(spark, sf_dir)), WIKI_ITERATIONS
    )


def _normalize_title_sql(title_col: str) -> str:
    normalized_expr = rf"trim(regexp_replace({title_col}, '[_\p{{Z}}\x85]+', ' ', 'g'))"
    return f"trim(regexp_extract({normalized_expr}, '^#?[^#]*')) AS {title_col}"


NORMALIZED_TITLE_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WIKI,
    f"tidied AS (SELECT {_normalize_title_sql('src')}, {_normalize_title_sql('dst')} FROM wiki)",
    sql.pagerank_ctes("tidied WHERE dst <> ''", 5),
)


def pagerank_addresses_merged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the crawl after merging pages with the same URL into the one with the smallest id."""
    edges = merge_duplicate_urls(
        load_web_graph(spark, sf_dir), read_table(spark, sf_dir, "web_urls")
    )
    return pagerank(edges, weight="links")


MERGED_URL_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WEB,
    """keepers AS (
    SELECT page_id, min(page_id) OVER (PARTITION BY url) AS keeper
    FROM web_urls WHERE url <> '')""",
    """merged AS (
    SELECT coalesce(a.keeper, src) AS src, coalesce(b.keeper, dst) AS dst
    FROM web LEFT JOIN keepers a ON a.page_id = src LEFT JOIN keepers b ON b.page_id = dst)""",
    sql.pagerank_ctes("merged", 10),
)


def pagerank_stored_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the wiki from its stored link table instead of raw lines, as repeated runs would."""
    return pagerank(bucketed_link_table(spark, sf_dir), WIKI_ITERATIONS, weight="links")


def pagerank_weekly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the wiki's ranks as of the end of each week that has link changes."""
    valid_changes = changes.usable_changes(read_table(spark, sf_dir, "link_changes"))
    return rank_variants.compute_weekly_ranks(
        load_wiki_graph(spark, sf_dir), valid_changes
    )


WEEKLY_RANKS_SQL = sql.build_query(
    "SELECT g AS as_of, id, rank FROM ranks_steps WHERE step = 5",
    sql.WIKI,
    sql.CHANGES,
    """weeks AS (
    SELECT DISTINCT date_trunc('week', changed_at AT TIME ZONE 'UTC') + INTERVAL 7 DAY AS as_of
    FROM changes)""",
    """history AS (
    SELECT src, dst, changed_at AT TIME ZONE 'UTC' AS moment, change_id, present FROM changes
    UNION ALL SELECT src, dst, '-infinity'::TIMESTAMP, 0, true FROM wiki)""",
    """graphs AS (
    SELECT as_of, src, dst FROM history JOIN weeks ON moment < as_of
    GROUP BY as_of, src, dst HAVING last(present ORDER BY moment, change_id))""",
    sql.pagerank_ctes("graphs", 5, graph="as_of"),
)


def trusted_rank_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each crawled page's rank that comes from pages labelled non-spam."""
    labels = compute_majority_labels(read_table(spark, sf_dir, "spam_labels"))
    return rank_variants.compute_trusted_shares(
        load_web_graph(spark, sf_dir), labels.filter(~col("label"))
    )


TRUSTED_SHARES_SQL = sql.build_query(
    """SELECT id, ranks.rank, trust.rank AS trusted_rank, trust.rank / ranks.rank AS trusted_share
    FROM ranks JOIN trust USING (id)""",
    sql.WEB_RANKS,
    """honest AS MATERIALIZED (
    SELECT page_id FROM spam_labels GROUP BY page_id HAVING avg(is_spam::INTEGER) < 0.5)""",
    sql.pagerank_ctes(
        "web",
        10,
        "trust",
        start="src IN (SELECT page_id FROM honest)",
        reset="0.15 * (dst IN (SELECT page_id FROM honest))::INTEGER",
    ),
)


def crawl_rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each page's rank change from the first crawl to the second."""
    return rank_variants.compute_rank_changes(
        load_web_graph(spark, sf_dir), load_recrawl_graph(spark, sf_dir)
    )


RANK_CHANGES_SQL = sql.build_query(
    """SELECT id, ranks.rank AS old_rank, later.rank AS new_rank, later.rank / ranks.rank AS ratio,
           CASE WHEN ranks.rank IS NULL THEN 'entered' WHEN later.rank IS NULL THEN 'left'
                ELSE 'both' END AS status
    FROM ranks FULL JOIN later USING (id)""",
    sql.WEB_RANKS,
    sql.RECRAWL,
    sql.pagerank_ctes("recrawl", 10, "later"),
)
