"""Individual steps of a ranking job, exposed as queries to inspect intermediate results."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linkrank.jobs.ranking import rank_edge_list
from linkrank.operators import cleaning, degrees
from linkrank.operators.edges import count_pairs, page_ids
from linkrank.operators.pagerank import Ranking
from linkrank.plans import layout
from linkrank.plans.checkpoints import checkpoint, scratch_path
from linkrank.plans.links import Links, lay_out
from linkrank.queries import sql
from linkrank.queries.inputs import (
    export_text_files,
    load_web_graph,
    load_wiki_graph,
    compute_wiki_ranks,
)
from linkrank.sources import text
from linkrank.sources.tables import read_table

NUM_PARTITIONS = 30


def scan_text_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all lines of the crawl from text files."""
    return text.read_lines(spark, export_text_files(spark, sf_dir, "web_link_lines"))


CRAWL_LINES_SQL = "SELECT line FROM web_link_lines"


def scan_text_glob(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all lines of the wiki dump from text files matching a glob pattern."""
    return text.read_lines(
        spark, f"{export_text_files(spark, sf_dir, 'wiki_link_lines')}/*"
    )


DUMP_LINES_SQL = "SELECT line FROM wiki_link_lines"


def filter_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop comment lines from the crawl."""
    return cleaning.drop_comments(read_table(spark, sf_dir, "web_link_lines"))


UNCOMMENTED_LINES_SQL = (
    "SELECT line_id, line FROM web_link_lines WHERE NOT starts_with(line, '#')"
)


def lowercase_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the wiki dump's lines to lowercase."""
    return cleaning.lowercase(_read_wiki_lines(spark, sf_dir), "line")


LOWERCASE_LINES_SQL = (
    f"SELECT line_id, {sql.lower('line')} AS line FROM wiki_link_lines"
)


def filter_two_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the wiki dump to lines with exactly two fields."""
    return cleaning.keep_two_fields(
        cleaning.split_lines(_read_wiki_lines(spark, sf_dir))
    ).drop("fields")


TWO_FIELD_LINES_SQL = f"""
SELECT line_id, line FROM wiki_link_lines WHERE len({sql.fields("line")}) = 2"""


def parse_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the second crawl's edges from each line's first two fields, skipping shorter lines."""
    lines_df = read_table(spark, sf_dir, "web_recrawl_lines")
    return cleaning.parse_edges(cleaning.split_lines(cleaning.drop_comments(lines_df)))


RECRAWL_EDGES_SQL = sql.build_query(
    "SELECT line_id, src, dst FROM recrawl", sql.RECRAWL
)


def filter_namespaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wiki's links, excluding those whose target has a namespace prefix."""
    return cleaning.wiki_edges(_read_wiki_lines(spark, sf_dir))


ARTICLE_LINKS_SQL = sql.build_query("SELECT line_id, src, dst FROM wiki", sql.WIKI)


def filter_namespaces_keep_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the wiki's links to articles and categories."""
    return cleaning.wiki_edges(_read_wiki_lines(spark, sf_dir), keep_categories=True)


ARTICLE_AND_CATEGORY_LINKS_SQL = sql.build_query(
    """SELECT line_id, src, dst FROM wiki_links
    WHERE NOT contains(dst, ':') OR starts_with(dst, 'category:')""",
    sql.WIKI_LINKS,
)


def out_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the out-degree of each source page in the crawl."""
    return degrees.out_degrees(load_web_graph(spark, sf_dir))


OUT_DEGREES_SQL = sql.build_query(
    "SELECT src, count(*) AS out_degree FROM web GROUP BY src", sql.WEB
)


def init_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl's initial ranks, before the first iteration."""
    return _build_crawl_ranking(spark, sf_dir).initial_ranks()


INITIAL_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks", sql.WEB, sql.pagerank_ctes("web", 0)
)


def join_links_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the crawl's links to their source page's rank after one iteration."""
    return _links_with_ranks(load_web_graph(spark, sf_dir), None)


def join_copartitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`join_links_ranks` with both sides co-partitioned into 30 partitions."""
    return _links_with_ranks(load_web_graph(spark, sf_dir), NUM_PARTITIONS)


_COUNTED_LINKS = """
counted AS (
    SELECT src, dst, count(*) AS links, sum(count(*)) OVER (PARTITION BY src)::BIGINT AS out_degree
    FROM web GROUP BY src, dst)"""

LINKS_WITH_RANKS_SQL = sql.build_query(
    "SELECT src, dst, out_degree, rank, links FROM counted JOIN ranks ON id = src",
    sql.WEB,
    sql.pagerank_ctes("web", 1),
    _COUNTED_LINKS,
)


def contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the crawl's first-iteration rank contribution for each source-target pair."""
    ranking = _build_crawl_ranking(spark, sf_dir)
    contributions_df = ranking.contributions(ranking.initial_ranks())
    return contributions_df.groupBy("src", "id").agg(
        F.sum("rank").alias("contribution")
    )


CONTRIBUTIONS_SQL = sql.build_query(
    "SELECT src, dst AS id, links / out_degree AS contribution FROM counted",
    sql.WEB,
    _COUNTED_LINKS,
)


def sum_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the contributions that each crawled page receives in the first iteration."""
    ranking = _build_crawl_ranking(spark, sf_dir)
    contributions_df = ranking.contributions(ranking.initial_ranks())
    return ranking.sum_contributions(contributions_df).withColumnRenamed(
        "rank", "received"
    )


RECEIVED_RANK_SQL = sql.build_query(
    "SELECT dst AS id, sum(links / out_degree) AS received FROM counted GROUP BY dst",
    sql.WEB,
    _COUNTED_LINKS,
)


def damped_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl's ranks after the first iteration."""
    ranking = _build_crawl_ranking(spark, sf_dir)
    return ranking.iterate(ranking.initial_ranks())


FIRST_ITERATION_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks", sql.WEB, sql.pagerank_ctes("web", 1)
)


def key_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each wiki page to one of 30 hash buckets."""
    return layout.with_bucket(
        page_ids(load_wiki_graph(spark, sf_dir)), "id", NUM_PARTITIONS
    )


PAGE_BUCKETS_SQL = sql.build_query(
    f"SELECT id, {sql.bucket('id', 30)} AS bucket FROM ids", sql.WIKI, sql.WIKI_PAGES
)


def repartition_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition the wiki's link counts into 30 partitions by source."""
    link_counts_df = checkpoint(count_pairs(load_wiki_graph(spark, sf_dir)))
    return layout.partition_by_key(link_counts_df, "src", NUM_PARTITIONS)


WIKI_PAIRS_SQL = sql.build_query(
    "SELECT src, dst, count(*) AS links FROM wiki GROUP BY src, dst", sql.WIKI
)


def cached_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the crawl's links from the cache as an iteration would, then unpersist them."""
    with lay_out(
        load_web_graph(spark, sf_dir), storage_level=StorageLevel.MEMORY_AND_DISK
    ) as links:
        return _count_links(links, links.join(links.sources()))


COUNTED_LINKS_SQL = sql.build_query(
    "SELECT src, dst, out_degree, links FROM counted", sql.WEB, _COUNTED_LINKS
)


def sink_rank_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the wiki's ranks as ``(id,rank)`` lines and read them back."""
    output_dir = scratch_path(spark, "ranks")
    text.write_ranks(compute_wiki_ranks(spark, sf_dir), output_dir)
    return text.read_ranks(spark, output_dir)


def collect_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl's ranks for the caller to fetch with ``iter_ranks``."""
    return rank_edge_list(spark, export_text_files(spark, sf_dir, "web_link_lines"))


def _read_wiki_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "wiki_link_lines").select("line_id", "line")


def _build_crawl_ranking(spark: SparkSession, sf_dir: str) -> Ranking:
    """Build a :class:`Ranking` over the crawl's links.

    Checkpointed links stay readable after the ``with`` block exits, which is enough for one step.
    """
    with lay_out(load_web_graph(spark, sf_dir)) as links:
        return Ranking(links)


def _links_with_ranks(edges: DataFrame, num_partitions: int | None) -> DataFrame:
    with lay_out(edges, num_partitions=num_partitions) as links:
        ranking = Ranking(links)
        ranks_df = ranking.iterate(ranking.initial_ranks())
        return _count_links(links, links.join(ranks_df), "rank")


def _count_links(links: Links, rows: DataFrame, *extra_group_cols: str) -> DataFrame:
    grouped = rows.groupBy(
        "src", "dst", col("out_weight").alias("out_degree"), *extra_group_cols
    )
    return checkpoint(grouped.agg(F.sum(links.weight()).alias("links")))
