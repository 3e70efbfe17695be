"""Queries that run the file-based ranking jobs on a dataset's crawls and wiki dump."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.ranking import (
    rank_edge_list,
    rank_edge_list_resumably,
    rank_wiki_dump,
)
from linkrank.plans.checkpoints import scratch_path
from linkrank.queries import sql
from linkrank.queries.inputs import export_text_files

# The small bucket count is for file output; the large one is for ranks returned to the caller.
SMALL_BUCKET_COUNT = 30
LARGE_BUCKET_COUNT = 337

_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK


def pagerank_edge_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the crawl in ten iterations and save the ranks as text. Fails on malformed lines."""
    return rank_edge_list(spark, _export_crawl(spark, sf_dir), _new_output_path(spark))


def pagerank_edge_list_cached(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_edge_list` with the links cached on the executors during the job."""
    return rank_edge_list(
        spark,
        _export_crawl(spark, sf_dir),
        _new_output_path(spark),
        storage_level=_STORAGE_LEVEL,
    )


def pagerank_edge_list_resumed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_edge_list`, stopping after four iterations and then resuming."""
    paths = (
        _export_crawl(spark, sf_dir),
        _new_output_path(spark),
        scratch_path(spark, "progress"),
    )
    rank_edge_list_resumably(spark, *paths, stop_after=4)
    return rank_edge_list_resumably(spark, *paths)


WEB_RANKS_SQL = sql.build_query("SELECT * FROM ranks", sql.WEB_RANKS)


def pagerank_edge_list_quarantined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the unvalidated second crawl, quarantining malformed lines."""
    input_path = export_text_files(spark, sf_dir, "web_recrawl_lines")
    quarantine_path = scratch_path(spark, "quarantine")
    return rank_edge_list(
        spark, input_path, _new_output_path(spark), quarantine=quarantine_path
    )


RECRAWL_RANKS_SQL = sql.build_query(
    "SELECT * FROM ranks", sql.RECRAWL, sql.pagerank_ctes("recrawl", 10)
)


def pagerank_wiki(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the wiki dump, rank it in five iterations and save the ranks as text."""
    return rank_wiki_dump(
        spark, _export_wiki_dump(spark, sf_dir), _new_output_path(spark)
    )


def pagerank_wiki_cached(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_wiki` with the links cached on the executors during the job."""
    return rank_wiki_dump(
        spark,
        _export_wiki_dump(spark, sf_dir),
        _new_output_path(spark),
        storage_level=_STORAGE_LEVEL,
    )


def pagerank_wiki_collected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the wiki with cached links and return the ranks without saving them."""
    return rank_wiki_dump(
        spark, _export_wiki_dump(spark, sf_dir), storage_level=_STORAGE_LEVEL
    )


WIKI_RANKS_SQL = sql.build_query("SELECT * FROM ranks", sql.WIKI_RANKS)


def pagerank_wiki_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_wiki` with the output partitioned into 30 buckets by title."""
    return rank_wiki_dump(
        spark,
        _export_wiki_dump(spark, sf_dir),
        _new_output_path(spark),
        buckets=SMALL_BUCKET_COUNT,
    )


WIKI_RANKS_IN_FEW_BUCKETS_SQL = sql.build_query(
    f"SELECT *, {sql.bucket('id', 30)} AS bucket FROM ranks", sql.WIKI_RANKS
)


def pagerank_wiki_partitioned_cached(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_wiki_collected` with 337 buckets, sorting by ascending bucket."""
    return rank_wiki_dump(
        spark,
        _export_wiki_dump(spark, sf_dir),
        buckets=LARGE_BUCKET_COUNT,
        storage_level=_STORAGE_LEVEL,
    )


WIKI_RANKS_IN_MANY_BUCKETS_SQL = sql.build_query(
    f"SELECT *, {sql.bucket('id', 337)} AS bucket FROM ranks", sql.WIKI_RANKS
)


def pagerank_wiki_keep_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pagerank_wiki`, keeping category links so that categories are ranked too."""
    return rank_wiki_dump(
        spark,
        _export_wiki_dump(spark, sf_dir),
        _new_output_path(spark),
        keep_categories=True,
    )


WIKI_RANKS_WITH_CATEGORIES_SQL = sql.build_query(
    "SELECT * FROM ranks",
    sql.WIKI_LINKS,
    sql.pagerank_ctes(
        "wiki_links WHERE NOT contains(dst, ':') OR starts_with(dst, 'category:')", 5
    ),
)


def _export_crawl(spark: SparkSession, sf_dir: str) -> str:
    return export_text_files(spark, sf_dir, "web_link_lines")


def _export_wiki_dump(spark: SparkSession, sf_dir: str) -> str:
    return export_text_files(spark, sf_dir, "wiki_link_lines")


def _new_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "ranks")
