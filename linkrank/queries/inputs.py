"""Helpers that load and prepare a dataset's tables as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import cleaning
from linkrank.operators.pagerank import EDGE_LIST_ITERATIONS, WIKI_ITERATIONS, pagerank
from linkrank.plans.checkpoints import scratch_path
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_lines


def load_wiki_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the cleaned edges of the wiki dump."""
    return cleaning.wiki_edges(
        read_table(spark, sf_dir, "wiki_link_lines").select("line")
    )


def load_web_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the edges of the first crawl, dropping malformed lines."""
    return cleaning.edge_list_edges(
        read_table(spark, sf_dir, "web_link_lines").select("line")
    )


def load_recrawl_graph(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the edges of the second crawl, dropping malformed lines."""
    return cleaning.edge_list_edges(
        read_table(spark, sf_dir, "web_recrawl_lines").select("line")
    )


def compute_wiki_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the wiki for the default five iterations."""
    return pagerank(load_wiki_graph(spark, sf_dir), WIKI_ITERATIONS)


def compute_web_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run PageRank on the first crawl for the default ten iterations."""
    return pagerank(load_web_graph(spark, sf_dir), EDGE_LIST_ITERATIONS)


def export_text_files(spark: SparkSession, sf_dir: str, table_name: str) -> str:
    """Export a table's raw lines for the jobs that read text, and return the output directory.

    If the table has a ``shard`` column, the output is partitioned by it without a shuffle.
    """
    lines_df = read_table(spark, sf_dir, table_name)
    output_dir = scratch_path(spark, table_name)
    write_lines(
        lines_df, output_dir, by=["shard"] if "shard" in lines_df.columns else []
    )
    return output_dir
