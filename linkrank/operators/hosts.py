"""Host-level web graph analysis. ``urls`` must have at most one ``url`` per ``page_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from linkrank.functions.names import host_of
from linkrank.operators.edges import count_pairs, unordered_pairs
from linkrank.operators.pagerank import EDGE_LIST_ITERATIONS, pagerank
from linkrank.plans.checkpoints import checkpoint, checkpoint_with_metrics
from linkrank.plans.skew import lookup_join_endpoints


def extract_page_hosts(urls: DataFrame) -> DataFrame:
    """Return each page's ``id`` and ``host``, which is an empty string if the URL has no host."""
    return urls.select(col("page_id").alias("id"), host_of(col("url")).alias("host"))


def sum_ranks_by_host(ranks: DataFrame, urls: DataFrame) -> DataFrame:
    """Sum page ranks by host and add each host's ``share``. Unknown hosts map to an empty string."""
    hosts, metrics = checkpoint_with_metrics(
        ranks.join(extract_page_hosts(urls), "id", "left")
        .groupBy(coalesce("host", lit("")).alias("host"))
        .agg(
            count("*").alias("ranked_pages"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("max_rank"),
        ),
        rank=F.sum("total_rank"),
    )
    return hosts.withColumn("share", col("total_rank") / lit(metrics["rank"]))


def rank_hosts(
    edges: DataFrame, urls: DataFrame, iterations: int = EDGE_LIST_ITERATIONS
) -> DataFrame:
    """Compute the ``rank`` of each ``host`` by running PageRank on cross-host links."""
    cross_host_pairs = _filter_cross_host_pairs(count_pairs(edges), urls)
    host_links = cross_host_pairs.groupBy("src_host", "dst_host").agg(
        F.sum("links").alias("links")
    )
    ranks = pagerank(
        checkpoint(host_links),
        iterations,
        src="src_host",
        dst="dst_host",
        weight="links",
    )
    return ranks.withColumnRenamed("id", "host")


def find_link_exchanges(edges: DataFrame, urls: DataFrame) -> DataFrame:
    """Find reciprocally linked hosts, counting distinct links per direction and mutual page pairs."""
    forward = col("forward")
    backward = col("backward")
    is_ordered = col("src_host") < col("dst_host")
    return (
        _filter_cross_host_pairs(unordered_pairs(edges), urls)
        .groupBy(
            least("src_host", "dst_host").alias("host_a"),
            greatest("src_host", "dst_host").alias("host_b"),
        )
        .agg(
            count_if(when(is_ordered, forward).otherwise(backward)).alias("links_ab"),
            count_if(when(is_ordered, backward).otherwise(forward)).alias("links_ba"),
            count_if(forward & backward).alias("mutual_pairs"),
        )
        .filter((col("links_ab") > 0) & (col("links_ba") > 0))
    )


def _filter_cross_host_pairs(pairs: DataFrame, urls: DataFrame) -> DataFrame:
    """Add ``src_host`` and ``dst_host``, keeping pairs whose hosts are both known and different."""
    with_hosts = lookup_join_endpoints(
        checkpoint(pairs), extract_page_hosts(urls).filter(col("host") != "")
    )
    return with_hosts.filter(col("src_host") != col("dst_host"))
