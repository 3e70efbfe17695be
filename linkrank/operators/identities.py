"""Page id deduplication, so that a page's rank is not split across multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from linkrank.functions.columns import evaluate_once
from linkrank.functions.names import tidy_title
from linkrank.operators.edges import count_pairs
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.skew import lookup_join, lookup_join_endpoints


def merge_title_variants(edges: DataFrame) -> DataFrame:
    """Normalize the titles in wiki edges, dropping edges whose normalized target is empty."""
    normalized = edges.select(
        tidy_title(col("src")).alias("src"),
        evaluate_once(tidy_title(col("dst"))).alias("dst"),
    )
    return checkpoint(normalized.filter(col("dst") != ""))


def merge_duplicate_urls(edges: DataFrame, urls: DataFrame) -> DataFrame:
    """Remap web edges so that pages with an identical ``url`` all use the smallest of their ids.

    Returns ``src``, ``dst`` and ``links``. A pair may span several rows; sum ``links`` for its total.
    """
    page_urls = urls.filter(col("url") != "").select(col("page_id").alias("id"), "url")
    url_groups = page_urls.groupBy("url").agg(
        F.min("id").alias("keeper"), count("*").alias("pages")
    )
    id_mapping = lookup_join(
        page_urls, url_groups.filter(col("pages") > 1), ["url"]
    ).select("id", "keeper")
    joined = lookup_join_endpoints(
        checkpoint(count_pairs(edges)), id_mapping, how="left"
    )
    endpoints = [
        coalesce(f"{endpoint}_keeper", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    return checkpoint(joined.select(*endpoints, "links"))
