"""Read a link dataset's Parquet tables and write result tables."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.layout import BUCKET, rebalance_by_bucket
from linkrank.sources.files import staged

SCHEMAS = {
    # Wiki link dump, "source title<TAB>target title", and the file each line came from.
    "wiki_link_lines": "line_id bigint, shard string, line string",
    # Redirects from one title to another.
    "wiki_redirects": "from_title string, to_title string",
    # Link change events after the dump, delivered at least once and sometimes late.
    "link_changes": (
        "change_id bigint, changed_at timestamp, received_at timestamp, "
        "change_type string, src string, dst string"
    ),
    # "(id,rank)" output of earlier ranking runs.
    "saved_rank_lines": "line string",
    # Curated wiki seed pages for each topic.
    "topic_pages": "topic string, title string",
    # Web crawl edge list, "source id<TAB>target id", with comments.
    "web_link_lines": "line_id bigint, line string",
    # A later, unvalidated crawl with an optional weight as the third field.
    "web_recrawl_lines": "line_id bigint, line string",
    # The URL of each crawled page.
    "web_urls": "page_id string, url string",
    # Link spam labels assigned to crawled pages by assessors.
    "spam_labels": "page_id string, assessor string, is_spam boolean",
}


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``dataset_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{dataset_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. A failed write does not create ``path``."""
    with staged(df.sparkSession, path) as (staging_path,):
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed_table(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but partition by ``bucket`` so each can be read separately."""
    with staged(df.sparkSession, path) as (staging_path,):
        rebalance_by_bucket(df).write.partitionBy(BUCKET).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
