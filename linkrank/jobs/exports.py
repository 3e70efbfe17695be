"""Export dictionary-encoded or partitioned graphs for downstream jobs and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from linkrank.operators.cleaning import edge_list_edges
from linkrank.operators.edges import count_pairs, count_pairs_per_batch, page_ids
from linkrank.operators.partitioning import partition_graph
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.ordering import with_positions
from linkrank.plans.skew import fan_out, lookup_join, lookup_join_endpoints
from linkrank.sources import files, text
from linkrank.sources.tables import write_table


def write_numbered_edges(edges: DataFrame, path: str) -> None:
    """Write dictionary-encoded ``edges`` as text, plus their ``dictionary``, to a new directory.

    Pages are numbered from 0 in id order.
    """
    with files.staged(edges.sparkSession, path) as (staging_dir,):
        pairs = checkpoint(count_pairs_per_batch(edges))
        positions = with_positions(page_ids(pairs), [], ["id"])
        dictionary = checkpoint(positions.selectExpr("id", "position - 1 AS number"))
        dictionary.write.parquet(f"{staging_dir}/dictionary")
        line = concat_ws("\t", "src_number", "dst_number").alias("line")
        lines = checkpoint(
            lookup_join_endpoints(pairs, dictionary).select(line, "links")
        )
        text.write_lines(fan_out(lines, "copy", col("links")), f"{staging_dir}/edges")


def read_numbered_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported ``(src_no, dst_no)`` pair with its original ids and ``links`` count."""
    pairs = count_pairs(
        edge_list_edges(text.read_lines(spark, f"{path}/edges"), strict=True)
    )
    pairs = pairs.selectExpr("bigint(src) AS src_no", "bigint(dst) AS dst_no", "links")
    dictionary = spark.read.parquet(f"{path}/dictionary").selectExpr(
        "number AS id", "id AS name"
    )
    joined = lookup_join_endpoints(pairs, dictionary, ["src_no", "dst_no"])
    return joined.selectExpr(
        "src_no", "dst_no", "src_no_name AS src", "dst_no_name AS dst", "links"
    )


def write_partitioned_graph(
    edges: DataFrame, path: str, num_partitions: int
) -> DataFrame:
    """Write the page-to-partition ``assignment`` and the ``edges``, and return the assignment.

    Each edge is stored in the partition of its source page.
    """
    with files.staged(edges.sparkSession, path) as (staging_dir,):
        assignment = write_table(
            partition_graph(edges, num_partitions), f"{staging_dir}/assignment"
        )
        joined = lookup_join(edges, assignment.selectExpr("id AS src", "part"), ["src"])
        joined.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{staging_dir}/edges"
        )
    return edges.sparkSession.read.parquet(f"{path}/assignment")
