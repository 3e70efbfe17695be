"""Read and write text files of links and ``(id,rank)`` pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkrank.functions.ranks import format_rank_line, parse_rank_line
from linkrank.plans.layout import BUCKET, rebalance_by_bucket, with_bucket


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs into a ``line`` column. Fail if a path matches nothing.

    Uses the text reader because the CSV reader's quote and null handling would alter ids.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, recursiveFileLookup=True).toDF("line")


def write_lines(lines: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write each ``line`` unchanged to a new directory, partitioned by the ``by`` columns."""
    lines.select("line", *by).write.partitionBy(*by).text(folder)


def format_rank_lines(ranks: DataFrame) -> DataFrame:
    """Replace the ``id`` and ``rank`` columns with a ``line`` formatted as ``(id,rank)``."""
    return ranks.withColumn("line", format_rank_line(col("id"), col("rank"))).drop(
        "id", "rank"
    )


def write_ranks(ranks: DataFrame, folder: str, buckets: int | None = None) -> None:
    """Write one unescaped ``(id,rank)`` line per page to a new directory.

    If ``buckets`` is set, the output is bucketed by id into ``bucket=N`` partitions.
    """
    if buckets is None:
        write_lines(format_rank_lines(ranks), folder)
    else:
        lines = format_rank_lines(with_bucket(ranks, "id", buckets)).select(
            "line", BUCKET
        )
        rebalance_by_bucket(lines).write.partitionBy(BUCKET).text(folder)


def read_ranks(spark: SparkSession, folder: str, bucketed: bool = False) -> DataFrame:
    """Read :func:`write_ranks` output, with the ``bucket`` partition column if ``bucketed``."""
    lines = spark.read.text(folder)
    columns = list(parse_rank_line(col("value")))
    if bucketed:
        # Empty output has no partition directories, so the partition column is missing.
        bucket = col(BUCKET) if BUCKET in lines.columns else lit(None)
        columns.append(bucket.cast("int").alias(BUCKET))
    return lines.select(columns)
