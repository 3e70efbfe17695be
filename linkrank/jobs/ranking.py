"""PageRank jobs that read links from text files and write ranks as text."""

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import cleaning
from linkrank.operators.pagerank import (
    EDGE_LIST_ITERATIONS,
    WIKI_ITERATIONS,
    Ranking,
    pagerank,
    validate_iterations,
)
from linkrank.plans.checkpoints import checkpoint
from linkrank.plans.layout import BUCKET, with_bucket
from linkrank.plans.links import lay_out
from linkrank.sources import files, text
from linkrank.sources.versioned import VersionedTable


def rank_edge_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    iterations: int = EDGE_LIST_ITERATIONS,
    quarantine: str | None = None,
    buckets: int | None = None,
    num_partitions: int | None = None,
    storage_level: StorageLevel | None = None,
) -> DataFrame:
    """Run PageRank on a web edge list read from a file, directory or glob.

    By default, a malformed line fails the job before any output is written. If ``quarantine`` is
    set, malformed lines are written unchanged to that new directory instead. See
    :func:`rank_wiki_dump` for the other options and the return value.
    """
    _check_options(spark, iterations, buckets, output, quarantine)
    lines = text.read_lines(spark, source)
    edges = cleaning.edge_list_edges(lines, strict=quarantine is None)
    ranks = pagerank(
        edges, iterations, num_partitions=num_partitions, storage_level=storage_level
    )
    with files.staged(spark, quarantine, output) as (
        quarantine_staging_dir,
        output_staging_dir,
    ):
        if quarantine is not None:
            text.write_lines(cleaning.malformed_lines(lines), quarantine_staging_dir)
        if output is not None:
            text.write_ranks(ranks, output_staging_dir, buckets)
    return _finalize_ranks(ranks, output, buckets)


def rank_wiki_dump(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    iterations: int = WIKI_ITERATIONS,
    keep_categories: bool = False,
    buckets: int | None = None,
    num_partitions: int | None = None,
    storage_level: StorageLevel | None = None,
) -> DataFrame:
    """Clean a wiki link dump read from a file, directory or glob, and run PageRank on it.

    If ``output`` is set, the ranks are written there as ``(id,rank)`` lines, then read back and
    returned. The path must not already exist. Otherwise no output is written, and the computed
    ranks are returned for further processing or for fetching with :func:`iter_ranks`.

    ``buckets`` splits the output into one subdirectory per bucket or, without ``output``, sorts the
    returned ranks by bucket. ``storage_level`` persists the links across iterations and unpersists
    them afterwards, and ``num_partitions`` sets their partition count; neither affects the ranks.
    """
    _check_options(spark, iterations, buckets, output)
    edges = cleaning.wiki_edges(text.read_lines(spark, source), keep_categories)
    ranks = pagerank(
        edges, iterations, num_partitions=num_partitions, storage_level=storage_level
    )
    if output is not None:
        with files.staged(spark, output) as (staging_dir,):
            text.write_ranks(ranks, staging_dir, buckets)
    return _finalize_ranks(ranks, output, buckets)


def iter_ranks(ranks: DataFrame) -> Iterator[tuple[str, float]]:
    """Iterate over ``(id, rank)`` tuples on the driver, in order and one partition at a time."""
    return map(
        tuple, ranks.select("id", "rank").toLocalIterator(prefetchPartitions=True)
    )


def rank_edge_list_resumably(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint_dir: str,
    *,
    iterations: int = EDGE_LIST_ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run PageRank on a web edge list, committing each iteration to ``checkpoint_dir``.

    To resume after an interruption, call it again with the same paths. ``output`` is published
    atomically after the final iteration. ``stop_after`` stops this run early at the given
    iteration, for example to fit a batch window, in which case ``None`` is returned. The checkpoint
    is rejected if any input file has been added, removed or modified since it was written.
    """
    validate_iterations(iterations, at_least=1)
    files.require_absent(spark, output)
    rank_table = VersionedTable(spark, checkpoint_dir, "id string, rank double", ["id"])
    label_prefix = f"input-{files.fingerprint(spark, source)}-iteration-"
    num_committed = _get_committed_iterations(rank_table, label_prefix)
    if num_committed > iterations:
        raise ValueError(f"{checkpoint_dir} is already past iteration {iterations}")
    stop_at = (
        iterations
        if stop_after is None
        else min(max(stop_after, num_committed), iterations)
    )
    if num_committed < stop_at:
        edges = cleaning.edge_list_edges(text.read_lines(spark, source), strict=True)
        with lay_out(edges) as links:
            ranking = Ranking(links)
            for iteration in range(num_committed + 1, stop_at + 1):
                ranks = ranking.initial_ranks() if iteration == 1 else rank_table.read()
                rank_table.replace(ranking.iterate(ranks), f"{label_prefix}{iteration}")
    if stop_at < iterations:
        return None
    with files.staged(spark, output) as (staging_dir,):
        text.write_ranks(rank_table.read(), staging_dir)
    return text.read_ranks(spark, output)


def _get_committed_iterations(rank_table: VersionedTable, label_prefix: str) -> int:
    commits = rank_table.commits()
    if not commits:
        return 0
    if not commits[-1].label.startswith(label_prefix):
        raise ValueError(
            f"{rank_table.path} holds the progress of a run on another input"
        )
    return int(commits[-1].label.removeprefix(label_prefix))


def _check_options(
    spark: SparkSession, iterations: int, buckets: int | None, *outputs: str | None
) -> None:
    validate_iterations(iterations)
    if buckets is not None and buckets < 1:
        raise ValueError(f"buckets must be at least 1, got {buckets}")
    files.require_absent(spark, *outputs)


def _finalize_ranks(
    ranks: DataFrame, output: str | None, buckets: int | None
) -> DataFrame:
    if output is not None:
        return text.read_ranks(ranks.sparkSession, output, bucketed=buckets is not None)
    if buckets is None:
        return ranks
    # Including id in the sort key lets a large bucket span multiple partitions.
    return checkpoint(with_bucket(ranks, "id", buckets)).orderBy(BUCKET, "id")
