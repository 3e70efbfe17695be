"""Clean link dumps, rank their pages, and study the graph, on Spark."""

import argparse
import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import ranking
from linkrank.jobs.tables import import_saved_ranks
from linkrank.operators.cleaning import wiki_edges
from linkrank.operators.pagerank import EDGE_LIST_ITERATIONS, WIKI_ITERATIONS
from linkrank.queries.catalog import all_queries
from linkrank.session import build_session
from linkrank.sources import files, text
from linkrank.sources.tables import write_table
from linkrank.streaming import jobs
from linkrank.streaming.sinks import RankSink

_STORAGE_LEVELS = {
    "memory": StorageLevel.MEMORY_ONLY,
    "memory-and-disk": StorageLevel.MEMORY_AND_DISK,
    "disk": StorageLevel.DISK_ONLY,
}

_STREAM_JOBS = {
    "wiki-edges": jobs.WIKI_EDGES,
    "page-degrees": jobs.PAGE_DEGREES,
    "link-states": jobs.LINK_STATES,
    "hourly-activity": jobs.HOURLY_ACTIVITY,
    "inlink-bursts": jobs.INLINK_BURSTS,
    "rank-refresh": jobs.RANK_REFRESH,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            summary = re.sub(":func:|`", "", query.__doc__.splitlines()[0])
            print(f"{name}: {summary}")
        return
    if options.command == "stream" and options.dump and options.job != "rank-refresh":
        parser.error("--dump only applies to rank-refresh")
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    edge_list = add_command("edge-list", _rank_edge_list)
    _add_ranking_arguments(edge_list, EDGE_LIST_ITERATIONS)
    edge_list.add_argument(
        "--quarantine", help="new folder for malformed lines, which else fail"
    )

    wiki = add_command("wiki", _rank_wiki_dump)
    _add_ranking_arguments(wiki, WIKI_ITERATIONS)
    wiki.add_argument(
        "--keep-categories", action="store_true", help="rank categories too"
    )

    resumable = add_command("resumable", _run_resumable_ranking)
    resumable.add_argument("input", help="text file, folder or glob")
    resumable.add_argument("output", help="new folder for the (id,rank) lines")
    resumable.add_argument("progress", help="folder that keeps the finished iterations")
    resumable.add_argument("--iterations", type=int, default=EDGE_LIST_ITERATIONS)
    resumable.add_argument(
        "--stop-after", type=int, help="end this run at that iteration"
    )

    import_ranks = add_command("import-ranks", _import_ranks)
    import_ranks.add_argument("input", help="text file, folder or glob")
    import_ranks.add_argument("table", help="new folder for the Parquet table")
    import_ranks.add_argument("quarantine", help="new folder for invalid lines")

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("dataset", help="folder of Parquet tables")
    query.add_argument("output", help="new folder for the Parquet result")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument("feed", help="folder that Parquet files arrive in")
    stream.add_argument("folder", help="where the job keeps its table and checkpoint")
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--dump", help="wiki dump that the changes apply to, on the first run"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_ranking_arguments(
    parser: argparse.ArgumentParser, default_iterations: int
) -> None:
    parser.add_argument("input", help="text file, folder or glob")
    parser.add_argument(
        "output", nargs="?", help="new folder; without it the ranks are printed"
    )
    parser.add_argument("--iterations", type=int, default=default_iterations)
    parser.add_argument(
        "--buckets", type=int, help="split or order the ranks by bucket"
    )
    parser.add_argument(
        "--partitions", type=int, help="least number of partitions for the links"
    )
    parser.add_argument(
        "--cache", choices=_STORAGE_LEVELS, help="keep the links on the executors"
    )


def _ranking_options(options: argparse.Namespace) -> dict:
    return {
        "output": options.output,
        "iterations": options.iterations,
        "buckets": options.buckets,
        "num_partitions": options.partitions,
        "storage_level": _STORAGE_LEVELS.get(options.cache),
    }


def _print_ranks_if_no_output(ranks: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        for row in text.format_rank_lines(ranks).toLocalIterator(
            prefetchPartitions=True
        ):
            print(row["line"])


def _rank_edge_list(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank a web edge list."""
    kwargs = {**_ranking_options(options), "quarantine": options.quarantine}
    _print_ranks_if_no_output(
        ranking.rank_edge_list(spark, options.input, **kwargs), options
    )


def _rank_wiki_dump(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean and rank a wiki link dump."""
    kwargs = {**_ranking_options(options), "keep_categories": options.keep_categories}
    _print_ranks_if_no_output(
        ranking.rank_wiki_dump(spark, options.input, **kwargs), options
    )


def _run_resumable_ranking(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank a web edge list in a way that a rerun can resume."""
    paths = options.input, options.output, options.progress
    ranking.rank_edge_list_resumably(
        spark, *paths, iterations=options.iterations, stop_after=options.stop_after
    )


def _import_ranks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load saved (id,rank) lines into a table."""
    import_saved_ranks(spark, options.input, options.table, options.quarantine)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset."""
    files.require_absent(spark, options.output)
    write_table(all_queries()[options.name](spark, options.dataset), options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, from where it last stopped."""
    if options.dump:
        RankSink(spark, options.folder).load(
            wiki_edges(text.read_lines(spark, options.dump))
        )
    _STREAM_JOBS[options.job].start(
        spark, options.feed, options.folder, options.interval, options.files_per_batch
    ).awaitTermination()
