"""Run one corpus query on a dataset: ``python -m linkrank.llm QUERY DATASET OUTPUT``."""

import argparse
from collections.abc import Sequence

from linkrank.llm import queries
from linkrank.session import build_session
from linkrank.sources.files import staged

_QUERIES = (
    queries.deduplicated_passages,
    queries.similar_documents,
    queries.embedding_duplicates,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_report,
    queries.secret_report,
    queries.source_mix,
    queries.token_digests,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m linkrank.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("dataset", help="folder of Parquet tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with staged(spark, args.output) as (staging_dir,):
        args.query(spark, args.dataset).write.parquet(staging_dir)


if __name__ == "__main__":
    main()
