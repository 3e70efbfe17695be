"""Link analysis on Spark: clean link dumps, compute PageRank, and analyze the link graph."""

from linkrank.jobs.ranking import (
    iter_ranks,
    rank_edge_list,
    rank_edge_list_resumably,
    rank_wiki_dump,
)
from linkrank.operators.cleaning import edge_list_edges, wiki_edges
from linkrank.operators.pagerank import pagerank
from linkrank.session import build_session
from linkrank.sources.text import read_lines, read_ranks, write_ranks

__all__ = [
    "build_session",
    "edge_list_edges",
    "iter_ranks",
    "pagerank",
    "rank_edge_list",
    "rank_edge_list_resumably",
    "rank_wiki_dump",
    "read_lines",
    "read_ranks",
    "wiki_edges",
    "write_ranks",
]
