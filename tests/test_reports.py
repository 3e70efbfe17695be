"""Test reports and profiles against pure Python on skewed synthetic data with ties and edge-case IDs."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from linkrank.queries import profiles, reports, tables, variants
from linkrank.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    HUB,
    create_arrow_table,
    assert_same_rows,
    rows,
    make_skewed_graph,
)

# The hub's leaf nodes tie in rank, and the duplicated edges raise the heavy-hitter threshold.
EDGES = [edge for edge in make_skewed_graph() if edge[1]] + [
    ("", HUB),
    ("5", "6"),
] * 1500
EDGES += [(HUB, f"leaf{n}") for n in range(60)]
RECRAWLED = [*EDGES[40:], ("", "new"), ("5", "6")]
OUT, IN = (Counter(endpoints) for endpoints in zip(*EDGES))
PAGES = brute_force.pages(EDGES)
HOSTS = {str(n): f"site{n % 4}.example" for n in range(60)} | {HUB: "hub.example"}
URLS = {page: f"https://{host.upper()}:80/{page}" for page, host in HOSTS.items()}
URLS |= {"60": None, "61": "no scheme"}
CATEGORY_MEMBERS = {
    "category:leaves": [f"leaf{n}" for n in range(12)],
    "category:x": [HUB, "c1", HUB],
}
OTHER_LINES = ["\t:odd", "a\tFile:x", "A\tfile:X", "b\tFile:y:z", "cut off"]


def to_tsv_lines(edges) -> list[str]:
    return ["\t".join(edge) for edge in edges]


def write_dataset(dataset_dir, wiki_lines: list[str]) -> str:
    rows_by_table = {
        "wiki_link_lines": [
            (n, f"shard{n % 3}", line) for n, line in enumerate(wiki_lines)
        ],
        "web_link_lines": enumerate(["# a\tcomment", *to_tsv_lines(EDGES)]),
        "web_recrawl_lines": enumerate(
            [f"{line}\t0.5" for line in to_tsv_lines(RECRAWLED)] + ["cut"]
        ),
        "web_urls": URLS.items(),
    }
    for name, table_rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(table_rows, SCHEMAS[name]),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


@pytest.fixture
def check(spark, as_if_large, tmp_path):
    category_edges = [
        (page, category.title())
        for category in CATEGORY_MEMBERS
        for page in CATEGORY_MEMBERS[category]
    ]
    dataset = write_dataset(
        tmp_path, to_tsv_lines(EDGES + category_edges) + OTHER_LINES
    )
    return lambda query, expected: assert_same_rows(
        rows(query(spark, dataset)), list(expected)
    )


def rank_pages_by_score(ranks: dict[str, float], pages) -> list[tuple[int, str]]:
    return list(
        enumerate(sorted(pages, key=lambda p: (-round(ranks[p] + 1e-11, 6), p)), 1)
    )


def test_adjacency_list_and_chunked_outlink_index(check):
    adjacency = {src: sorted(d for s, d in EDGES if s == src) for src in OUT}
    check(tables.adjacency_list, [(src, adjacency[src], OUT[src]) for src in OUT])
    chunk_offsets = [
        (src, offset) for src in OUT for offset in range(0, OUT[src], 1000)
    ]
    check(
        tables.outlink_index,
        [(s, n // 1000, adjacency[s][n : n + 1000], OUT[s]) for s, n in chunk_offsets],
    )


def test_pagerank_damping_sweep(check):
    runs = {
        pct: brute_force.pagerank(EDGES, 10, 1.0, (100 - pct) / 100, pct / 100)
        for pct in (50, 85, 95)
    }
    check(
        variants.pagerank_damping_sweep,
        [(pct, *pair) for pct in runs for pair in runs[pct].items()],
    )


def test_top_pages_overall_and_by_category(check):
    ranks = brute_force.pagerank(EDGES, 10)
    top_pages = rank_pages_by_score(ranks, ranks)[:100]
    check(
        reports.top_ranked_pages,
        [(n, p, URLS.get(p), ranks[p], IN[p]) for n, p in top_pages],
    )
    ranks = brute_force.pagerank(EDGES, 5)
    ranked_by_category = {
        name: rank_pages_by_score(ranks, ranks.keys() & pages)
        for name, pages in CATEGORY_MEMBERS.items()
    }
    expected = [
        (c, n, p, ranks[p], len(members))
        for c, members in ranked_by_category.items()
        for n, p in members[:5]
    ]
    check(reports.category_top_pages, expected)


def test_host_rank_totals_and_link_exchanges(check):
    ranks = brute_force.pagerank(EDGES, 10)
    ranks_by_host = defaultdict(list)
    for page, rank in ranks.items():
        ranks_by_host[HOSTS.get(page, "")].append(rank)
    total_rank = sum(ranks.values())
    host_totals = [
        (h, len(scores), sum(scores), max(scores), sum(scores) / total_rank)
        for h, scores in ranks_by_host.items()
    ]
    check(reports.host_rank_totals, host_totals)
    distinct_edges = {(src, dst) for src, dst in EDGES if src in HOSTS and dst in HOSTS}
    link_counts = Counter((HOSTS[src], HOSTS[dst]) for src, dst in distinct_edges)
    reciprocal_counts = Counter(
        (HOSTS[src], HOSTS[dst])
        for src, dst in distinct_edges
        if (dst, src) in distinct_edges
    )
    exchanges = [
        (a, b, n, link_counts[b, a], reciprocal_counts[a, b])
        for (a, b), n in link_counts.items()
        if a < b
    ]
    check(profiles.host_link_exchanges, [row for row in exchanges if row[3]])


def test_crawl_link_diff(check):
    old, new = Counter(EDGES), Counter(RECRAWLED)
    status = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "recounted",
    }
    changed_edges = [edge for edge in old | new if old[edge] != new[edge]]
    expected = [
        (*edge, old[edge], new[edge], status[edge in old, edge in new])
        for edge in changed_edges
    ]
    assert {row[-1] for row in expected} == set(status.values())
    check(profiles.crawl_link_diff, expected)


def test_bucket_balance(check):
    def abs_jvm_hash(page: str) -> int:
        hash_code = 0
        for code_unit in memoryview(page.encode("utf-16")[2:]).cast("H"):
            hash_code = (31 * hash_code + code_unit + 2**31) % 2**32 - 2**31
        return abs(hash_code)

    expected = []
    for num_buckets in (30, 337):
        for bucket in range(num_buckets):
            bucket_pages = [
                page for page in PAGES if abs_jvm_hash(page) % num_buckets == bucket
            ]
            degree_sums = [
                sum(degrees[page] for page in bucket_pages) for degrees in (OUT, IN)
            ]
            expected.append(
                (num_buckets, bucket, len(OUT.keys() & bucket_pages), *degree_sums)
            )
    check(profiles.bucket_balance, expected)


def test_vertex_degrees_and_summary_statistics(check):
    outlinks = brute_force.build_adjacency(EDGES)
    inlinks = brute_force.build_adjacency(brute_force.reverse_edges(EDGES))
    page_types = {
        p: "dead_end" if not OUT[p] else "linked" if IN[p] else "orphan" for p in PAGES
    }
    expected_degrees = [
        (p, OUT[p], IN[p], len(outlinks[p]), len(inlinks[p]), page_types[p])
        for p in PAGES
    ]
    check(profiles.vertex_degrees, expected_degrees)

    degree_rows = [
        (direction, p, counts[p])
        for direction, counts in (("in", IN), ("out", OUT))
        for p in PAGES
    ]
    check(
        profiles.approx_heavy_hitters,
        [row for row in degree_rows if row[2] >= 0.001 * len(EDGES)],
    )
    histogram = Counter((direction, degree) for direction, _, degree in degree_rows)
    tail_counts = {
        key: sum(direction == key[0] and d >= key[1] for direction, _, d in degree_rows)
        for key in histogram
    }
    check(
        profiles.degree_distribution,
        [(*k, n, tail_counts[k] / len(PAGES)) for k, n in histogram.items()],
    )

    graph_counts = (
        len(PAGES),
        len(EDGES),
        len(set(EDGES)),
        sum(src == dst for src, dst in EDGES),
    )
    zero_degree_counts = len(PAGES) - len(OUT), len(PAGES) - len(IN)
    check(
        profiles.graph_summary,
        [(*graph_counts, *zero_degree_counts, max(OUT.values()), max(IN.values()))],
    )


def test_namespace_link_counts(check):
    expected = [("", 1, 1, 1), ("category", 15, 14, 2), ("file", 3, 2, 2)]
    check(profiles.namespace_link_counts, expected)


def test_title_case_collisions_break_ties_by_code_point(spark, tmp_path):
    dataset = write_dataset(
        tmp_path, ["École\técole", "b\tB", "\tb", "\tsame", "SAME\tFile:x"]
    )
    actual = rows(profiles.title_case_collisions(spark, dataset))
    assert_same_rows(actual, [("école", 2, 2, "École"), ("b", 2, 3, "b")])
