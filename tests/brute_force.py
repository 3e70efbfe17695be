"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from collections import Counter, defaultdict, deque
from itertools import combinations

import numpy as np

from tests.support import read_table_rows


def read_web_edges(dataset: str) -> list[tuple[str, str]]:
    lines = [row["line"] for row in read_table_rows(dataset, "web_link_lines")]
    records = [
        line.rstrip("\t").split("\t") for line in lines if not line.startswith("#")
    ]
    return [(fields[0], fields[1]) for fields in records if len(fields) >= 2]


def wiki_edges(dataset: str) -> list[tuple[str, str]]:
    lines = [row["line"] for row in read_table_rows(dataset, "wiki_link_lines")]
    records = [line.lower().rstrip("\t").split("\t") for line in lines]
    return [
        tuple(fields) for fields in records if len(fields) == 2 and ":" not in fields[1]
    ]


def pages(edges) -> list[str]:
    return sorted({page for edge in edges for page in edge})


def reverse_edges(edges) -> list[tuple[str, str]]:
    return [(dst, src) for src, dst in edges]


def build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = {page: set() for page in pages(edges)}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def pagerank(
    edges, iterations, start=1.0, reset=0.15, damping=0.85
) -> dict[str, float]:
    """Compute PageRank. ``start`` and ``reset`` are constants or callables that take a page."""

    def resolve(param, page):
        return param(page) if callable(param) else param

    out_degree = Counter(src for src, _ in edges)
    ranks = {page: resolve(start, page) for page in out_degree}
    for _ in range(iterations):
        contribs = defaultdict(float)
        for src, dst in edges:
            if src in ranks:
                contribs[dst] += ranks[src] / out_degree[src]
        ranks = {
            page: resolve(reset, page) + damping * total
            for page, total in contribs.items()
        }
    return ranks


def shortest_distances(adjacency: dict[str, set[str]], start: str) -> dict[str, int]:
    """Return the distance from ``start`` to each reachable page, in BFS order."""
    distances, queue = {start: 0}, deque([start])
    while queue:
        page = queue.popleft()
        for target in adjacency[page]:
            if target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


def strong_components(edges) -> dict[str, frozenset[str]]:
    adjacency = build_adjacency(edges)
    reachable = {page: shortest_distances(adjacency, page) for page in adjacency}
    return {
        page: frozenset(p for p in reachable[page] if page in reachable[p])
        for page in adjacency
    }


def bow_tie(edges) -> dict[str, str]:
    pivot = min(min(strong_components(edges).values(), key=lambda c: (-len(c), min(c))))
    graphs = edges, reverse_edges(edges), edges + reverse_edges(edges)
    forward, backward, undirected = (
        shortest_distances(build_adjacency(g), pivot).keys() for g in graphs
    )
    regions = {
        "core": forward & backward,
        "in": backward,
        "out": forward,
        "tendril": undirected,
    }
    return {
        page: next(
            (name for name, members in regions.items() if page in members),
            "disconnected",
        )
        for page in pages(edges)
    }


def communities(edges, iterations: int) -> dict[str, str]:
    outgoing = build_adjacency(edges)
    incoming = build_adjacency(reverse_edges(edges))
    labels = {page: page for page in outgoing}
    for _ in range(iterations):
        votes = {
            p: Counter(labels[v] for v in [p, *outgoing[p] - {p}, *incoming[p] - {p}])
            for p in outgoing
        }
        labels = {
            p: min(counts, key=lambda v: (-counts[v], v)) for p, counts in votes.items()
        }
    return labels


def core_numbers(edges) -> dict[str, int]:
    neighbours = {page: set() for page in pages(edges)}
    for src, dst in [*edges, *reverse_edges(edges)]:
        neighbours[src] |= {dst} - {src}
    coreness, k = {}, 0
    while neighbours:
        page = min(neighbours, key=lambda candidate: len(neighbours[candidate]))
        coreness[page] = k = max(k, len(neighbours[page]))
        for neighbour in neighbours.pop(page):
            neighbours[neighbour].remove(page)
    return coreness


def harmonic_centrality(edges) -> dict[str, float]:
    incoming = build_adjacency(reverse_edges(edges))
    return {
        page: sum(1 / d for d in shortest_distances(incoming, page).values() if d)
        for page in incoming
    }


def betweenness(edges) -> dict[str, float]:
    """For each page, sum the fraction of shortest paths through it over all other page pairs."""
    adjacency = build_adjacency(edges)
    index = {page: n for n, page in enumerate(adjacency)}
    distance_matrix = np.full((len(index), len(index)), np.inf)
    path_counts = np.eye(len(index))
    for start, row in index.items():
        distances = shortest_distances(adjacency, start)
        for page, distance in distances.items():
            distance_matrix[row, index[page]] = distance
            for target in adjacency[page]:
                if distances[target] == distance + 1:
                    path_counts[row, index[target]] += path_counts[row, index[page]]
    np.fill_diagonal(path_counts, 0)
    scores = {}
    for page, n in index.items():
        on_shortest_path = (
            distance_matrix[:, [n]] + distance_matrix[[n], :] == distance_matrix
        )
        scores[page] = (
            np.outer(path_counts[:, n], path_counts[n]) / path_counts.clip(1)
        )[on_shortest_path].sum()
    return scores


def accumulated_betweenness(edges) -> dict[str, float]:
    """Compute betweenness centrality with Brandes' algorithm, for larger graphs."""
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 0.0)
    for start in adjacency:
        distances = shortest_distances(adjacency, start)
        dag_edges = [
            (a, b)
            for a, distance in distances.items()
            for b in adjacency[a]
            if distances[b] > distance
        ]
        path_counts = Counter({start: 1})
        dependency = Counter()
        for a, b in dag_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(dag_edges):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        for page in dependency.keys() - {start}:
            scores[page] += dependency[page]
    return scores


def personalized_pagerank_matrix(
    edges, damping: float = 0.85
) -> tuple[dict[str, int], np.ndarray]:
    """Return each page's index and the probabilities that a random walk from i ends at j."""
    index = {page: n for n, page in enumerate(pages(edges))}
    edge_counts = np.zeros((len(index), len(index)))
    for src, dst in edges:
        edge_counts[index[src], index[dst]] += 1
    out_degree = edge_counts.sum(axis=1)
    visits = np.eye(len(index))
    transitions = damping * edge_counts / out_degree.clip(1)[:, None]
    # Repeated squaring doubles the walk length covered in each iteration, up to 256 steps.
    for _ in range(8):
        visits = visits + visits @ transitions
        transitions = transitions @ transitions
    return index, visits * np.where(out_degree > 0, 1 - damping, 1.0)


def similar_sets(
    sets: dict[str, set], min_jaccard, min_shared=1, min_size=1
) -> list[tuple]:
    pairs = []
    for a, b in combinations(
        sorted(k for k, v in sets.items() if len(v) >= min_size), 2
    ):
        overlap = len(sets[a] & sets[b])
        jaccard = overlap / len(sets[a] | sets[b])
        if overlap >= min_shared and jaccard >= min_jaccard:
            pairs.append((a, b, overlap, jaccard))
    return pairs
