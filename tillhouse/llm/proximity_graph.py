"""A flat proximity graph over the unit vectors of one task (Subramanya et al., 2019).

A graph is stored as a matrix with one row of out-neighbours per node. Rows are padded with the node
itself, which a search has always visited already.
"""

import numpy as np

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.vectors import fit_centroids, assign_clusters, normalize_rows

_NUM_MEDOIDS = 8
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 1024


def fit_separated_centroids(
    points: np.ndarray, num_clusters: int, max_cosine: float
) -> np.ndarray:
    """Fit unit-length centroids, dropping any that would split a cluster of near duplicates."""
    centroids = normalize_rows(fit_centroids(points, num_clusters))
    return centroids[~np.tril(centroids @ centroids.T >= max_cosine, -1).any(axis=1)]


def find_medoids(vectors: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return the search entry points. Using several avoids getting stuck in one dense cluster."""
    return np.unique(
        assign_clusters(
            fit_separated_centroids(vectors, _NUM_MEDOIDS, max_cosine), vectors
        )
    )


def build_graph(
    vectors: np.ndarray, medoids: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Insert nodes in growing batches: search for candidates, prune them and add reverse edges."""
    all_nodes = np.arange(len(vectors))
    graph = np.repeat(all_nodes[:, None], degree, axis=1)
    insert_order = np.concatenate([medoids, np.delete(all_nodes, medoids)])
    num_inserted = 0
    while len(
        batch := insert_order[
            num_inserted : num_inserted + max(len(medoids), num_inserted // 2)
        ]
    ):
        nearest, _ = greedy_search(vectors, graph, vectors[batch], medoids, beam)
        graph[batch] = _robust_prune(vectors, batch, nearest, degree, alpha)
        sources = np.repeat(batch, degree)
        targets = graph[batch].ravel()
        nearest_first = np.argsort(
            -pair_cosines(vectors, sources, targets), kind="stable"
        )
        reverse_edges = build_adjacency(
            len(vectors), targets[nearest_first], sources[nearest_first]
        )
        affected_nodes = np.unique(targets)
        candidates = np.hstack(
            [graph[affected_nodes], reverse_edges[affected_nodes, :degree]]
        )
        for chunk in batch_nodes(len(affected_nodes)):
            nodes = affected_nodes[chunk]
            graph[nodes] = _robust_prune(
                vectors, nodes, candidates[chunk], degree, alpha
            )
        num_inserted += len(batch)
    return graph


def build_adjacency(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Build a graph from an edge list, preserving edge order."""
    out_degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.repeat(np.arange(num_nodes)[:, None], max(1, out_degrees.max()), axis=1)
    order = np.argsort(sources, kind="stable")
    graph[sources[order], concat_ranges(0, out_degrees)] = targets[order]
    return graph


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    medoids: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest nodes found for each query and their cosines, nearest first.

    Each query repeatedly expands its best unexpanded node until the whole beam is expanded. Each
    beam entry is packed into one integer so that a plain sort ranks it. From high to low bits, it
    holds the float bits of (cosine + 2), the node id, and a flag that is set until it is expanded.
    """

    def encode_entries(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
        score_bits = (scores + 2).astype(np.float32).view(np.int32)
        return score_bits.astype(np.int64) << 32 | nodes << 1 | 1

    def select_top_entries(*entries: np.ndarray) -> np.ndarray:
        return np.sort(np.hstack(entries), axis=1)[:, : -beam - 1 : -1]

    start_nodes = np.union1d(medoids, graph[medoids])
    unvisited = np.ones((len(queries), len(vectors)), bool)
    unvisited[:, start_nodes] = False
    unvisited = unvisited.ravel()
    padding = np.full((len(queries), beam), start_nodes[0] << 1)
    beams = select_top_entries(
        padding, encode_entries(start_nodes, queries @ vectors[start_nodes].T)
    ).copy()
    rows = np.arange(len(queries))
    active_beams = beams
    while len(rows):
        to_expand = np.arange(len(rows)), (active_beams & 1).argmax(axis=1)
        active_beams[to_expand] -= 1
        neighbours = graph[(active_beams[to_expand] & 0xFFFFFFFF) >> 1]
        flat_indices = (rows[:, None] * len(vectors) + neighbours).ravel()
        new_indices = np.flatnonzero(unvisited[flat_indices])
        unvisited[flat_indices] = False
        query_ids, nodes = rows[new_indices // graph.shape[1]], neighbours.take(
            new_indices
        )
        candidates = np.zeros_like(neighbours)
        candidates.put(
            new_indices,
            encode_entries(nodes, _dot_products(queries, query_ids, vectors, nodes)),
        )
        beams[rows] = active_beams = select_top_entries(active_beams, candidates)
        has_unexpanded = (active_beams & 1).any(axis=1)
        rows = rows[has_unexpanded]
        active_beams = active_beams[has_unexpanded]
    return (beams & 0xFFFFFFFF) >> 1, (beams >> 32).astype(np.int32).view(
        np.float32
    ) - 2


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    medoid_sets: list[np.ndarray],
    beam: int,
    min_cosine: float,
) -> np.ndarray:
    """Return a symmetric mask of the node pairs found with a cosine of at least ``min_cosine``.

    A greedy search is run for every node from each set of medoids. The results are then expanded
    with no beam limit: the neighbours of each match are checked until no new match is found.
    """
    num_nodes = len(vectors)
    matches = np.eye(num_nodes, dtype=bool)
    for medoids in medoid_sets:
        nodes, scores = greedy_search(vectors, graph, vectors, medoids, beam)
        matches[np.nonzero(scores >= min_cosine)[0], nodes[scores >= min_cosine]] = True
    adjacency = matches.copy()
    adjacency[np.arange(num_nodes)[:, None], graph] = True
    adjacency |= adjacency.T
    for rows in batch_nodes(num_nodes):
        matches[rows] = _expand_range(
            vectors, adjacency, rows, matches[rows], min_cosine
        )
    np.fill_diagonal(matches, False)
    return matches | matches.T


def batch_nodes(num_nodes: int) -> list[np.ndarray]:
    """Split the nodes into batches whose pairs fit in memory even in a fully connected graph."""
    return np.array_split(np.arange(num_nodes), -(-num_nodes // _QUERY_BATCH_SIZE))


def _expand_range(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    query_nodes: np.ndarray,
    matches: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    visited, frontier = matches.copy(), matches
    while (in_frontier := frontier.any(axis=0)).any():
        frontier = (
            frontier[:, in_frontier].astype(np.float32) @ adjacency[in_frontier] > 0
        ) & ~visited
        visited |= frontier
        rows, nodes = np.nonzero(frontier)
        frontier[rows, nodes] = (
            pair_cosines(vectors, query_nodes[rows], nodes) >= min_cosine
        )
        matches = matches | frontier
    return matches


def pair_cosines(
    vectors: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of nodes."""
    return _dot_products(vectors, left_nodes, vectors, right_nodes)


def _dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(left_rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products


def _robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from its row of ``candidates``, nearest first.

    A candidate is pruned if a selected neighbour is closer to it than the node is. Remaining slots
    go to candidates to which no neighbour is ``alpha`` times closer, which keeps some long edges.
    """
    rows = np.arange(len(nodes))[:, None]
    candidates = np.sort(candidates, axis=1)
    distances = 1 - (vectors[candidates] @ vectors[nodes, :, None])[:, :, 0]
    distances[
        (candidates == nodes[:, None]) | (np.diff(candidates, axis=1, prepend=-1) == 0)
    ] = np.inf
    nearest_first = np.argsort(distances, axis=1, kind="stable")
    candidates = candidates[rows, nearest_first]
    distances = distances[rows, nearest_first]
    candidate_vectors = vectors[candidates]
    pairwise_cosines = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
    for factor in (1, alpha**2):
        pruned = np.isinf(distances)
        occludes = pairwise_cosines >= 1 - distances[:, None] / factor
        for rank in range(candidates.shape[1]):
            should_select = ~pruned[:, rank] & ~selected[:, rank] & (free_slots > 0)
            selected[:, rank] |= should_select
            free_slots -= should_select
            pruned |= selected[:, rank, None] & occludes[:, rank]
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    neighbours[np.arange(degree) < (degree - free_slots)[:, None]] = candidates[
        selected
    ]
    return neighbours
