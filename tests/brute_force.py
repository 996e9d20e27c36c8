"""Brute-force reference implementations for results that are hard to express in SQL."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np

# The directed edges of each connected triad type, up to isomorphism.
TRIADS = {
    "021D": "ba bc",
    "021U": "ab cb",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba bc cb",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ba bc ac ca",
    "120U": "ab cb ac ca",
    "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca",
    "300": "ab ba bc cb ac ca",
}


class Graph:
    """An in-memory graph with adjacency sets for followed accounts, followers, neighbors and mutual follows."""

    def __init__(self, rows):
        edges = [row for row in rows if None not in row]
        self.vertices = sorted({endpoint for edge in edges for endpoint in edge})
        self.followed = {vertex: set() for vertex in self.vertices}
        self.followers = {vertex: set() for vertex in self.vertices}
        for src, dst in edges:
            if src != dst:
                self.followed[src].add(dst)
                self.followers[dst].add(src)
        self.neighbors = {
            vertex: self.followed[vertex] | self.followers[vertex]
            for vertex in self.vertices
        }
        friends = {
            vertex: self.followed[vertex] & self.followers[vertex]
            for vertex in self.vertices
        }
        self.friends = {
            vertex: friend_ids for vertex, friend_ids in friends.items() if friend_ids
        }

    def candidates(self, vertex):
        mutual_counts = Counter(
            other for friend in self.friends[vertex] for other in self.friends[friend]
        )
        return {
            other: n
            for other, n in mutual_counts.items()
            if other != vertex and other not in self.friends[vertex]
        }

    def n_triangles(self, vertex):
        return (
            sum(
                len(self.neighbors[vertex] & self.neighbors[neighbor])
                for neighbor in self.neighbors[vertex]
            )
            // 2
        )


def bfs_distances(adjacency, source, avoiding=()):
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in distances and neighbor not in avoiding:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def _mutually_reachable(forward, backward):
    seen = set()
    for vertex in forward:
        if vertex not in seen:
            component = (
                bfs_distances(forward, vertex, seen).keys()
                & bfs_distances(backward, vertex, seen).keys()
            )
            seen |= component
            yield component


def connected_components(graph):
    rows = []
    for component in _mutually_reachable(graph.neighbors, graph.neighbors):
        summary = min(component), len(component)
        rows += [(vertex, *summary) for vertex in component]
    return rows


def strong_components(graph):
    rows = []
    for component in _mutually_reachable(graph.followed, graph.followers):
        summary = (
            min(component),
            len(component),
            all(graph.followed[member] <= component for member in component),
        )
        rows += [(vertex, *summary) for vertex in component]
    return rows


def root_distances(graph, roots):
    candidates = defaultdict(list)
    for topic, root in roots:
        if root in graph.followed:
            for vertex, hops in bfs_distances(graph.followed, root).items():
                candidates[topic, vertex].append((hops, root))
    return [(*key, *min(distances)) for key, distances in candidates.items()]


def shortest_path_length(graph, src, dst, max_hops):
    hops = None if src is None else bfs_distances(graph.friends, src).get(dst)
    return hops if hops is not None and hops <= max_hops else None


def core_numbers(graph):
    cores, remaining, k = {}, set(graph.vertices), 0
    while remaining:
        while to_remove := {
            vertex
            for vertex in remaining
            if len(graph.neighbors[vertex] & remaining) <= k
        }:
            cores.update(dict.fromkeys(to_remove, k))
            remaining -= to_remove
        k += 1
    return cores.items()


def truss(graph, min_support):
    adjacency = {
        vertex: set(neighbors) for vertex, neighbors in graph.neighbors.items()
    }
    while True:
        rows = [
            (a, b, len(adjacency[a] & adjacency[b]))
            for a in adjacency
            for b in adjacency[a]
            if a < b
        ]
        to_remove = [(a, b) for a, b, support in rows if support < min_support]
        if not to_remove:
            return rows
        for a, b in to_remove:
            adjacency[a].remove(b)
            adjacency[b].remove(a)


def triad_census(graph):
    triad_types = {
        frozenset(
            (labels.index(src), labels.index(dst)) for src, dst in edges.split()
        ): triad_type
        for triad_type, edges in TRIADS.items()
        for labels in permutations("abc")
    }
    triads = {
        tuple(sorted((v, *pair)))
        for v in graph.vertices
        for pair in combinations(graph.neighbors[v], 2)
    }
    counts = Counter(
        triad_types[
            frozenset(
                (i, j)
                for i, j in permutations(range(3), 2)
                if triad[j] in graph.followed[triad[i]]
            )
        ]
        for triad in triads
    )
    return [(triad_type, counts[triad_type]) for triad_type in TRIADS]


def betweenness(adjacency):
    totals = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        depth = bfs_distances(adjacency, source)
        n_paths, dependency = {source: 1}, defaultdict(float)
        predecessors = {
            v: [u for u in adjacency[v] if depth[u] < depth[v]]
            for v in depth
            if v != source
        }
        for vertex, parents in predecessors.items():
            n_paths[vertex] = sum(n_paths[parent] for parent in parents)
        for vertex, parents in reversed(predecessors.items()):
            totals[vertex] += dependency[vertex]
            for parent in parents:
                dependency[parent] += (
                    n_paths[parent] / n_paths[vertex] * (1 + dependency[vertex])
                )
    return {
        vertex: total / (len(adjacency) * (len(adjacency) - 1))
        for vertex, total in totals.items()
    }


def modularity(adjacency, community):
    total_degree = sum(map(len, adjacency.values()))
    volumes = Counter()
    for vertex, neighbors in adjacency.items():
        volumes[community[vertex]] += len(neighbors)
    internal_degree = sum(
        community[u] == community[v]
        for u, neighbors in adjacency.items()
        for v in neighbors
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def area_under_roc(positives, negatives):
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    sorted_neg = np.sort(negatives)
    doubled_ranks = np.searchsorted(sorted_neg, positives, "left") + np.searchsorted(
        sorted_neg, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(sorted_neg)
