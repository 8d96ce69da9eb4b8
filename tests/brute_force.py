"""Brute-force reference implementations of the graph algorithms, for graphs that fit in memory."""

from collections import defaultdict
from itertools import combinations


def normalize_edges(edges):
    return {
        tuple(sorted(edge))
        for edge in edges
        if None not in edge and len(set(edge)) == 2
    }


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for edge in normalize_edges(edges):
        for vertex in edge:
            adjacency[vertex] |= set(edge) - {vertex}
    return adjacency


def edge_support(edges):
    adjacency = build_adjacency(edges)
    return {(u, v): len(adjacency[u] & adjacency[v]) for u, v in normalize_edges(edges)}


def triangles(edges):
    adjacency = build_adjacency(edges)
    return {
        tuple(sorted((u, v, w)))
        for u, v in normalize_edges(edges)
        for w in adjacency[u] & adjacency[v]
    }


def mean_clustering(edges):
    adjacency = build_adjacency(edges)
    coefficients = [
        sum(len(neighbors & adjacency[v]) for v in neighbors)
        / (len(neighbors) * (len(neighbors) - 1))
        for neighbors in adjacency.values()
        if len(neighbors) >= 2
    ]
    return len(coefficients), sum(coefficients) / len(coefficients)


def two_core(edges):
    graph = normalize_edges(edges)
    while True:
        adjacency = build_adjacency(graph)
        remaining_edges = {
            edge
            for edge in graph
            if all(len(adjacency[vertex]) >= 2 for vertex in edge)
        }
        if remaining_edges == graph:
            return graph
        graph = remaining_edges


def k_truss(edges, k):
    support = edge_support(edges)
    while any(count < k - 2 for count in support.values()):
        support = edge_support(
            [edge for edge, count in support.items() if count >= k - 2]
        )
    return support


def truss_numbers(edges):
    trussness = {}
    k = 2
    graph = normalize_edges(edges)
    while graph:
        trussness.update(dict.fromkeys(graph, k))
        k += 1
        graph = k_truss(graph, k)
    return trussness


def connected_components(edges):
    adjacency, components = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(adjacency[vertex] for vertex in frontier))
            - component
        ):
            component = component | frontier
        unvisited -= component
        components.append(frozenset(component))
    return set(components)


def communities(edges):
    adjacency = build_adjacency(edges)
    return connected_components(
        [
            (u, v)
            for (u, v), support in edge_support(edges).items()
            if support >= 1
            and 4 * (support + 2) ** 2
            >= (len(adjacency[u]) + 1) * (len(adjacency[v]) + 1)
        ]
    )


def clique(vertices):
    return list(combinations(vertices, 2))


def path(vertices):
    vertices = list(vertices)
    return list(zip(vertices, vertices[1:]))
