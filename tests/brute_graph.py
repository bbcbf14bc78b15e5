"""Plain-Python graph models for tests: modularity and one-at-a-time greedy merging."""

from __future__ import annotations

import heapq
from collections import defaultdict


def simple_graph(edges):
    """Undirected, loop-free, parallel weights summed: {(a, b): w} with a < b."""
    g = defaultdict(float)
    for v1, v2, w in edges:
        if v1 != v2:
            g[(min(v1, v2), max(v1, v2))] += w
    return dict(g)


def modularity(g, member):
    W = sum(g.values())
    K = defaultdict(float)
    inside = defaultdict(float)
    for (a, b), w in g.items():
        K[member[a]] += w
        K[member[b]] += w
        if member[a] == member[b]:
            inside[member[a]] += w
    return sum(inside[c] / W - (K[c] / (2 * W)) ** 2 for c in K)


def greedy_merge(g):
    """Merges the adjacent pair of largest modularity gain until no gain is positive."""
    W = sum(g.values())
    adj = defaultdict(dict)
    K = defaultdict(float)
    for (a, b), w in g.items():
        adj[a][b] = adj[a].get(b, 0) + w
        adj[b][a] = adj[b].get(a, 0) + w
        K[a] += w
        K[b] += w
    comm = {v: v for v in adj}
    heap = [(-(2 * W * w - K[a] * K[b]), a, b) for (a, b), w in g.items()]
    heapq.heapify(heap)
    alive = set(adj)
    while heap:
        ng, a, b = heapq.heappop(heap)
        if a not in alive or b not in alive or b not in adj[a]:
            continue
        gain = 2 * W * adj[a][b] - K[a] * K[b]
        if abs(gain + ng) > 1e-9 * max(1.0, abs(gain)):
            continue
        if gain <= 0:
            break
        for x, w in adj.pop(b).items():
            if x == a:
                continue
            adj[x].pop(b)
            adj[a][x] = adj[a].get(x, 0) + w
            adj[x][a] = adj[a][x]
        adj[a].pop(b, None)
        K[a] += K.pop(b)
        alive.discard(b)
        for v, c in comm.items():
            if c == b:
                comm[v] = a
        for x, w in adj[a].items():
            heapq.heappush(heap, (-(2 * W * w - K[a] * K[x]), min(a, x), max(a, x)) if a < x
                           else (-(2 * W * w - K[a] * K[x]), x, a))
    return comm


def positive_merge_left(g, member):
    """True if merging some two adjacent communities would raise modularity."""
    W = sum(g.values())
    K = defaultdict(float)
    between = defaultdict(float)
    for (a, b), w in g.items():
        K[member[a]] += w
        K[member[b]] += w
        ca, cb = member[a], member[b]
        if ca != cb:
            between[(min(ca, cb), max(ca, cb))] += w
    return any(2 * W * w - K[x] * K[y] > 1e-9 * W * W for (x, y), w in between.items())


def communities_connected(g, member):
    adj = defaultdict(set)
    for a, b in g:
        if member[a] == member[b]:
            adj[a].add(b)
            adj[b].add(a)
    groups = defaultdict(list)
    for v, c in member.items():
        groups[c].append(v)
    for vs in groups.values():
        seen, todo = {vs[0]}, [vs[0]]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        if len(seen) != len(vs):
            return False
    return True
