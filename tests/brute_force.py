"""Plain-Python brute-force answers for the graph queries, used only by tests."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict


def adjacency(edges):
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
    return adj


def vertex_set(edges):
    return {s for s, _, _ in edges} | {d for _, d, _ in edges}


def hub(edges):
    deg = defaultdict(int)
    for s, _, _ in edges:
        deg[s] += 1
    return min(deg, key=lambda k: (-deg[k], k)) if deg else None


def dijkstra(edges, source):
    """Least (cost, edges) labels and the smallest tight predecessor, non-negative weights."""
    adj = adjacency(edges)
    lab = {source: (0, 0)}
    pq = [(0, 0, source)]
    while pq:
        d, h, u = heapq.heappop(pq)
        if lab[u] < (d, h):
            continue
        for v, w in adj[u]:
            cand = (d + w, h + 1)
            if v not in lab or cand < lab[v]:
                lab[v] = cand
                heapq.heappush(pq, (cand[0], cand[1], v))
    pred = {}
    for s, d, w in edges:
        if s in lab and d in lab and d != source:
            if (lab[s][0] + w, lab[s][1] + 1) == lab[d]:
                pred[d] = min(pred.get(d, s), s)
    return lab, pred


def bfs(edges, source, max_depth=None):
    adj = adjacency(edges)
    depth = {source: 0}
    level = [source]
    while level and (max_depth is None or depth[level[0]] < max_depth):
        nxt = []
        for u in level:
            for v, _ in adj[u]:
                if v not in depth:
                    depth[v] = depth[u] + 1
                    nxt.append(v)
        level = nxt
    pred = {}
    for s, d, _ in edges:
        if s in depth and d in depth and depth[s] + 1 == depth[d]:
            pred[d] = min(pred.get(d, s), s)
    return depth, pred


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertex_set(edges)}


def pagerank(links, rounds=10):
    out = defaultdict(int)
    for s, _ in links:
        out[s] += 1
    rank = {s: 1.0 for s in out}
    for _ in range(rounds):
        got = defaultdict(float)
        for s, d in links:
            if s in rank:
                got[d] += rank[s] / out[s]
        rank = {d: 0.15 + 0.85 * x for d, x in got.items()}
    return rank


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, a)))
