"""Traffic, nearest facilities, round-trip groups, backbones and whole routing jobs against plain-Python versions."""

from __future__ import annotations

import os
import statistics

import duckdb
import pytest

from geoweave.operators.groups import backbone, mutual_groups
from geoweave.plans import gazetteer_queries as gq
from geoweave.plans import route_link_queries as lq
from geoweave.session import load_table
from tests import brute_force as bf
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def _arcs(spark, folder):
    rows = load_table(spark, folder, "road_arcs").where("weight_m is not null").collect()
    return [(r.src_id, r.dst_id, r.weight_m) for r in rows]


def _groups(edges):
    """Strongly connected components by walking from every vertex."""
    reach = {v: set(bf.bfs(edges, v)[0]) for v in bf.vertex_set(edges)}
    return {v: min(u for u in reach[v] if v in reach[u]) for v in reach}


def _forest(edges):
    """Kruskal's minimum spanning forest."""
    least = {}
    for a, b, w in edges:
        if a != b:
            k = (min(a, b), max(a, b))
            least[k] = min(least.get(k, w), w)
    parent, out = {}, {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for w, a, b in sorted((w, a, b) for (a, b), w in least.items()):
        if find(a) != find(b):
            parent[find(a)] = find(b)
            out[a, b] = w
    return out


def test_round_trip_groups_and_backbone_of_places(spark, odd_tables):
    rows = load_table(spark, odd_tables, "route_links").where("km is not null").collect()
    links = [(r.src_place_id, r.dst_place_id, r.km) for r in rows]
    assert {r.place_id: r.group_id for r in lq.mutual_route_groups(spark, odd_tables).collect()} == _groups(links)
    assert {(r.place_a, r.place_b): r.km for r in lq.route_backbone(spark, odd_tables).collect()} == _forest(links)


def test_groups_of_small_graphs(spark):
    """Made-up graph: a ring of five, a chain out of it, two vertices in touch both ways, a loop, and equal weights."""
    graph = [(5, 3, 1), (3, 9, 1), (9, 4, 1), (4, 7, 1), (7, 5, 1), (7, 20, 2), (20, 21, 2), (21, 22, 2), (22, 30, 1)]
    graph += [(30, 31, 1), (31, 30, 3), (40, 40, 1), (3, 5, 1), (3, 5, 1)]
    edges = spark.createDataFrame(graph, "src long, dst long, weight long")
    assert {r.id: r.group_id for r in mutual_groups(edges).collect()} == _groups(graph)
    assert {(r.a, r.b): r.weight for r in backbone(edges).collect()} == _forest(graph)
    none = edges.limit(0)
    assert mutual_groups(none).count() == 0 and backbone(none).count() == 0


def test_gazetteer_route_job(spark, tables, tmp_path):
    route = gq.gazetteer_route_job(spark, tables, path=str(tmp_path / "links")).orderBy("step").collect()
    links = [(r.src_id, r.dst_id, r.km) for r in spark.read.parquet(str(tmp_path / "links")).collect()]
    lines = str(tmp_path / "shards")
    load_table(spark, tables, "gazetteer_lines").select("line").write.text(lines)
    again = gq.gazetteer_route_job(spark, tables, shards=lines).orderBy("step").collect()
    assert [r.place_id for r in again] == [r.place_id for r in route]
    if route:
        cost, _ = bf.dijkstra(links, route[0].place_id)
        assert route[-1].km_so_far == pytest.approx(cost[route[-1].place_id][0])
        one = gq.gazetteer_route_job(spark, tables, source=route[0].place_id, target=route[0].place_id).collect()
        assert len(one) == 1 and one[0].km_so_far == 0
    with pytest.raises(ValueError):
        gq.gazetteer_route_job(spark, tables, source=-5)
