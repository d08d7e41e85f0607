"""Graph queries over the test tables against plain-Python brute-force answers."""

from __future__ import annotations

import os

import pytest

from geoweave.plans import link_queries as kq
from geoweave.plans import road_queries as rq
from geoweave.plans import route_link_queries as lq
from tests import brute_force as bf
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def _arcs(spark, folder, weighted=True):
    df = spark.read.parquet(f"{folder}/road_arcs.parquet")
    rows = df.collect()
    if weighted:
        return [(r.src_id, r.dst_id, r.weight_m) for r in rows if r.weight_m is not None]
    return [(r.src_id, r.dst_id, 1) for r in rows]


def _links(spark, folder):
    rows = spark.read.parquet(f"{folder}/route_links.parquet").collect()
    return [(r.src_place_id, r.dst_place_id, r.km) for r in rows if r.km is not None], rows


def test_shortest_paths(spark, folder):
    e = _arcs(spark, folder)
    lab, pred = bf.dijkstra(e, bf.hub(e))
    got = {r.id: (r.dist, r.hops, r.pred) for r in rq.shortest_paths(spark, folder).collect()}
    assert set(got) == bf.vertex_set(e)
    for v, (d, h, p) in got.items():
        if v in lab:
            assert (d, h, p) == (lab[v][0], lab[v][1], pred.get(v)), v
        else:
            assert (d, h, p) == (None, None, None)


def test_shortest_paths_to_target(spark, folder):
    e = _arcs(spark, folder)
    rev = [(d, s, w) for s, d, w in e]
    lab, nxt = bf.dijkstra(rev, bf.hub(e))
    got = {r.id: (r.dist, r.hops, r.next) for r in rq.shortest_paths_to_target(spark, folder).collect()}
    for v, row in got.items():
        want = (lab[v][0], lab[v][1], nxt.get(v)) if v in lab else (None, None, None)
        assert row == want, v


def test_hop_table_and_hops_to_target(spark, folder):
    e = _arcs(spark, folder, weighted=False)
    depth, pred = bf.bfs(e, bf.hub(e))
    got = {r.junction_id: (r.hops, r.pred) for r in rq.hop_table_job(spark, folder).collect()}
    assert got == {v: (depth.get(v), pred.get(v)) for v in bf.vertex_set(e)}
    target = max(bf.vertex_set(e))
    rdepth, rnext = bf.bfs([(d, s, w) for s, d, w in e], target)
    got = {r.id: (r.hops, r.next) for r in rq.hop_counts_to_target(spark, folder).collect()}
    assert got == {v: (rdepth.get(v), rnext.get(v)) for v in bf.vertex_set(e)}


def test_hop_estimates_are_admissible(spark, folder):
    e = _arcs(spark, folder)
    target = max(bf.vertex_set(e))
    lab, _ = bf.dijkstra([(d, s, w) for s, d, w in e], target)
    for r in rq.astar_hop_estimates(spark, folder).collect():
        if r.h is not None:
            assert r.h <= lab[r.id][0]
        else:
            assert r.id not in lab


def test_neighbourhood_and_service_area(spark, folder):
    e = _arcs(spark, folder, weighted=False)
    depth, _ = bf.bfs(e, bf.hub(e), max_depth=3)
    got = {r.id: r.hops for r in rq.neighbourhood_within_hops(spark, folder).collect()}
    assert got == depth
    w = _arcs(spark, folder)
    lab, _ = bf.dijkstra(w, bf.hub(w))
    got = {r.id: r.cost_m for r in rq.reachable_within_cost(spark, folder).collect()}
    assert got == {v: l[0] for v, l in lab.items() if l[0] <= rq.SERVICE_BUDGET_M}


def test_farthest_from_hub(spark, folder):
    e = _arcs(spark, folder)
    lab, _ = bf.dijkstra(e, bf.hub(e))
    far = min(lab, key=lambda v: (-lab[v][0], v))
    row = rq.farthest_from_hub(spark, folder).collect()[0]
    assert (row.id, row.cost_m, row.arcs, row.n_reached) == (far, lab[far][0], lab[far][1], len(lab))


def test_components(spark, folder):
    e = _arcs(spark, folder)
    comp = bf.components(e)
    got = {r.id: r.component for r in rq.component_labels(spark, folder).collect()}
    assert got == comp
    sizes = {r.component: (r.n_vertices, r.n_arcs) for r in rq.component_sizes(spark, folder).collect()}
    want = {}
    for v, c in comp.items():
        n, a = want.get(c, (0, 0))
        want[c] = (n + 1, a)
    for s, _, _ in e:
        n, a = want[comp[s]]
        want[comp[s]] = (n, a + 1)
    assert sizes == want


def test_extract_paths_follow_the_tree(spark, folder):
    e = _arcs(spark, folder)
    src = bf.hub(e)
    lab, pred = bf.dijkstra(e, src)
    rows = rq.extract_paths(spark, folder).collect()
    routes = {}
    for r in rows:
        routes.setdefault(r.target, {})[r.step] = (r.junction_id, r.cost_m)
    targets = {r.target_junction for r in spark.read.parquet(f"{folder}/trip_requests.parquet").collect()}
    assert set(routes) == {t for t in targets if t is not None and t in lab}
    for t, steps in routes.items():
        chain = [t]
        while chain[-1] != src:
            chain.append(pred[chain[-1]])
        chain.reverse()
        assert [steps[i][0] for i in range(len(chain))] == chain
        assert [steps[i][1] for i in range(len(chain))] == [lab[v][0] for v in chain]


def _check_route(route, e, source, target):
    lab, _ = bf.dijkstra(e, source)
    if target not in lab:
        assert route == []
        return
    best = {}
    for s, d, w in e:
        best[(s, d)] = min(best.get((s, d), w), w)
    assert route[0] == (0, source, 0) and route[-1][1] == target
    assert route[-1][2] == lab[target][0]
    for (i, u, cu), (j, v, cv) in zip(route, route[1:]):
        assert j == i + 1 and (u, v) in best and cv == cu + best[(u, v)]


def test_route_jobs(spark, folder):
    e = _arcs(spark, folder)
    source, target = bf.hub(e), max(bf.vertex_set(e))
    for job in (rq.shortest_route_job, rq.astar_route_job):
        route = sorted((r.step, r.junction_id, r.cost_m) for r in job(spark, folder).collect())
        _check_route(route, e, source, target)
    lab, pred = bf.dijkstra(e, source)
    route = sorted((r.step, r.junction_id, r.cost_m) for r in rq.shortest_route_job(spark, folder).collect())
    if target in lab:
        chain = [target]
        while chain[-1] != source:
            chain.append(pred[chain[-1]])
        assert [v for _, v, _ in route] == chain[::-1]


def test_trip_routes(spark, folder):
    e = _arcs(spark, folder)
    verts = bf.vertex_set(e)
    req = {}
    for r in spark.read.parquet(f"{folder}/trip_requests.parquet").collect():
        k = (r.received_at, r.source_junction, r.target_junction is None, r.target_junction or 0)
        if r.request_id not in req or k < req[r.request_id][0]:
            req[r.request_id] = (k, r.source_junction, r.target_junction)
    got = {r.request_id: r for r in rq.trip_routes_batch(spark, folder).collect()}
    assert set(got) == set(req)
    steps = {}
    for r in rq.trip_route_steps(spark, folder).collect():
        steps.setdefault(r.request_id, []).append((r.step, r.junction_id, r.cost_m))
    cache = {}
    for rid, (_, s, t) in req.items():
        row = got[rid]
        if t is None:
            assert row.status == "missing_target"
            continue
        if s not in verts or t not in verts:
            assert row.status == "unknown_endpoint"
            continue
        if s not in cache:
            cache[s] = bf.dijkstra(e, s)
        lab, pred = cache[s]
        if t not in lab:
            assert row.status == "unreachable" and rid not in steps
            continue
        assert (row.status, row.cost_m, row.arcs) == ("ok", lab[t][0], lab[t][1]), rid
        chain = [t]
        while chain[-1] != s:
            chain.append(pred[chain[-1]])
        chain.reverse()
        assert sorted(steps[rid]) == [(i, v, lab[v][0]) for i, v in enumerate(chain)], rid


def test_place_graph_reach_and_prune(spark, folder):
    e, rows = _links(spark, folder)
    h = bf.hub(e)
    depth, _ = bf.bfs(e, h)
    got = {r.place_id: r.depth for r in lq.reachable(spark, folder).collect()}
    assert got == depth
    rep = lq.connectivity_report(spark, folder).collect()[0]
    verts = bf.vertex_set(e)
    assert (rep.hub, rep.n_places, rep.n_unreached, rep.connected, rep.max_depth) == (
        h, len(verts), len(verts - set(depth)), len(verts) == len(depth), max(depth.values()))
    kept = lq.hub_component_prune(spark, folder).collect()
    want = [tuple(r) for r in rows if r.km is not None and r.src_place_id in depth]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)


def test_geo_paths(spark, folder):
    e, _ = _links(spark, folder)
    h = bf.hub(e)
    lab, _ = bf.dijkstra(e, h)
    got = {r.place_id: r for r in lq.geo_shortest_paths(spark, folder).collect()}
    best = {}
    for s, d, w in e:
        best[(s, d)] = min(best.get((s, d), w), w)
    for v, r in got.items():
        if v not in lab:
            assert r.dist_km is None
            continue
        assert r.dist_km == pytest.approx(lab[v][0], rel=1e-9, abs=1e-6)
        if v != h:
            assert got[r.pred].dist_km + best[(r.pred, v)] == pytest.approx(r.dist_km, rel=1e-9, abs=1e-6)
    target = max(bf.vertex_set(e))
    route = sorted((r.step, r.place_id, r.km_so_far) for r in lq.geo_astar_route_job(spark, folder).collect())
    if target in lab:
        assert route[0][:2] == (0, h) and route[-1][1] == target
        assert route[-1][2] == pytest.approx(lab[target][0], rel=1e-9, abs=1e-6)
        for (_, u, cu), (_, v, cv) in zip(route, route[1:]):
            assert cv == pytest.approx(cu + best[(u, v)], rel=1e-9, abs=1e-6)
    else:
        assert route == []


def test_pagerank(spark, folder):
    rows = spark.read.parquet(f"{folder}/rank_links.parquet").collect()
    want = bf.pagerank([(r.src_site, r.dst_site) for r in rows])
    got = {r.site: r.rank for r in kq.pagerank_job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
