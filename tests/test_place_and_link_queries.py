"""Place routes, components, text layouts and samples against plain-Python versions."""

from __future__ import annotations

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from geoweave.operators import ranking
from geoweave.operators.blocks import linked_blocks, spatial_blocks
from geoweave.operators.paths import NegativeCycleError, route_steps, shortest_paths
from geoweave.operators.ranking import pagerank
from geoweave.operators.traversal import hop_counts
from geoweave.plans import corpus_queries as cq
from geoweave.plans import gazetteer_queries as gq
from geoweave.plans import link_queries as kq
from geoweave.plans import road_queries as rq
from geoweave.plans import route_link_queries as lq
from geoweave.session import ensure_checkpoint_dir, load_table
from geoweave.sources.edge_lists import read_edge_text, read_vertex_values_text, write_vertex_values


def _dijkstra(edges, sources):
    out = defaultdict(list)
    for a, b, w in edges:
        out[a].append((b, w))
    dist, heap = {}, [(0, s) for s in sources]
    heapq.heapify(heap)
    while heap:
        d, u = heapq.heappop(heap)
        if u not in dist:
            dist[u] = d
            for v, w in out[u]:
                heapq.heappush(heap, (d + w, v))
    return dist


@pytest.fixture(scope="module")
def links(spark, odd_tables):
    return load_table(spark, odd_tables, "route_links").where("km is not null").collect()


def test_route_by_name_is_the_shortest_between_any_namesakes(spark, odd_tables, links):
    index = lq.place_name_index(spark, odd_tables).orderBy(F.desc("n_ids"), "name_key", "country").limit(2).collect()
    assert all(r["n_ids"] == len(set(r["ids"])) for r in index)
    graph = [(r["src_place_id"], r["dst_place_id"], r["km"]) for r in links]
    for a, b in (index, index[::-1]):
        dist = _dijkstra(graph, a["ids"])
        best = min((dist[i] for i in b["ids"] if i in dist), default=None)
        place = lambda r: (f"  {r['name_key'].upper()} ", r["country"])
        route = lq.place_route_by_name(spark, odd_tables, place(a), place(b)).orderBy("step").collect()
        if best is None:
            assert route == []
            continue
        assert route[0]["place_id"] in a["ids"] and route[-1]["place_id"] in b["ids"]
        assert route[-1]["km_so_far"] == pytest.approx(best) and [r["step"] for r in route] == list(range(len(route)))
        known = {(x, y) for x, y, _ in graph}
        assert all((x["place_id"], y["place_id"]) in known for x, y in zip(route, route[1:]))
    with pytest.raises(ValueError):
        lq.place_route_by_name(spark, odd_tables, ("no such place", "IT"))


def test_route_link_components_and_hops(spark, odd_tables, links):
    pairs = [(r["src_place_id"], r["dst_place_id"]) for r in links]
    hub = min(Counter(a for a, _ in pairs).items(), key=lambda kv: (-kv[1], kv[0]))[0]
    reached = _dijkstra([(a, b, 1) for a, b in pairs], [hub])
    both = [(a, b, 0) for a, b in pairs] + [(b, a, 0) for a, b in pairs]
    got = lq.route_link_components(spark, odd_tables).collect()
    for r in got:
        part = set(_dijkstra(both, [r["component"]]))
        mine = [x for x in links if x["src_place_id"] in part]
        assert (min(part), len(part), len(mine)) == (r["component"], r["n_places"], r["n_links"])
        assert r["countries"] == sorted({x["src_country"] for x in mine} | {x["dst_country"] for x in mine})
        assert r["n_dropped_links"] == sum(x["src_place_id"] not in reached for x in mine)
    assert sum(r["n_links"] for r in got) == len(links)
    hops = {r["place_id"]: r["hops"] for r in lq.geo_hop_table_job(spark, odd_tables).collect()}
    assert hops == {v: reached.get(v) for p in pairs for v in p}


def test_rank_changes_end_at_the_job_s_ranks(spark, odd_tables):
    changes = kq.pagerank_convergence(spark, odd_tables).orderBy("round").collect()
    links = load_table(spark, odd_tables, "rank_links").select(F.col("src_site").alias("src"), F.col("dst_site").alias("dst"))
    ranks = [{r["id"]: r["rank"] for r in pagerank(links, iterations=n).collect()} for n in (1, 2)]
    diff = [abs(ranks[0].get(s, 0) - ranks[1].get(s, 0)) for s in ranks[0].keys() | ranks[1].keys()]
    assert len(changes) == 10 and changes[1]["sum_change"] == pytest.approx(sum(diff))
    assert changes[1]["max_change"] == pytest.approx(max(diff))
    salted = {r["id"]: r["rank"] for r in pagerank(links, iterations=2, hot_rows=3, buckets=4).collect()}
    assert salted == pytest.approx(ranks[1])


def test_several_blocks_hot_vertices_and_negative_weights(spark):
    """A made-up grid of roads, cut into small blocks, with a vertex too busy for any block."""
    n = 12
    grid = [(i, i + 1, 2) for i in range(n * n - 1) if i % n < n - 1] + [(i, i + n, 3) for i in range(n * n - n)]
    grid += [(b, a, w) for a, b, w in grid] + [(0, i, 40) for i in range(1, n * n, 7)]
    edges = spark.createDataFrame(grid, "src long, dst long, weight long")
    places = spark.createDataFrame([(i, float(i % n), float(i // n)) for i in range(n * n)], "junction_id long, x_m double, y_m double")
    blocks = spatial_blocks(places, edges, block_vertices=20, hot_degree=15)
    assert blocks.select("blk").distinct().count() > 4 and blocks.where("id = 0").count() == 0
    got = {r["id"]: r["dist"] for r in shortest_paths(edges, 0, job="grid", blocks=blocks).collect()}
    assert got == _dijkstra(grid, [0])
    cycle = spark.createDataFrame([(1, 2, 1), (2, 3, -3), (3, 1, 1)], "src long, dst long, weight long")
    with pytest.raises(NegativeCycleError):
        shortest_paths(cycle, 1, job="negative")


def test_a_long_route_keeps_its_partitions(spark):
    ensure_checkpoint_dir(spark)
    tree = spark.range(1601).select("id", F.col("id").alias("dist"), F.col("id").cast("int").alias("hops"), F.when(F.col("id") > 0, F.col("id") - 1).alias("pred"))
    steps = route_steps(tree, spark.createDataFrame([(1600,), (3,), (0,)], "target long"))
    assert steps.rdd.getNumPartitions() <= 64
    got = sorted((r["target"], r["step"], r["id"]) for r in steps.collect())
    assert got == sorted((t, i, i) for t in (1600, 3, 0) for i in range(t + 1))


def test_ranking_leaves_links_in_place(spark, monkeypatch):
    plans = []
    save = ranking.RoundStore.save
    keep = lambda store, n, state: plans.append(state._jdf.queryExecution().executedPlan().toString()) or save(store, n, state)
    monkeypatch.setattr(ranking.RoundStore, "save", keep)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        pagerank(spark.createDataFrame([(i % 7, i % 11) for i in range(60)], "src long, dst long"), iterations=2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for plan in plans[1:]:
        lines = plan.splitlines()
        at = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
        depth, above = re.search(r"\w", lines[at]).start(), []
        for line in lines[:at][::-1]:  # steps between the cached links and the join
            start = re.search(r"\w", line).start()
            if start < depth:
                if "Join" in line:
                    break
                depth = start
                above.append(line)
        assert not any("Exchange" in line for line in above), plan


def test_place_graph_jobs(spark, tables, tmp_path):
    every = gq.proximity_place_graph(spark, tables, path=str(tmp_path / "all"))
    pairs = [(r["src_id"], r["dst_id"]) for r in every.collect()]
    assert sorted(pairs) == sorted((r["src_id"], r["dst_id"]) for r in gq.proximity_graph(spark, tables).collect())
    kept = gq.connected_place_graph(spark, tables).collect()
    hub = min(Counter(a for a, _ in pairs).items(), key=lambda kv: (-kv[1], kv[0]))[0]
    reached = _dijkstra([(a, b, 1) for a, b in pairs], [hub])
    assert sorted((r["src_id"], r["dst_id"]) for r in kept) == sorted(p for p in pairs if p[0] in reached)
    top = gq.graph_size_ladder(spark, tables).where("fraction = 0.15").first()
    assert (top["n_edges"], top["n_vertices"]) == (len(pairs), len({v for p in pairs for v in p}))


def test_estimates_need_a_positioned_target(spark, tables):
    with pytest.raises(ValueError):
        rq.junction_estimates(spark, tables, -1)
    con = duckdb.connect()
    for t in ("junctions", "road_arcs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = dict(con.execute(rq.STRAIGHT_LINE_ESTIMATES_SQL).fetchall())
    target = max(i for i, h in want.items() if h == 0)
    assert {r["junction_id"]: r["h"] for r in rq.junction_estimates(spark, tables, target).collect()} == want
    assert {r["junction_id"]: r["h"] for r in rq.junction_estimates(spark, tables).collect()} == want


def test_approximate_counts_are_close(spark, tables):
    words = cq.vocabulary_size(spark, tables).first()[0]
    assert cq.approx_vocabulary_size(spark, tables).first()[0] == pytest.approx(words, rel=0.05)
    used = rq.vertices(spark, tables).count()
    assert rq.approx_distinct_vertices(spark, tables).first()[0] == pytest.approx(used, rel=0.05)
    assert rq.approx_degree_quantiles(spark, tables).count() > 0


def test_text_files_round_trip_and_bad_rows_fail(spark, tmp_path):
    values = spark.createDataFrame([(3, 1, None), (1, 0, 3), (2, None, None)], "id long, hops int, pred long")
    write_vertex_values(values, str(tmp_path / "hops"))
    back = read_vertex_values_text(spark, str(tmp_path / "hops"), values.schema)
    assert sorted(back.collect(), key=str) == sorted(values.collect(), key=str)
    (tmp_path / "edges.txt").write_text("1\t2\t5\n2\t3\t6\n")
    assert read_edge_text(spark, str(tmp_path / "edges.txt")).count() == 2
    (tmp_path / "bad.txt").write_text("1\t2\t5\n2\tx\t6\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_edge_text(spark, str(tmp_path / "bad.txt")).collect()


@pytest.mark.parametrize("task_links", [1_000_000, 60])
def test_linked_blocks_cut_a_long_chain_across_its_length(spark, task_links):
    # Neighbours in the chain have numbers far apart, and a second, small chain stands alone.
    name = lambda i: i * 7919 % 1000
    rows = [(name(i), name(i + 1)) for i in range(999)] + [(2000 + i, 2001 + i) for i in range(5)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    blk = {r["id"]: r["blk"] for r in linked_blocks(edges, block_vertices=200, task_links=task_links).collect()}
    assert set(blk) == {v for r in rows for v in r}
    assert max(Counter(blk.values()).values()) <= 206
    assert sum(blk[a] != blk[b] for a, b in rows) < 20
    found = {r["id"]: (r["hops"], r["pred"]) for r in hop_counts(edges, name(0), blocks=linked_blocks(edges, 200)).collect()}
    assert all(found[name(i)] == (i, name(i - 1) if i else None) for i in range(1000)) and found[2000] == (None, None)
