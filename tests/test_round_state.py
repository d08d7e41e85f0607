"""State of iterative jobs: fresh answers for changed tables, resuming, components."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from geoweave.operators import components
from geoweave.operators.components import component_labels
from geoweave.operators.paths import shortest_paths
from geoweave.operators.rounds import RoundStore, fingerprint
from geoweave.session import fs_list, shared_dir
from tests import brute_force as bf


def _roots(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", range(4))
def test_components_agree_with_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(3, 1), (3, 2)] if seed == 0 else [(rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    got = component_labels(spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == _roots(edges)


def test_a_replaced_table_gives_the_new_answer(spark, tmp_path):
    path = str(tmp_path / "edges.parquet")
    for weight in (1, 2):
        spark.createDataFrame([(1, 2, weight), (2, 3, weight)], "src long, dst long, weight long").coalesce(
            1
        ).write.mode("overwrite").parquet(path)
        tree = shortest_paths(spark.read.parquet(path), 1, job="replaced_table")
        assert {r["id"]: r["dist"] for r in tree.collect()} == {1: 0, 2: weight, 3: 2 * weight}


def test_a_stopped_run_is_resumed_and_a_finished_one_is_not(spark):
    rows = spark.range(5)
    key = fingerprint("stopped", frames=(rows,))
    assert key == fingerprint("stopped", frames=(spark.range(5).orderBy(F.desc("id")),))
    first = RoundStore(spark, "stopped", key)
    first.save(0, rows)
    first.save(1, rows.where("id > 2"))
    second = RoundStore(spark, "stopped", key)
    step, state = second.resume()
    assert step == 1 and state.count() == 2
    second.save(2, state)
    second.finish()
    assert RoundStore(spark, "stopped", key).resume() is None


def test_rounds_of_a_block_search_keep_only_where_blocks_are_entered(spark):
    rng = random.Random(5)
    roads = [(i, i + 1, 1) for i in range(299)] + [(i, min(299, i + rng.randrange(1, 9)), rng.randrange(9)) for i in range(300)]
    edges = spark.createDataFrame(roads, "src long, dst long, weight long")
    blocks = spark.range(300).where("id % 97 > 0").select("id", F.expr("int(id div 50)").alias("blk"))
    job = f"entries-{uuid.uuid4().hex}"
    found = shortest_paths(edges, 0, job=job, blocks=blocks).collect()
    labels, before = bf.dijkstra(roads, 0)
    assert {r["id"]: (r["dist"], r["hops"], r["pred"]) for r in found} == {v: (*x, before.get(v)) for v, x in labels.items()}
    state = f"{shared_dir(spark)}/geoweave-state"
    base = next(f"{state}/{x}" for x in fs_list(spark, state) if x.startswith(job))
    base = f"{base}/{fs_list(spark, base)[0]}"
    rounds = sorted(x for x in fs_list(spark, base) if x.startswith("round-"))
    sizes = [spark.read.parquet(f"{base}/{x}").count() for x in rounds]
    assert sizes[-1] == 300 and sizes[-2] < 100


def test_the_centre_of_a_large_star_is_not_one_tasks_work(spark):
    star = spark.range(1, 5001, 1, 8).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
    ends = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = ends.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    met = components._with_least(ends, least, key_rows=1000)
    assert met.where("u = 0 and m = 1").count() == 5000 and met.where("u > 0 and m = 0").count() == 5000
    per_task = met.where("u = 0").groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 2000
