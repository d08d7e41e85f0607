"""Physical plans: equi-joins instead of Cartesian products, no Python on hot paths, pruned scans."""

from __future__ import annotations

import pytest

from geoweave.plans import corpus_queries as cq
from geoweave.plans import gazetteer_queries as gq
from geoweave.plans import road_queries as rq
from geoweave.operators.text import word_counts
from geoweave.session import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_band_join_is_an_equi_join(spark, tables):
    plan = _plan(gq.band_edges(spark, tables))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [gq.band_edges, gq.cell_extremes, gq.bridge_edges, rq.out_degrees, rq.simplify_edges, cq.top_words],
)
def test_no_python_evaluation(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert "EvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan


def test_gazetteer_lines_are_split_once(spark, tables):
    plan = _plan(gq.validate_places(spark, tables))
    assert plan.count("split(") <= 2 and plan.count("Scan parquet") <= 2


def test_word_count_reads_only_the_text(spark, tables):
    plan = _plan(word_counts(load_table(spark, tables, "corpus_lines")))
    assert "ReadSchema: struct<line:string>" in plan
    assert "EvalPython" not in plan


def test_degree_scan_reads_only_the_start(spark, tables):
    plan = _plan(rq.out_degrees(spark, tables))
    assert "ReadSchema: struct<src_id:bigint>" in plan
