"""Each query with a SQL statement of its result agrees with DuckDB running it.

The statements read the raw tables, registered in DuckDB under their own
names, so the check covers the whole query from the raw rows on.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from geoweave.plans.oracles import CHECKED
from tests.conftest import bag, data_dir

TABLES = [
    "gazetteer_lines", "place_list_lines", "junctions", "road_arcs",
    "trip_requests", "route_links", "rank_links", "corpus_lines",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_sql(spark, folder, name):
    query, sql = CHECKED[name]
    df = query(spark, folder)
    cols = df.columns
    con = duck(folder)
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    expected = bag(res.fetchall())
    got = bag(df.select(*cols).collect())
    assert got == expected, (
        f"{name}: {sum((got - expected).values())} extra, {sum((expected - got).values())} missing; "
        f"extra sample {list((got - expected))[:3]}, missing sample {list((expected - got))[:3]}"
    )
