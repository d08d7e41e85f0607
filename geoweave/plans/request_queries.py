"""Queries over the routing-request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import edges as E
from geoweave.operators import requests as Q
from geoweave.session import load_table, output_path
from geoweave.sources.edge_lists import write_table
from geoweave.streaming.request_feed import fold_daily_counts, read_partials, start_feed_monitor


def _requests(spark, folder) -> DataFrame:
    return load_table(spark, folder, "trip_requests")


def trip_requests_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request from its first arrival, with copies and lateness."""
    return Q.first_arrivals(_requests(spark, folder))


def trip_request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a missing or unknown endpoint, written to their own table."""
    j = load_table(spark, folder, "junctions").select(F.col("junction_id").alias("id"))
    q = Q.quarantine(Q.first_arrivals(_requests(spark, folder)), j)
    return write_table(q, output_path(spark, "trip_request_quarantine"))


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC request day: rows, distinct, late, and to the busiest junction."""
    arcs = load_table(spark, folder, "road_arcs").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return Q.daily_counts(_requests(spark, folder), E.hub_id(arcs))


def request_feed_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily request counts, built by the streaming feed monitor.

    The monitor reads the request table as a file stream to the end
    (available-now trigger), writing per-batch partials to a fresh folder
    under the shared folder, and the partials are folded into daily counts.
    The figures equal the batch query's.
    """
    arcs = load_table(spark, folder, "road_arcs").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    out = output_path(spark, "request_feed")
    query = start_feed_monitor(spark, f"{folder.rstrip('/')}/trip_requests.parquet", out, E.hub_id(arcs))
    query.awaitTermination()
    return fold_daily_counts(read_partials(spark, out))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

_FIRST = """
first AS (
  SELECT * EXCLUDE (rn, n_copies), n_copies FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY received_at, source_junction, target_junction NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY request_id) AS n_copies
    FROM trip_requests) WHERE rn = 1
)"""

FIRST_ARRIVALS_SQL = f"""
WITH {_FIRST}
SELECT request_id, source_junction, target_junction, requested_at, received_at, n_copies,
       received_at > requested_at + INTERVAL 1 HOUR AS late
FROM first
"""

QUARANTINED_REQUESTS_SQL = f"""
WITH {_FIRST},
q AS (
  SELECT request_id, source_junction, target_junction,
         CASE WHEN target_junction IS NULL THEN 'missing_target'
              WHEN source_junction NOT IN (SELECT junction_id FROM junctions) THEN 'unknown_source'
              WHEN target_junction NOT IN (SELECT junction_id FROM junctions) THEN 'unknown_target' END AS reason
  FROM first
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

DAILY_REQUESTS_SQL = """
WITH hub AS (SELECT src_id FROM road_arcs GROUP BY src_id ORDER BY count(*) DESC, src_id LIMIT 1)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE received_at > requested_at + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT request_id) FILTER (WHERE target_junction = (SELECT src_id FROM hub)) AS n_to_hub_target
FROM trip_requests GROUP BY 1
"""
