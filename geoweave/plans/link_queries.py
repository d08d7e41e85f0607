"""Queries over the link graph: symmetrising, ranking and site roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import edges as E
from geoweave.operators.ranking import pagerank
from geoweave.session import load_table, output_path
from geoweave.sources.edge_lists import write_table

TOP_SITES = 20


def _links(spark, folder) -> DataFrame:
    return load_table(spark, folder, "rank_links").select(
        F.col("src_site").alias("src"), F.col("dst_site").alias("dst")
    )


def symmetrize(spark: SparkSession, folder: str) -> DataFrame:
    """Every link plus its reverse, duplicates kept."""
    return E.symmetrize(_links(spark, folder)).select(
        F.col("src").alias("src_site"), F.col("dst").alias("dst_site")
    )


def _ranks(spark, folder) -> DataFrame:
    return pagerank(_links(spark, folder), job="site_ranks").select(F.col("id").alias("site"), "rank")


def pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of the unnormalised link ranking, written as a table."""
    return write_table(_ranks(spark, folder), output_path(spark, "site_ranks"))


def pagerank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and summed rank change of each of the ranking's ten rounds."""
    rounds: list[tuple[int, float, float]] = []

    def watch(number: int, before: DataFrame, after: DataFrame) -> None:
        both = before.withColumnRenamed("rank", "old").join(after, "id", "full")
        change = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0)))
        row = both.agg(F.coalesce(F.max(change), F.lit(0.0)), F.coalesce(F.sum(change), F.lit(0.0))).first()
        rounds.append((number, *row))

    pagerank(_links(spark, folder), job="site_rank_changes", watch=watch)
    return spark.createDataFrame(rounds, "round int, max_change double, sum_change double")


def pagerank_top_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest-ranked sites, rank descending, ties by smallest site."""
    from pyspark.sql import Window

    top = _ranks(spark, folder).orderBy(F.desc("rank"), F.asc("site")).limit(TOP_SITES)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rank"), F.asc("site"))).cast("int").alias("position"),
        "site",
        "rank",
    )


def link_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each site sends links, receives them, or both."""
    ln = _links(spark, folder)
    o = E.out_degrees(ln).withColumnRenamed("degree", "n_out")
    i = E.in_degrees(ln).withColumnRenamed("degree", "n_in")
    j = o.join(i, "id", "full").select(
        F.col("id").alias("site"),
        F.coalesce("n_out", F.lit(0)).alias("n_out"),
        F.coalesce("n_in", F.lit(0)).alias("n_in"),
    )
    role = F.when((F.col("n_out") > 0) & (F.col("n_in") > 0), "both").when(F.col("n_in") > 0, "sink").otherwise("source")
    return j.withColumn("role", role)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

BOTH_DIRECTIONS_SQL = """
SELECT src_site, dst_site FROM rank_links UNION ALL SELECT dst_site, src_site FROM rank_links
"""

SITE_ROLES_SQL = """
WITH o AS (SELECT src_site AS site, count(*) AS n_out FROM rank_links GROUP BY 1),
i AS (SELECT dst_site AS site, count(*) AS n_in FROM rank_links GROUP BY 1)
SELECT site, coalesce(n_out, 0) AS n_out, coalesce(n_in, 0) AS n_in,
       CASE WHEN coalesce(n_out, 0) > 0 AND coalesce(n_in, 0) > 0 THEN 'both'
            WHEN coalesce(n_in, 0) > 0 THEN 'sink' ELSE 'source' END AS role
FROM o FULL JOIN i USING (site)
"""


def _unrolled_ranks(rounds: int = 10) -> str:
    """Ten rounds of the ranking unrolled into one statement."""
    parts = [
        "deg AS (SELECT src_site, count(*) AS n FROM rank_links GROUP BY src_site)",
        "r0 AS (SELECT src_site AS site, 1.0::DOUBLE AS rank FROM deg)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT l.dst_site AS site, 0.15 + 0.85 * sum(r.rank / d.n) AS rank "
            f"FROM rank_links l JOIN r{i - 1} r ON r.site = l.src_site JOIN deg d ON d.src_site = l.src_site "
            f"GROUP BY l.dst_site)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT site, rank FROM r{rounds}"


SITE_RANKS_SQL = _unrolled_ranks()

TOP_SITES_SQL = f"""
WITH ranks AS ({SITE_RANKS_SQL})
SELECT CAST(row_number() OVER (ORDER BY rank DESC, site) AS INTEGER) AS position, site, rank
FROM ranks ORDER BY rank DESC, site LIMIT {TOP_SITES}
"""
