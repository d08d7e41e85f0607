"""SQL statements of the queries, for checking them in another engine.

Each statement reads the raw tables by name and states what its query
returns; the test-suite runs them in DuckDB and compares the results with
the Spark queries listed beside them.
"""

from geoweave.plans import corpus_queries as cq
from geoweave.plans import gazetteer_queries as gq
from geoweave.plans import link_queries as kq
from geoweave.plans import request_queries as tq
from geoweave.plans import road_queries as rq
from geoweave.plans import route_link_queries as lq

# Query name: (query function, SQL stating its result).
CHECKED = {
    "read_gazetteer": (gq.read_gazetteer, gq.EIGHT_FIELD_LINES_SQL),
    "gazetteer_quarantine": (gq.gazetteer_quarantine, gq.REJECTED_LINES_SQL),
    "read_place_list": (gq.read_place_list, gq.PLACE_LIST_ROWS_SQL),
    "validate_places": (gq.validate_places, gq.VALID_LINES_SQL),
    "normalize_places": (gq.normalize_places, gq.TYPED_PLACES_SQL),
    "filter_places": (gq.filter_places, gq.REGION_TOWNS_SQL),
    "dedupe_places": (gq.dedupe_places, gq.DEDUPLICATED_TOWNS_SQL),
    "sample_places": (gq.sample_places, gq.SAMPLED_TOWNS_SQL),
    "assign_cells": (gq.assign_cells, gq.PLACE_CELLS_SQL),
    "places_per_cell": (gq.places_per_cell, gq.PLACES_PER_CELL_SQL),
    "place_namesakes": (gq.place_namesakes, gq.NAMESAKE_GROUPS_SQL),
    "gazetteer_profile": (gq.gazetteer_profile, gq.SHARD_PROFILE_SQL),
    "band_edges": (gq.band_edges, gq.BAND_LINKS_SQL),
    "cell_extremes": (gq.cell_extremes, gq.CELL_EXTREMES_SQL),
    "adjacent_cells": (gq.adjacent_cells, gq.OCCUPIED_NEIGHBOURS_SQL),
    "bridge_edges": (gq.bridge_edges, gq.BRIDGE_LINKS_SQL),
    "proximity_graph": (gq.proximity_graph, gq.PROXIMITY_LINKS_SQL),
    "sampled_place_counts": (gq.sampled_place_counts, gq.LADDER_SAMPLE_COUNTS_SQL),
    "read_edge_list": (rq.read_edge_list, rq.USABLE_ARCS_SQL),
    "vertices": (rq.vertices, rq.ARC_VERTICES_SQL),
    "unit_weights": (rq.unit_weights, rq.UNIT_ARCS_SQL),
    "adjacency": (rq.adjacency, rq.SORTED_ADJACENCY_SQL),
    "out_degrees": (rq.out_degrees, rq.OUT_DEGREES_SQL),
    "in_degrees": (rq.in_degrees, rq.IN_DEGREES_SQL),
    "hub": (rq.hub, rq.BUSIEST_JUNCTION_SQL),
    "check_endpoints": (rq.check_endpoints, rq.ENDPOINT_PRESENCE_SQL),
    "sample_endpoints": (rq.sample_endpoints, rq.HASH_DRAWN_ENDPOINTS_SQL),
    "graph_summary": (rq.graph_summary, rq.NETWORK_SIZE_SQL),
    "degree_histogram": (rq.degree_histogram, rq.OUT_DEGREE_HISTOGRAM_SQL),
    "simplify_edges": (rq.simplify_edges, rq.LEAST_WEIGHT_PAIRS_SQL),
    "asymmetric_arcs": (rq.asymmetric_arcs, rq.ASYMMETRIC_PAIRS_SQL),
    "dangling_arcs": (rq.dangling_arcs, rq.DANGLING_ARCS_SQL),
    "edge_length_audit": (rq.edge_length_audit, rq.ARC_LENGTH_AUDIT_SQL),
    "junction_estimates": (rq.junction_estimates, rq.STRAIGHT_LINE_ESTIMATES_SQL),
    "hub_component": (rq.hub_component, rq.HUB_REACHED_ARCS_SQL),
    "neighbourhood_within_hops": (rq.neighbourhood_within_hops, rq.NEIGHBOURHOOD_SQL),
    "weigh_edges": (lq.weigh_edges, lq.GREAT_CIRCLE_LENGTHS_SQL),
    "geo_edges_round_trip": (lq.geo_edges_round_trip, lq.ROUND_TRIPPED_LINKS_SQL),
    "route_detour_factors": (lq.route_detour_factors, lq.DETOUR_FACTORS_SQL),
    "symmetrize": (kq.symmetrize, kq.BOTH_DIRECTIONS_SQL),
    "link_roles": (kq.link_roles, kq.SITE_ROLES_SQL),
    "pagerank_job": (kq.pagerank_job, kq.SITE_RANKS_SQL),
    "pagerank_top_sites": (kq.pagerank_top_sites, kq.TOP_SITES_SQL),
    "word_count_job": (cq.word_count_job, cq.TOKEN_COUNTS_SQL),
    "vocabulary_size": (cq.vocabulary_size, cq.DISTINCT_TOKENS_SQL),
    "top_words": (cq.top_words, cq.TOP_TOKENS_SQL),
    "word_counts_by_line_kind": (cq.word_counts_by_line_kind, cq.TOKEN_COUNTS_BY_LINE_KIND_SQL),
    "place_links_tuple_text": (lq.place_links_tuple_text, lq.TUPLE_TEXT_LINKS_SQL),
    "word_counts_by_work": (cq.word_counts_by_work, cq.TOKEN_COUNTS_BY_WORK_SQL),
    "trip_requests_deduplicated": (tq.trip_requests_deduplicated, tq.FIRST_ARRIVALS_SQL),
    "trip_request_quarantine": (tq.trip_request_quarantine, tq.QUARANTINED_REQUESTS_SQL),
    "daily_request_counts": (tq.daily_request_counts, tq.DAILY_REQUESTS_SQL),
    "request_feed_daily_counts": (tq.request_feed_daily_counts, tq.DAILY_REQUESTS_SQL),
}

ORACLE_SQL: dict[str, str] = {name: sql for name, (_, sql) in CHECKED.items()}
