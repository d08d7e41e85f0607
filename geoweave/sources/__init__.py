"""Readers and writers for the raw layouts the jobs exchange."""

from geoweave.sources.edge_lists import (
    read_edge_list,
    read_edge_text,
    read_geo_edges_text,
    read_vertex_values_text,
    write_geo_edges_text,
    write_table,
    write_vertex_values,
)
from geoweave.sources.gazetteer import (
    GAZETTEER_FIELDS,
    classify_gazetteer,
    gazetteer_quarantine,
    read_gazetteer,
    read_text_lines,
)
from geoweave.sources.place_list import read_place_list

__all__ = [
    "GAZETTEER_FIELDS",
    "classify_gazetteer",
    "gazetteer_quarantine",
    "read_gazetteer",
    "read_text_lines",
    "read_place_list",
    "read_edge_list",
    "read_edge_text",
    "read_geo_edges_text",
    "read_vertex_values_text",
    "write_geo_edges_text",
    "write_table",
    "write_vertex_values",
]
