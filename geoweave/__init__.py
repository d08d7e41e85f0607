"""geoweave: geospatial graph building, routing and ranking on Spark DataFrames.

The library turns a raw place gazetteer into a connected proximity graph, and
answers reachability, hop-count, shortest-route (Bellman-Ford and A*),
connected-component and link-ranking questions over any edge table. Every
operator takes and returns Spark DataFrames and is written with Spark's
built-in functions, so Catalyst plans it and the work spreads over the cluster.

Sub-packages:

* ``sources``    - readers and writers for raw text layouts and tables.
* ``functions``  - column expressions: great-circle distance, grid cells,
                   number checks, tokenising, repeatable hash sampling.
* ``operators``  - DataFrame-in, DataFrame-out operators (places, spatial
                   joins, edge statistics, traversal, shortest paths, ranking,
                   text, request feeds).
* ``plans``      - whole jobs and named queries over a folder of tables.
* ``streaming``  - the request-feed monitor as a Structured Streaming job.
"""

__version__ = "0.1.0"
