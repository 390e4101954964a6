"""routegraph: route-network analytics on Spark DataFrames.

A route network arrives as a table of ordered visits: one row per stop of a
line (route) at a station.  The package cleans such tables, merges spellings
into stations, links consecutive stops into directed, undirected or
multi-edge graphs, ranks stations by degree and PageRank, fits a traffic
model on graph features and builds the tables behind maps and dashboards.

Subpackages:

* ``functions`` - column expressions (number parsing, station keys, hashes).
* ``sources``   - readers and writers for stop tables and change feeds.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - whole jobs assembled from operators, one per report.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
