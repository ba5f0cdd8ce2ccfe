"""tripgraph: which city zones matter most in taxi traffic, per part of the week.

A PySpark library that ingests monthly trip files from three providers with
differing schemas, cleans them into one trip table, splits the week into time
bands with one-dimensional k-means, and ranks the zones of each band's
origin-destination graph with a distributed, grouped PageRank.

Subpackages
-----------
functions  column expressions (weekly time axis)
sources    provider tables, file listings and feed selection rules
operators  cleaning, batching, bands, graph building, vectors, PageRank
sinks      catalog tables, processed-file state and CSV outputs
plans      end-to-end jobs composed from the operators
streaming  Structured Streaming versions of cleaning and pair counting
"""

__version__ = "0.1.0"
