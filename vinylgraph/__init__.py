"""vinylgraph: music-catalogue extraction, deduplication and graph export on Spark.

Turns catalogue XML dumps and tab-separated hand-over files into typed
DataFrames, merges duplicate tracks, selects the part of the catalogue
around a list of favourite artists and exports it as a property graph.
"""

__version__ = "0.1.0"
