"""Graph export: node and edge folders and the bulk-import bundle.

The bundle has three node files (artists, tracklists, tracks) and one edge
file holding all four edge kinds, each under a typed header line. Node
lines are ``node_id, source_id, name, normalized, label``; edge lines are
``src, dst, type``. Parallel edges are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinylgraph.operators.graph import EDGE_COLUMNS, NODE_COLUMNS, GraphEdges
from vinylgraph.sources.plain_files import write_plain_files
from vinylgraph.sources.sinks import tsv_line, write_flat_tsv, write_with_header
from vinylgraph.sources.text_files import read_numbered_lines

# Default name of the property holding the catalogue's own id of artists
# and tracklists in the bundle headers.
DEFAULT_ID_PROPERTY = "catalog_id"

BUNDLE_FILES = ["artists", "tracklists", "tracks", "edges"]


def bundle_headers(id_property: str = DEFAULT_ID_PROPERTY) -> dict[str, str]:
    """Header line of each bundle file."""
    return {
        "artists": f"i:id\t{id_property}:int\tname:string\tnormalized:string\tl:label",
        "tracklists": f"i:id\t{id_property}:int\ttitle:string\tnormalized:string\tl:label",
        "tracks": "i:id\texternal_id:int\ttitle:string\tnormalized:string\tl:label",
        "edges": "start\tend\ttype",
    }


def node_lines(nodes: DataFrame) -> DataFrame:
    return nodes.select(tsv_line(nodes, NODE_COLUMNS).alias("line"))


def edge_lines(edges: DataFrame) -> DataFrame:
    return edges.select(tsv_line(edges, EDGE_COLUMNS).alias("line"))


def write_graph_folders(
    artist_nodes: DataFrame,
    tracklist_nodes: DataFrame,
    track_nodes: DataFrame,
    edges: GraphEdges,
    root: str,
) -> None:
    """One folder per node label and one per edge kind, node id first."""
    for label, nodes in (
        ("Artist", artist_nodes),
        ("Tracklist", tracklist_nodes),
        ("Track", track_nodes),
    ):
        write_flat_tsv(nodes.select(*NODE_COLUMNS), NODE_COLUMNS, f"{root}/nodes/{label}")
    for kind, df in edges.kinds().items():
        write_flat_tsv(df, EDGE_COLUMNS, f"{root}/edges/{kind}")


def bundle_bodies(
    artist_nodes: DataFrame,
    tracklist_nodes: DataFrame,
    track_nodes: DataFrame,
    edges: DataFrame,
) -> dict[str, DataFrame]:
    """Body lines (``line``) of each bundle file, headers excluded."""
    return {
        "artists": node_lines(artist_nodes.select(*NODE_COLUMNS)),
        "tracklists": node_lines(tracklist_nodes.select(*NODE_COLUMNS)),
        "tracks": node_lines(track_nodes.select(*NODE_COLUMNS)),
        "edges": edge_lines(edges),
    }


def bundle_lines(
    spark: SparkSession, bodies: dict[str, DataFrame], id_property: str = DEFAULT_ID_PROPERTY
) -> DataFrame:
    """Every bundle line as (file, line), each header exactly once."""
    headers = bundle_headers(id_property)
    out = spark.createDataFrame(
        [(name, headers[name]) for name in BUNDLE_FILES], "file string, line string"
    )
    for name in BUNDLE_FILES:
        out = out.unionByName(bodies[name].select(F.lit(name).alias("file"), "line"))
    return out


def write_bundle(
    spark: SparkSession,
    bodies: dict[str, DataFrame],
    root: str,
    id_property: str = DEFAULT_ID_PROPERTY,
    single_files: bool = False,
) -> None:
    """Write each bundle file under its header: ``{root}/{file}``."""
    headers = bundle_headers(id_property)
    for name in BUNDLE_FILES:
        write_with_header(spark, bodies[name], headers[name], f"{root}/{name}", single_file=single_files)


#: Plain files of the whole catalogue's bundle, by the kind of header and lines in each.
PLAIN_FILES = {"artists": "artist_nodes.tsv", "tracklists": "tracklist_nodes.tsv", "tracks": "track_nodes.tsv", "edges": "relationships.tsv"}


def write_plain_bundle(spark: SparkSession, bodies: dict[str, DataFrame], folder: str, id_property: str) -> DataFrame:
    """Write the bundle as four plain files into ``folder``, replacing those of an earlier run.

    Returns the lines of the written files: ``file``, ``line`` and ``header`` (whether it is the file's first line).
    """
    headers = bundle_headers(id_property)
    write_plain_files(spark, folder, {name: (headers[kind], bodies[kind]) for kind, name in PLAIN_FILES.items()})
    written = read_numbered_lines(spark, [f"{folder.rstrip('/')}/{name}" for name in PLAIN_FILES.values()])
    return written.select(F.col("source_file").alias("file"), "line", (F.col("line_no") == 0).alias("header"))


def write_edges_per_kind(spark: SparkSession, edges: GraphEdges, root: str) -> None:
    """Optional bundle layout with one edge file per kind, each with a header."""
    header = bundle_headers()["edges"]
    for kind, df in edges.kinds().items():
        write_with_header(spark, edge_lines(df), header, f"{root}/edges_{kind}")
