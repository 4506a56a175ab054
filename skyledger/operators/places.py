"""Places and the route network between them. The feed has no airfield identifiers, so places are grid cells."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    pmod,
)

from skyledger.functions.geo import grid_cell, current_position
from skyledger.operators.cleaning import select_track_points
from skyledger.operators.flights import FLIGHT_FIELDS
from skyledger.operators.graphs import connected_components, hop_counts, page_rank
from skyledger.operators.keyed import apply_to_group_batches, aggregate_tables_by_key
from skyledger.operators.sequences import elapsed
from skyledger.scratch import materialise

PLACE_CELLS_PER_DEGREE = 4
SITE_CELLS_PER_DEGREE = 128

# A cell id is row * stride + column, offset by half a stride. Ids sort in (row, column)
# order, and the stride is large enough to prevent wraparound at longitude 180.
ROW_STRIDE = 1 << 20
# Offsets from a cell id to the adjacent cells with greater ids: east, north-west, north and north-east.
FORWARD_NEIGHBOUR_OFFSETS = (1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)
TILE_SIDE = 256


def cell_id(position: Column, cells_per_degree: int = PLACE_CELLS_PER_DEGREE) -> Column:
    """Return the id of the grid cell that contains a position."""
    row = grid_cell(position["latitude"], cells_per_degree).cast("bigint")
    return (
        row * ROW_STRIDE
        + grid_cell(position["longitude"], cells_per_degree)
        + ROW_STRIDE // 2
    )


def decode_cell_id(cell_col: str, prefix: str = "") -> tuple[Column, Column]:
    """Decode a cell id into ``lat_cell`` and ``lon_cell`` columns."""
    return (
        floor(col(cell_col) / ROW_STRIDE).cast("int").alias(f"{prefix}lat_cell"),
        (pmod(cell_col, ROW_STRIDE) - ROW_STRIDE // 2)
        .cast("int")
        .alias(f"{prefix}lon_cell"),
    )


def with_route(trips: DataFrame) -> DataFrame:
    """Add the cells in which each trip starts and ends, as ``source`` and ``target``."""
    return trips.withColumns(
        {"source": cell_id(col("departure")), "target": cell_id(col("arrival"))}
    )


def route_flows(trips: DataFrame) -> DataFrame:
    """Compute trip count, distinct aircraft and mean duration per origin-destination pair of quarter-degree cells."""
    routes = with_route(trips).groupBy(
        *decode_cell_id("source", "from_"), *decode_cell_id("target", "to_")
    )
    return routes.agg(
        count("*").alias("trips"),
        count_distinct("icao24").alias("aircraft"),
        avg(elapsed(col("departure"), col("arrival"))).alias("avg_seconds"),
    )


def hub_rank(trips: DataFrame) -> DataFrame:
    """Compute each place's departures, arrivals and PageRank in the graph of trips between different places."""
    edges = _build_route_edges(trips)
    ranked = _count_movements(edges).join(page_rank(edges), "node")
    return ranked.select(*decode_cell_id("node"), "departures", "arrivals", "score")


def hops_from_busiest_hub(trips: DataFrame) -> DataFrame:
    """Compute the minimum hop count from the place with the most departures to each place; null if unreachable."""
    edges = _build_route_edges(trips)
    hub = _count_movements(edges).orderBy(desc("departures"), "node").limit(1)
    return hop_counts(edges, hub).select(*decode_cell_id("node"), "hops")


def _build_route_edges(trips: DataFrame) -> DataFrame:
    routes = with_route(trips).where(col("source") != col("target"))
    return materialise(
        routes.groupBy("source", "target").agg(count("*").alias("weight"))
    )


def _count_movements(edges: DataFrame) -> DataFrame:
    return aggregate_tables_by_key(
        ["node"],
        departures=(edges.withColumnRenamed("source", "node"), F.sum("weight")),
        arrivals=(edges.withColumnRenamed("target", "node"), F.sum("weight")),
    )


def ground_sites(observations: DataFrame) -> DataFrame:
    """Detect airfields as connected components of the 1/128-degree cells with on-ground observations.

    Returns one row per occupied cell, with its site's minimum cell, cell count and distinct aircraft count.
    """
    ground_points = select_track_points(observations, *FLIGHT_FIELDS).where("on_ground")
    visits = materialise(
        ground_points.groupBy(
            cell_id(current_position(), SITE_CELLS_PER_DEGREE).alias("cell"), "icao24"
        ).count()
    )
    cells = _with_site_labels(
        visits.groupBy("cell").agg(F.sum("count").alias("observations"))
    )
    aircraft_agg = visits.join(cells, "cell"), count_distinct("icao24")
    sites = aggregate_tables_by_key(
        ["site"], site_cells=(cells, count("*")), site_aircraft=aircraft_agg
    )
    return cells.join(sites, "site").select(
        *decode_cell_id("cell"),
        "observations",
        *decode_cell_id("site", "site_"),
        "site_cells",
        "site_aircraft",
    )


def _with_site_labels(cells: DataFrame) -> DataFrame:
    """Label connected components per tile (at most 65,536 cells), then merge them across tile boundaries."""
    tiled = cells.withColumn("tile", _tile("cell"))
    schema = "cell bigint, observations bigint, patch bigint"
    local_labels = materialise(
        apply_to_group_batches(tiled, ["tile"], "cell", _label_components, schema)
    )
    neighbour = explode(
        array(*(col("cell") + offset for offset in FORWARD_NEIGHBOUR_OFFSETS))
    )
    boundary_pairs = local_labels.withColumn("neighbour", neighbour).where(
        _tile("neighbour") != _tile("cell")
    )
    cross_tile_edges = boundary_pairs.select(
        col("neighbour").alias("cell"), col("patch").alias("source")
    ).join(local_labels.select("cell", col("patch").alias("target")), "cell")
    global_labels = connected_components(cross_tile_edges).withColumnRenamed(
        "node", "patch"
    )
    return local_labels.join(global_labels, "patch", "left").withColumn(
        "site", coalesce("component", "patch")
    )


def _tile(cell_col: str) -> Column:
    return floor(col(cell_col) / (ROW_STRIDE * TILE_SIDE)) * ROW_STRIDE + floor(
        pmod(cell_col, ROW_STRIDE) / TILE_SIDE
    )


def _label_components(tiles: pd.DataFrame) -> pd.DataFrame:
    """Set ``patch`` to the minimum cell id of each connected component, using hooking and pointer jumping."""
    tiles = tiles.sort_values("cell")
    cells = tiles["cell"].to_numpy()
    neighbours = pd.Index(cells).get_indexer(
        np.add.outer(cells, FORWARD_NEIGHBOUR_OFFSETS).ravel()
    )
    edge_indices = np.flatnonzero(neighbours >= 0)
    src = edge_indices // len(FORWARD_NEIGHBOUR_OFFSETS)
    dst = neighbours[edge_indices]
    labels = np.arange(len(cells))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return tiles[["cell", "observations"]].assign(patch=cells[labels])
