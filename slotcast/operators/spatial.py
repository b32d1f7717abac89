"""Fixed-radius neighbour search on the globe, without enumerating every pair of points.

Points are indexed in a 3D Cartesian grid, which needs no special handling for the antimeridian or the poles. Two
cells whose points are *all* within the radius of each other get a single link, regardless of their size. Cell pairs
that are only partly in range are subdivided until they are resolved or hold few enough sites (distinct coordinates)
to compare directly. The result is exact, and a dense cluster costs one link rather than a quadratic number of pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    radians,
    sequence,
    sin,
    when,
    xxhash64,
)

from slotcast.operators.conform import union_batches
from slotcast.session import materialize

EARTH_RADIUS_KM = 6371.0
MAX_DIRECT_COMPARISONS = 256
AREAS_PER_BUNDLE = 256

_AXES = ("x", "y", "z")


@dataclass(frozen=True)
class NeighbourhoodGraph:
    """A proximity graph stored as blocks of points and links between blocks.

    ``members`` maps each point's id to its ``block``s; all points in a block are neighbours of each other.
    ``links`` holds (``block``, ``other``) pairs in both directions. Each ordered pair of neighbouring points,
    including self-pairs, is covered by exactly one link. Points with the same ``area`` in ``members`` share the same
    neighbourhood and lie in one ``cell`` of the coarsest grid.
    """

    id_column: str
    members: DataFrame
    links: DataFrame

    def edges(
        self, nodes: DataFrame, node_col: str, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return enough edges ``(a, b)`` to connect all nodes at neighbouring points that match on ``keys``."""
        block_nodes = nodes.join(self.members, self.id_column).select(
            "block", *keys, col(node_col).alias("a")
        )
        representatives = block_nodes.groupBy("block", *keys).agg(F.min("a").alias("b"))
        linked_nodes = representatives.join(
            self.links.filter(col("block") < col("other")), "block"
        ).select(col("other").alias("block"), *keys, col("b").alias("a"))
        return (
            block_nodes.unionByName(linked_nodes)
            .join(representatives, ["block", *keys])
            .select("a", "b")
        )

    def with_median(
        self, df: DataFrame, value_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Add the ``neighbours`` count and the exact ``neighbour_median``, dropping rows without neighbours.

        A row's neighbours are the other rows within the radius that match on ``keys``. Values are counted per block
        and ranked once per area, including the row's own value. Excluding it shifts the median by at most one rank,
        so the three middle values determine the leave-one-out median for every row in the area.

        Areas in the same cell need mostly the same counts, so each count is shuffled once per bundle of areas and
        only exploded to the individual areas inside the task that ranks it.
        """
        area_keys = ["bundle", "area", *keys]
        counts = (
            df.join(self.members, self.id_column)
            .groupBy(col("block").alias("other"), *keys, value_col)
            .count()
        )
        ranked_df = (
            counts.join(self._areas_by_block(), "other")
            .repartition("bundle", *keys)
            .withColumn("area", explode("areas"))
            .groupBy(*area_keys, value_col)
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "rank",
                F.sum("count").over(Window.partitionBy(*area_keys).orderBy(value_col)),
            )
            .withColumn(
                "neighbours", F.sum("count").over(Window.partitionBy(*area_keys)) - 1
            )
        )
        lower_rank = ceil(col("neighbours") / 2)
        middle_values = ranked_df.groupBy(*area_keys, "neighbours").agg(
            *(
                F.min(when(col("rank") >= lower_rank + i, col(value_col))).alias(
                    f"_{i}"
                )
                for i in range(3)
            )
        )

        def leave_one_out(i: int) -> Column:
            return when(col(f"_{i}") < col(value_col), col(f"_{i}")).otherwise(
                col(f"_{i + 1}")
            )

        upper_median = when(col("neighbours") % 2 == 1, leave_one_out(0)).otherwise(
            leave_one_out(1)
        )
        median = ((leave_one_out(0) + upper_median) / 2).cast("double")
        return (
            df.join(
                self.members.select(self.id_column, "area").distinct(), self.id_column
            )
            .join(middle_values.filter(col("neighbours") > 0), ["area", *keys])
            .select(*df.columns, "neighbours", median.alias("neighbour_median"))
        )

    def _areas_by_block(self) -> DataFrame:
        """Return the neighbouring ``areas`` for each block (``other``) and ``bundle``."""
        area_blocks = self.members.select("cell", "area", "block").distinct()
        bundle_counts = area_blocks.groupBy("cell").agg(
            ceil(count_distinct("area") / AREAS_PER_BUNDLE).alias("bundles")
        )
        bundle = xxhash64("cell", pmod(xxhash64("area"), "bundles")).alias("bundle")
        area_links = area_blocks.join(bundle_counts, "cell").join(self.links, "block")
        return area_links.groupBy("other", bundle).agg(
            collect_list("area").alias("areas")
        )


def find_neighbourhoods(
    points: DataFrame,
    id_column: str,
    lat: str,
    lon: str,
    radius_km: float,
    max_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> NeighbourhoodGraph:
    """Build the proximity graph by great-circle distance, excluding points without valid coordinates."""
    chord = (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
    cartesian_points = materialize(
        _to_cartesian(points, id_column, col(lat), col(lon)), "points"
    )
    sites = cartesian_points.drop(id_column).distinct()

    cell_ids, links, unresolved_pairs = [], [], None
    while unresolved_pairs is None or not unresolved_pairs.isEmpty():
        # The diagonal of a top-level cell is shorter than the chord, so all of its points are neighbours.
        cell_ids.append(_grid_cell_id(chord / 1.75 / 2 ** len(cell_ids)))
        block_sites = sites.withColumn("block", cell_ids[-1])
        if unresolved_pairs is None:
            pairs = _candidate_cell_pairs(_bounding_boxes(block_sites), chord)
        else:
            block_sites = block_sites.withColumn("parent", cell_ids[-2]).join(
                unresolved_pairs, "parent", "left_semi"
            )
            pairs = _child_cell_pairs(
                _bounding_boxes(block_sites, "parent"), unresolved_pairs
            )
        classified_pairs = materialize(
            _classify_pairs(pairs, chord, max_comparisons), "cell-pairs"
        )
        links += [
            _filter_by_kind(classified_pairs, "near"),
            _nearby_site_pairs(
                _filter_by_kind(classified_pairs, "small"), block_sites, chord
            ),
        ]
        unresolved_pairs = _filter_by_kind(classified_pairs, "large").toDF(
            "parent", "other_parent"
        )

    all_links = materialize(union_batches(links), "links")
    members = (
        cartesian_points.select(
            id_column,
            cell_ids[0].alias("cell"),
            posexplode(array(*cell_ids, "site")).alias("depth", "block"),
        )
        .join(all_links.select("block").distinct(), "block", "left_semi")
        .withColumn(
            "area", max_by("block", "depth").over(Window.partitionBy(id_column))
        )
        .drop("depth")
    )
    return NeighbourhoodGraph(id_column, materialize(members, "members"), all_links)


def _to_cartesian(
    points: DataFrame, id_column: str, lat: Column, lon: Column
) -> DataFrame:
    normalized_lon = when(F.abs(lat) < 90, lon).otherwise(0)
    phi = radians(lat)
    theta = radians(normalized_lon)
    unit_vector = (cos(phi) * cos(theta), cos(phi) * sin(theta), sin(phi))
    return points.filter(lat.between(-90, 90) & lon.between(-180, 180)).select(
        id_column,
        concat_ws(",", lat, normalized_lon).alias("site"),
        *(
            (EARTH_RADIUS_KM * component).alias(axis)
            for axis, component in zip(_AXES, unit_vector, strict=True)
        ),
    )


def _grid_cell_id(cell_size: float) -> Column:
    return concat_ws(
        "/", lit(f"{cell_size:.2g}"), *(floor(col(axis) / cell_size) for axis in _AXES)
    )


def _bounding_boxes(block_sites: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the number of ``sites`` and the bounding box for each block."""
    bounds = [
        bound
        for axis in _AXES
        for bound in (
            F.min(axis).alias(f"{axis}_min"),
            F.max(axis).alias(f"{axis}_max"),
        )
    ]
    return block_sites.groupBy("block", *extra_keys).agg(
        count("*").alias("sites"), *bounds
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *("other" if name == "block" else f"other_{name}" for name in df.columns)
    )


def _candidate_cell_pairs(boxes: DataFrame, chord: float) -> DataFrame:
    """Pair top-level cells by joining on coarser tiles. Cells per tile are bounded, and each probes up to eight tiles."""
    tile_size = 4 * chord
    probe_boxes = boxes
    other_boxes = _with_other_prefix(boxes)
    for axis in _AXES:
        first_tile = (col(f"{axis}_min") - 2 * chord) / tile_size
        last_tile = (col(f"{axis}_max") + chord) / tile_size
        probe_boxes = probe_boxes.withColumn(
            axis, explode(sequence(floor(first_tile), floor(last_tile)))
        )
        other_boxes = other_boxes.withColumn(
            axis, floor(col(f"other_{axis}_min") / tile_size)
        )
    return probe_boxes.join(other_boxes, list(_AXES))


def _child_cell_pairs(boxes: DataFrame, unresolved_pairs: DataFrame) -> DataFrame:
    return unresolved_pairs.join(boxes, "parent").join(
        _with_other_prefix(boxes), "other_parent"
    )


def _classify_pairs(pairs: DataFrame, chord: float, max_comparisons: int) -> DataFrame:
    min_dist_sq = max_dist_sq = lit(0.0)
    for axis in _AXES:
        low = col(f"{axis}_min")
        high = col(f"{axis}_max")
        other_low = col(f"other_{axis}_min")
        other_high = col(f"other_{axis}_max")
        min_dist_sq += greatest(low - other_high, other_low - high, lit(0.0)) ** 2
        max_dist_sq += greatest(high - other_low, other_high - low) ** 2
    is_small = col("sites") * col("other_sites") <= max_comparisons
    kind = (
        when(max_dist_sq <= chord**2, "near").when(is_small, "small").otherwise("large")
    )
    return pairs.filter(min_dist_sq <= chord**2).select(
        "block", "other", kind.alias("kind")
    )


def _filter_by_kind(classified_pairs: DataFrame, kind: str) -> DataFrame:
    return classified_pairs.filter(col("kind") == kind).drop("kind")


def _nearby_site_pairs(
    pairs: DataFrame, block_sites: DataFrame, chord: float
) -> DataFrame:
    dist_sq = sum((col(axis) - col(f"other_{axis}")) ** 2 for axis in _AXES)
    return (
        pairs.join(block_sites, "block")
        .join(_with_other_prefix(block_sites), "other")
        .filter(dist_sq <= chord**2)
        .select(col("site").alias("block"), col("other_site").alias("other"))
    )
