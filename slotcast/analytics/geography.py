"""Spatial analysis of forecasts across neighbouring cities. Coordinates come from the city dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_sum,
    zeroifnull,
)

from slotcast.functions.labels import is_wet
from slotcast.functions.measures import total
from slotcast.functions.times import to_epoch
from slotcast.operators.components import with_components
from slotcast.operators.joins import join_skewed_keys
from slotcast.operators.sequences import WEEK_SECONDS, label_weekly_streaks
from slotcast.operators.spatial import NeighbourhoodGraph, find_neighbourhoods
from slotcast.schema import SLOT_SECONDS
from slotcast.session import run_concurrently, materialize

POSITION_COLUMNS = ("city_id", "city_coord_lat", "city_coord_lon")


def _find_city_neighbourhoods(
    city_dim: DataFrame, radius_km: float
) -> NeighbourhoodGraph:
    return find_neighbourhoods(
        city_dim.dropna(subset=["city_id"]), *POSITION_COLUMNS, radius_km
    )


def compare_with_neighbours(
    slots: DataFrame, city_dim: DataFrame, radius_km: float, tolerance: float
) -> DataFrame:
    """Flag temperature outliers against the median of at least two nearby cities at the same timestamp."""
    temperatures, graph = run_concurrently(
        slots.sparkSession,
        lambda: materialize(
            slots.select("city_id", "dt_utc", "main_temp").dropna(), "temperatures"
        ),
        lambda: _find_city_neighbourhoods(city_dim, radius_km),
    )
    # The median has at most three decimal places, so the difference is exact.
    difference = F.abs(col("main_temp") - col("neighbour_median").cast("decimal(20,3)"))
    with_medians = graph.with_median(temperatures, "main_temp", ["dt_utc"])
    return with_medians.filter(col("neighbours") >= 2).withColumn(
        "suspect", difference > tolerance
    )


def group_nearby_cities(city_dim: DataFrame, radius_km: float) -> DataFrame:
    """Group nearby cities into connected components, each identified by its smallest city id."""
    cities = materialize(city_dim.dropna(subset=["city_id"]), "cities")
    labelled = with_components(
        cities,
        "city_id",
        _find_city_neighbourhoods(cities, radius_km).edges(cities, "city_id"),
    )
    group_stats = labelled.groupBy("component").agg(
        F.min("city_id").alias("group_id"),
        count("*").alias("group_size"),
        try_sum(zeroifnull("city_population")).alias("group_population"),
    )
    enriched = join_skewed_keys(
        labelled, materialize(group_stats, "groups"), ["component"]
    )
    return enriched.select("city_id", "group_id", "group_size", "group_population")


def track_precipitation_systems(
    slots: DataFrame, city_dim: DataFrame, radius_km: float
) -> DataFrame:
    """Return one row per connected component of wet slots: consecutive in a city, or simultaneous in nearby cities.

    Each node is a city's wet spell within one week, which makes the graph several times smaller than a slot-level one.
    """
    wet_slots, graph = run_concurrently(
        slots.sparkSession,
        lambda: _assign_spell_ids(slots),
        lambda: _find_city_neighbourhoods(city_dim, radius_km),
    )
    edges = graph.edges(wet_slots, "spell", ["dt_utc"]).unionByName(
        _build_cross_week_edges(wet_slots)
    )
    per_city = (
        with_components(wet_slots, "spell", edges)
        .groupBy("component", "city_id")
        .agg(
            F.min("dt_utc").alias("first_slot"),
            F.max("dt_utc").alias("last_slot"),
            count("*").alias("cells"),
            F.sum("rain_3h").alias("rain"),
            F.sum("snow_3h").alias("snow"),
        )
    )
    systems = per_city.groupBy("component").agg(
        F.min("first_slot").alias("first_slot"),
        F.min(struct("first_slot", "city_id"))["city_id"].alias("first_city_id"),
        F.max("last_slot").alias("last_slot"),
        F.sum("cells").alias("cells"),
        count("*").alias("cities"),
        total(col("rain")).alias("total_rain"),
        total(col("snow")).alias("total_snow"),
    )
    return systems.drop("component")


def _assign_spell_ids(slots: DataFrame) -> DataFrame:
    """Return the wet slots with a ``spell`` id. The ids are non-deterministic, so the result is materialized."""
    # Partition by phase so that slots off the three-hour grid form separate series and don't break a streak.
    series_keys = ["city_id", "phase"]
    phase = pmod(to_epoch(col("dt_utc")), lit(SLOT_SECONDS))
    wet_slots = slots.filter(is_wet(col("rain_3h"), col("snow_3h"))).withColumn(
        "phase", phase
    )
    labelled = label_weekly_streaks(wet_slots, series_keys, "dt_utc", SLOT_SECONDS)
    # Assign ids after the last shuffle so that each spell's id is generated by the task that writes the spell.
    with_row_ids = labelled.withColumn("serial", monotonically_increasing_id())
    spell_id = F.min("serial").over(
        Window.partitionBy(*series_keys, "week", "streak_start")
    )
    return materialize(
        with_row_ids.select(
            "city_id", "dt_utc", "rain_3h", "snow_3h", spell_id.alias("spell")
        ),
        "wet-slots",
    )


def _build_cross_week_edges(wet_slots: DataFrame) -> DataFrame:
    def select_week_start(offset: int, alias: str) -> DataFrame:
        shifted = wet_slots.select(
            "city_id",
            (to_epoch(col("dt_utc")) + offset).alias("second"),
            col("spell").alias(alias),
        )
        return shifted.filter(pmod("second", lit(WEEK_SECONDS)) < SLOT_SECONDS)

    return (
        select_week_start(SLOT_SECONDS, "a")
        .join(select_week_start(0, "b"), ["city_id", "second"])
        .select("a", "b")
    )
