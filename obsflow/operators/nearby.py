"""Use nearby cities to detect aliases and impute missing days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import explode_date_range
from obsflow.functions.sphere import AXES, position
from obsflow.operators.components import connected_components
from obsflow.operators.days import (
    day_ordered_window,
    aggregate_by_city_day,
    has_temperatures,
)
from obsflow.operators.partitioning import join_lookup
from obsflow.operators.proximity import PLACES_PER_CUBE, ProximitySearch
from obsflow.schemas import HIGH, LOW
from obsflow.scratch import materialize


def group_nearby_cities(
    cities: DataFrame, radius_km: float = 15, places_per_cube: int = PLACES_PER_CUBE
) -> DataFrame:
    """Group cities that are within ``radius_km`` of one another, directly or transitively.

    Cities in the same grid cell (``patch``), a cube with side ``radius_km / 2``, are all connected.
    Connected components are therefore computed over cells, of which at most a few hundred are
    within range of any city.
    """
    if radius_km <= 0:
        raise ValueError("link_km must be positive")
    cell_id = F.concat_ws(
        ",", *[F.floor(F.col(axis) / (radius_km / 2)) for axis in AXES]
    )
    points = cities.select("city", *position()).withColumn("patch", cell_id)
    places = points.select(*AXES, F.col("patch").alias("label"))
    neighbours = (
        ProximitySearch(radius_km, places_per_cube=places_per_cube)
        .run(points, places)
        .groupBy("city")
        .agg(
            (F.sum("weight") - 1).alias("neighbour_count"),
            F.collect_set("label").alias("linked"),
        )
    )
    neighbours = materialize(
        neighbours.join(points.select("city", "patch"), "city"), "neighbours"
    )
    edges = neighbours.select(F.col("patch").alias("a"), F.explode("linked").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "patch")
    members = join_lookup(neighbours, components, ["patch"]).select(
        "city", F.coalesce("component", "patch").alias("component"), "neighbour_count"
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("city").alias("group_city"), F.count("*").alias("group_size")
    )
    return join_lookup(members, groups, ["component"]).select(
        "city", "group_city", "group_size", "neighbour_count"
    )


def fill_from_nearest(
    observations: DataFrame,
    cities: DataFrame,
    radius_km: float = 50,
    places_per_cube: int = PLACES_PER_CUBE,
) -> DataFrame:
    """Return each known city's missing days, with temperatures from the nearest city with data."""
    complete = observations.filter(has_temperatures())
    city_days = aggregate_by_city_day(
        complete, F.max(HIGH).alias(HIGH), F.min(LOW).alias(LOW)
    )
    city_days = city_days.join(cities.select("city", *position()), "city")
    city_days = materialize(
        city_days.withColumn(
            "next_day", F.lead("day").over(day_ordered_window("city"))
        ),
        "city-days",
    )
    missing_days = city_days.select(
        "city",
        *AXES,
        explode_date_range(F.date_add("day", 1), F.date_sub("next_day", 1)).alias(
            "day"
        ),
    )
    donors = city_days.select("day", *AXES, F.struct("city", HIGH, LOW).alias("label"))
    nearest = (
        ProximitySearch(
            radius_km, ["day"], nearest_only=True, places_per_cube=places_per_cube
        )
        .run(missing_days, donors)
        .groupBy("city", "day")
        .agg(F.min(F.struct("metres", "label")).alias("best"))
    )
    return missing_days.join(nearest, ["city", "day"], "left").select(
        "city",
        F.col("day").alias("observation_date"),
        F.col("best.label.city").alias("donor_city"),
        (F.col("best.metres") / 1000).alias("distance_km"),
        f"best.label.{HIGH}",
        f"best.label.{LOW}",
    )
