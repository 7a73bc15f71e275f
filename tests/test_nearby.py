"""Test spatial search against a brute-force pairwise comparison. All locations are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.sphere import position
from obsflow.operators import nearby
from obsflow.operators.components import connected_components
from obsflow.operators.proximity import PLACES_PER_CUBE, ProximitySearch
from obsflow.plans import sql
from obsflow.plans.climate import nearby_city_groups
from obsflow.sources.dataset import Dataset
from tests.awkward import write_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    group_by_key,
    observation,
    read_table_rows,
    to_tuples,
)


def haversine_km(origin, destination):
    latitudes = [
        math.radians(location["latitude"]) for location in (origin, destination)
    ]
    lon_term = (
        math.sin(math.radians(origin["longitude"] - destination["longitude"]) / 2) ** 2
    )
    lat_term = math.sin((latitudes[0] - latitudes[1]) / 2) ** 2
    haversine = lat_term + math.cos(latitudes[0]) * math.cos(latitudes[1]) * lon_term
    return round(2 * 6371 * math.asin(math.sqrt(min(haversine, 1))), 3)


def brute_force_components(locations):
    adjacency = {
        a["city"]: {b["city"] for b in locations if haversine_km(a, b) <= 15}
        for a in locations
    }
    for city, neighbors in adjacency.items():
        component, frontier = set(), neighbors
        while frontier:
            component |= frontier
            frontier = set().union(*[adjacency[node] for node in frontier]) - component
        yield city, min(component), len(component), len(neighbors) - 1


def make_clustered_locations():
    """Generate clusters at the North Pole, date line and equator, with some duplicate coordinates."""
    rng, coords = random.Random(6), []
    for _ in range(40):
        coords.append((90 - rng.uniform(0, 0.4), rng.uniform(-180, 180)))
        coords.append((rng.uniform(10, 10.5), (rng.uniform(-0.4, 0.4) % 360) - 180))
        coords.append((rng.choice([0, 0.1349, 0.2699]), 0.0))
    return [
        {"city": f"c{n}", "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coords)
    ]


def test_nearby_city_groups_match_brute_force(spark, data_dir):
    expected = brute_force_components(read_table_rows(data_dir, "cities"))
    assert_same_rows(to_tuples(nearby_city_groups(spark, data_dir)), expected)


@pytest.mark.parametrize("places_per_cube", [2, PLACES_PER_CUBE])
def test_splitting_dense_grid_cells_preserves_groups(spark, places_per_cube):
    locations = make_clustered_locations()
    groups = nearby.group_nearby_cities(
        make_df(spark, schemas.CITIES, locations), 15, places_per_cube
    )
    assert_same_rows(to_tuples(groups), brute_force_components(locations))


def test_splitting_dense_grid_cells_preserves_nearest_neighbor_fill(spark, tmp_path):
    rng = random.Random(7)
    locations = make_clustered_locations()
    rows = [
        observation(f"2025-01-0{day}", high=rng.uniform(60, 80), city=location["city"])
        for location in locations
        for day in rng.sample(range(1, 8), 4)
    ]
    input_dir = write_dataset(
        tmp_path, {"cities": locations, "weather_observations": rows}
    )
    dataset = Dataset(spark, input_dir)
    filled_df = nearby.fill_from_nearest(
        dataset.observations, dataset.cities, places_per_cube=2
    )
    assert_matches_sql(
        filled_df.toArrow(), sql.load_statements()["nearest_city_fill"], input_dir
    )


def test_colocated_points_are_not_joined_pairwise(spark):
    coords = {"latitude": F.lit(12.5), "longitude": F.lit(-3.0)}
    points = (
        spark.range(20_000).toDF("city").withColumns(coords).select("city", *position())
    )
    matches = ProximitySearch(15).run(
        points, points.drop("city").withColumn("label", F.lit("spot"))
    )
    assert to_tuples(matches.groupBy("weight").count()) == [(20_000, 20_000)]


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(300)]
    edges += [(1000, n) for n in range(1001, 1200)] + [(7000, 7000)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )
    components = group_by_key(
        to_tuples(connected_components(edges_df).select("component", "node"))
    )
    assert sorted(map(sorted, components.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
    ]
