"""Find places near each query point without an all-pairs comparison, even in dense regions.

Space is partitioned into cubes, and each query point only checks cubes within its search radius.
A cube is aggregated if its bounding box determines the result, or scanned if it has few places.
Only dense, unresolved cubes are subdivided into octants and checked again.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.sphere import AXES, great_circle_metres
from obsflow.operators.partitioning import join_lookup, disable_broadcast, union_by_name
from obsflow.scratch import materialize

PLACES_PER_CUBE = 64

_CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
_ORIGIN_COLUMNS = [f"from_{axis}" for axis in AXES]
# At this depth, a cube is smaller than the coordinate precision.
_MAX_SUBDIVISIONS = 40


def _distances_to_box() -> dict[str, Column]:
    """Return the ``nearest`` and ``farthest`` distances from a query point to a bounding box."""
    below = [F.col(f"min_{axis}") - F.col(f"from_{axis}") for axis in AXES]
    above = [F.col(f"from_{axis}") - F.col(f"max_{axis}") for axis in AXES]
    return {
        "nearest": great_circle_metres(
            F.greatest(*gaps, F.lit(0.0)) for gaps in zip(below, above)
        ),
        "farthest": great_circle_metres(F.least(*gaps) for gaps in zip(below, above)),
    }


@dataclass(frozen=True)
class ProximitySearch:
    """Search for places within ``reach_km`` that match the query point on the ``sharing`` columns.

    With ``nearest_only``, places that can't be the nearest neighbour may be pruned.
    ``places_per_cube`` trades passes for comparisons and never affects the results.
    """

    reach_km: float
    sharing: Sequence[str] = ()
    nearest_only: bool = False
    places_per_cube: int = PLACES_PER_CUBE

    @property
    def _reach(self) -> int:
        return round(self.reach_km * 1000)

    @property
    def _seeker(self) -> list[str]:
        return ["city", *self.sharing]

    @property
    def _cube(self) -> list[str]:
        return [*self.sharing, *_CUBE_COLUMNS]

    def run(self, query_points: DataFrame, places: DataFrame) -> DataFrame:
        """Return ``metres``, ``label`` and ``weight`` per query point and group of places in range.

        Both inputs need a position and the ``sharing`` columns; query points also need a ``city``
        and places a ``label``. A group represents ``weight`` places with the same label or, with
        ``nearest_only``, equidistant places reported under their minimum label.
        """
        # Distances are rounded to metres, so a match may be up to half a metre beyond the radius.
        cube_size = 2 * (self.reach_km + 0.001)
        candidates = self._first_visits(query_points, cube_size)
        matches = []
        for depth in range(_MAX_SUBDIVISIONS + 1):
            places = places.withColumns(
                {f"cube_{a}": F.floor(F.col(a) / cube_size) for a in AXES}
            )
            steps = self._next_steps(
                candidates, places, may_cut=depth < _MAX_SUBDIVISIONS
            )
            steps = materialize(steps, "cubes")
            matches += self._bundles(steps, places)
            to_split = steps.filter(F.col("step") == "cut").select(
                *self._seeker, *_ORIGIN_COLUMNS, *_CUBE_COLUMNS
            )
            if to_split.isEmpty():
                break
            cubes = to_split.select(*self._cube).distinct()
            places = join_lookup(places, cubes, self._cube, "left_semi")
            places, candidates, cube_size = (
                materialize(places, "places"),
                _split_into_octants(to_split),
                cube_size / 2,
            )
        return union_by_name(*matches)

    def _first_visits(self, query_points: DataFrame, cube_size: float) -> DataFrame:
        candidates = query_points.select(
            *self._seeker, *[F.col(a).alias(f"from_{a}") for a in AXES]
        )
        for axis in AXES:
            centre = F.col(f"from_{axis}") / cube_size
            cube_indices = F.sequence(F.floor(centre - 0.5), F.floor(centre + 0.5))
            candidates = candidates.withColumn(f"cube_{axis}", F.explode(cube_indices))
        return candidates

    def _next_steps(
        self, candidates: DataFrame, places: DataFrame, may_cut: bool
    ) -> DataFrame:
        """Prune cubes and set ``step`` to "whole" (aggregate), "open" (scan) or "cut" (split)."""
        cubes = places.groupBy(*self._cube).agg(
            F.count("*").alias("weight"),
            F.min("label").alias("label"),
            F.max("label").alias("top_label"),
            *[F.min(axis).alias(f"min_{axis}") for axis in AXES],
            *[F.max(axis).alias(f"max_{axis}") for axis in AXES],
        )
        nearest = F.col("nearest")
        farthest = F.col("farthest")
        pairs = join_lookup(candidates, disable_broadcast(cubes), self._cube, "inner")
        pairs = pairs.withColumns(_distances_to_box()).filter(nearest <= self._reach)
        if self.nearest_only:
            upper_bound = F.min(farthest).over(Window.partitionBy(*self._seeker))
            pairs = pairs.withColumn("bound", upper_bound).filter(
                nearest <= F.col("bound")
            )
            is_resolved = nearest == farthest
        else:
            is_resolved = (farthest <= self._reach) & (
                F.col("label") == F.col("top_label")
            )
        should_split = (F.col("weight") > self.places_per_cube) & may_cut
        step = (
            F.when(is_resolved, "whole")
            .when(should_split, "cut")
            .otherwise("open")
            .alias("step")
        )
        return pairs.select(
            *self._seeker,
            *_ORIGIN_COLUMNS,
            *_CUBE_COLUMNS,
            nearest,
            "label",
            "weight",
            step,
        )

    def _bundles(self, steps: DataFrame, places: DataFrame) -> list[DataFrame]:
        cube_matches = steps.filter(F.col("step") == "whole").withColumnRenamed(
            "nearest", "metres"
        )
        metres = great_circle_metres(
            F.col(axis) - F.col(f"from_{axis}") for axis in AXES
        )
        place_matches = (
            steps.filter(F.col("step") == "open")
            .drop("label")
            .join(places, self._cube)
            .withColumns({"metres": metres, "weight": F.lit(1)})
            .filter(F.col("metres") <= self._reach)
        )
        return [
            df.select(*self._seeker, "metres", "label", "weight")
            for df in (cube_matches, place_matches)
        ]


def _split_into_octants(candidates: DataFrame) -> DataFrame:
    for name in _CUBE_COLUMNS:
        lower_half = 2 * F.col(name)
        candidates = candidates.withColumn(
            name, F.explode(F.array(lower_half, lower_half + 1))
        )
    return candidates
