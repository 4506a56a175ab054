from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col

from skyledger.operators.proximity import join_points_in_boxes, find_candidate_pairs
from skyledger.operators.safety import close_encounters
from tests.support import (
    assert_same_rows,
    event,
    create_df,
    great_circle_km,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("cell_side", [2, 6])
def test_candidates_include_every_close_pair_exactly_once(spark, cell_side):
    rng = Random(3)
    coordinates = [-1e-17, *(i / 2 for i in range(-14, 15))]
    rows = [
        (row_id, rng.choice("ab"), rng.choice(coordinates), rng.choice(coordinates))
        for row_id in range(500)
    ]
    rows += [(500, "a", -1e300, 1e300), (501, "a", -1e300, 1e300)]
    points_df = spark.createDataFrame(
        rows, "id bigint, kind string, x double, y double"
    )
    pairs_df = find_candidate_pairs(
        points_df, col("id"), [col("x"), col("y")], ["kind"], cell_side
    )

    pair_counts = Counter(collect_sorted_tuples(pairs_df.select("a", "b")))
    close_pairs = {
        (a[0], b[0])
        for a, b in product(rows, rows)
        if a[1] == b[1] and max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= 1
    }
    assert close_pairs <= set(pair_counts)
    assert set(pair_counts.values()) == {1}
    assert len(pair_counts) < len(rows) ** 2 / 5


def test_bounding_box_join_matches_exactly_the_contained_points(spark):
    rng = Random(5)
    rows = [
        (row_id, rng.choice("ab"), rng.randrange(-20, 20) / 4, rng.uniform(-5, 5))
        for row_id in range(200)
    ]
    boxes_df = spark.createDataFrame(
        rows, "box bigint, kind string, left double, middle double"
    )
    bounds = [
        (col("left") + 0.25, col("left") + 1),
        (col("middle") - 1, col("middle") + 1),
    ]
    actual_df = join_points_in_boxes(
        boxes_df,
        bounds,
        boxes_df.toDF("point", "kind", "x", "y"),
        [col("x"), col("y")],
        ["kind"],
    )
    expected = [
        (a[0], b[0])
        for a, b in product(rows, rows)
        if a[1] == b[1] and 0 < b[2] - a[2] <= 1 >= abs(a[3] - b[3])
    ]
    assert_same_rows(actual_df.select("box", "point"), expected)


def test_encounters_are_detected_near_pole_and_across_antimeridian(spark):
    rng = Random(4)
    positions = [(rng.uniform(89.95, 90), rng.uniform(-180, 180)) for _ in range(40)]
    positions += [
        (rng.uniform(-0.05, 0.05), rng.uniform(-0.05, 0.05) % 360 - 180)
        for _ in range(40)
    ]
    aircraft = [
        (f"{i:06x}", position, rng.randrange(1500, 2200, 100))
        for i, position in enumerate(positions)
    ]
    rows = [
        event(0, icao24, latitude=lat, longitude=lon, baro_altitude=altitude)
        for icao24, (lat, lon), altitude in aircraft
    ]
    expected = [
        (a, b, great_circle_km(*position_a, *position_b))
        for (a, position_a, altitude_a), (b, position_b, altitude_b) in combinations(
            aircraft, 2
        )
        if abs(altitude_b - altitude_a) < 300
        and great_circle_km(*position_a, *position_b) < 5
    ]
    assert len(expected) > 100
    assert_same_rows(
        close_encounters(create_df(spark, rows)).select(
            "icao24_a", "icao24_b", "distance_km"
        ),
        expected,
    )
