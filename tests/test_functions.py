import math
from datetime import date

import pytest
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import DoubleType, LongType, StringType

from skyledger.functions import epoch, geo, numbers, text
from skyledger.schemas import build_schema
from tests.support import at, create_df, great_circle_km, collect_dicts


def evaluate(spark, data_type, values, expression):
    """Evaluate ``expression`` for each input value, supplied in column ``x``."""
    df = create_df(spark, [{"x": value} for value in values], build_schema(x=data_type))
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def make_position_struct(latitude, longitude):
    return struct(
        lit(float(latitude)).alias("latitude"), lit(float(longitude)).alias("longitude")
    )


def evaluate_constants(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_utc_date_supports_years_1_to_9999(spark):
    expected_dates = {
        epoch.MIN_EPOCH_SECONDS - 1: None,
        epoch.MIN_EPOCH_SECONDS: date(1, 1, 1),
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        epoch.MAX_EPOCH_SECONDS: date(9999, 12, 31),
        epoch.MAX_EPOCH_SECONDS + 1: None,
        2**63 - 1: None,
    }
    assert evaluate(spark, LongType(), expected_dates, epoch.utc_date("x")) == list(
        expected_dates.values()
    )


def test_timestamps_remain_distinct_during_dst_overlap(spark):
    seconds = [1_730_606_400, 1_730_610_000]
    assert evaluate(
        spark, LongType(), [*seconds, None], epoch.epoch_to_timestamp("x")
    ) == [*map(at, seconds), None]


def test_non_finite_values_become_null(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.5, 1e308]
    assert evaluate(spark, DoubleType(), values, numbers.finite_or_null("x")) == [
        None,
        None,
        None,
        None,
        -1.5,
        1e308,
    ]


def test_strips_leading_and_trailing_unicode_whitespace(spark):
    values = ["\t a b \n", " ", "", "a" + " " * 50_000 + "b ", "é"]
    assert evaluate(spark, StringType(), values, text.strip_whitespace("x")) == [
        value.strip() for value in values
    ]


def test_parse_json_object_requires_single_well_formed_object(spark):
    # The invalid documents are synthetic test data.
    invalid = [
        None,
        "",
        "[]",
        "null",
        '[{"n":1}]',
        '{"n":1',
        '{"n":1} x',
        '{"n":1},{"n":2}',
        "{'n':1}",
        '{"n":NaN}',
    ]
    parsed = text.parse_json_object("x", build_schema(n=LongType()))
    valid = {"{}": {"n": None}, ' {"n": 1}\n': {"n": 1}, '{"n": "1"}': {"n": None}}
    assert evaluate(spark, StringType(), [*invalid, *valid], parsed) == [None] * len(
        invalid
    ) + list(valid.values())


def test_distance_handles_antimeridian_poles_and_antipodes(spark):
    pairs = [
        (0, 179.9, 0, -179.9),
        (89.99, 0, 89.99, 180),
        (10, 20, 10, 20),
        (47.3, 8.5, -47.3, -171.5),
    ]
    actual = evaluate_constants(
        spark,
        *(
            geo.distance_km(
                make_position_struct(*pair[:2]), make_position_struct(*pair[2:])
            )
            for pair in pairs
        ),
    )
    assert actual == pytest.approx([great_circle_km(*pair) for pair in pairs])
    assert actual[-1] == pytest.approx(math.pi * geo.EARTH_RADIUS_KM)


def test_interpolation_takes_shortest_path_across_antimeridian(spark):
    interpolated = [
        geo.interpolate_position(
            make_position_struct(0, 179), make_position_struct(4, -177), lit(fraction)
        )
        for fraction in (0.125, 0.25, 0.5)
    ]
    assert evaluate_constants(spark, *interpolated) == [
        (0.5, 179.5),
        (1.0, -180.0),
        (2.0, -179.0),
    ]


def test_cross_track_distance_is_positive_to_the_right(spark):
    offsets = [
        geo.cross_track_km(
            make_position_struct(0, 0),
            make_position_struct(0, 10),
            make_position_struct(latitude, 5),
        )
        for latitude in (-1, 0, 1)
    ]
    km_per_degree = great_circle_km(0, 0, 1, 0)
    assert evaluate_constants(spark, *offsets) == pytest.approx(
        [km_per_degree, 0, -km_per_degree], abs=1e-6
    )


def test_ecef_headings_are_tangent_to_surface(spark):
    north, east = (
        geo.to_ecef_heading(make_position_struct(0, 90), lit(bearing))
        for bearing in (0.0, 90.0)
    )
    assert evaluate_constants(spark, *north.values(), *east.values()) == pytest.approx(
        [0, 0, 1, -1, 0, 0], abs=1e-12
    )
