"""Models are evaluated on held-out days, must avoid data leakage, and must handle edge cases."""

import math
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from skyledger.functions.epoch import DAY, HOUR
from skyledger.models import altitude, forecast, landing_time, phases
from skyledger.models.regression import fit_robust
from skyledger.plans import estimates, inputs
from skyledger.plans.estimates import CUTOFF
from tests.support import assert_same_rows, at, event, create_df, collect_dicts, select

DESCENTS_SQL = """
    SELECT icao24, event_time, CASE WHEN pause_end IS NULL OR pause_end > landing THEN landing - event_time END
    FROM (
        SELECT
            *,
            min(CASE WHEN on_ground THEN event_time END) OVER later AS landing,
            min(CASE WHEN steps.seconds > 900 THEN event_time END) OVER later AS pause_end
        FROM steps
        WHERE among = 'flagged'
        WINDOW later AS (PARTITION BY icao24 ORDER BY event_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    WHERE NOT on_ground AND isfinite(baro_altitude) AND isfinite(vertical_rate) AND vertical_rate < -1
"""


def query_tuples(data_dir, sql):
    return [tuple(row.values()) for row in select(data_dir, sql)]


def get_hourly_counts(data_dir):
    sql = "SELECT origin_country, event_time FROM track_points WHERE origin_country IS NOT NULL"
    return Counter(
        (country, time // HOUR * HOUR) for country, time in query_tuples(data_dir, sql)
    )


def test_regression_is_robust_to_outliers_and_collinear_features(spark):
    x = col("id").cast("double")
    training_df = spark.range(1000).withColumn(
        "y", when(x % 10 == 0, 5000.0).otherwise(3 + 1.01 * x)
    )
    prediction = fit_robust(
        training_df, col("y"), [x, 2 * x, lit(0.0)], guess=x, scale=50.0
    )
    assert training_df.agg(F.max(F.abs(prediction - (3 + 1.01 * x)))).first()[0] < 0.2


def test_regression_moves_smoothly_from_prior_as_sample_size_grows(spark):
    def fit_and_predict(num_rows):
        label = when(col("id") == 20, 1e300).otherwise(17.0)
        prediction = fit_robust(
            spark.range(num_rows), label, [col("id") % 3], guess=lit(7.0), scale=50.0
        )
        return spark.range(1, 2).select(prediction).first()[0]

    pred_0, pred_1, pred_29, pred_30, pred_3000 = map(
        fit_and_predict, (0, 1, 29, 30, 3000)
    )
    assert 7 == pred_0 < pred_1 < pred_29 < pred_30 < pred_3000 < 17
    assert pred_30 - pred_29 < 0.1 and pred_3000 > 16.9


def test_altitude_estimate_beats_barometric_baseline(spark, large_dir):
    points = query_tuples(
        large_dir, "SELECT icao24, event_time, baro_altitude FROM track_points"
    )
    baro_altitudes = {(icao24, time): metres for icao24, time, metres in points}
    rows = collect_dicts(estimates.estimate_geo_altitude(spark, large_dir).dropna())
    model_error = median(
        abs(row["estimated_geo_altitude"] - row["geo_altitude"]) for row in rows
    )
    baseline_error = median(
        abs(baro_altitudes[row["icao24"], row["event_time"]] - row["geo_altitude"])
        for row in rows
    )
    assert model_error <= 0.7 * baseline_error


def test_altitude_estimate_is_finite_for_every_airborne_point(spark, awkward_dir):
    result = estimates.estimate_geo_altitude(spark, awkward_dir).toArrow()
    sql = f"""SELECT icao24, event_time, geo_altitude FROM track_points
              WHERE NOT on_ground AND isfinite(baro_altitude) AND event_time >= {CUTOFF}"""
    assert_same_rows(
        result.drop_columns("estimated_geo_altitude"), query_tuples(awkward_dir, sql)
    )
    assert np.isfinite(result["estimated_geo_altitude"]).all()


def test_altitude_estimate_ignores_holdout_labels(spark, sample_dir):
    observations_df = inputs.observations(spark, sample_dir)
    masked_df = observations_df.withColumn(
        "geo_altitude", when(col("event_time") < CUTOFF, col("geo_altitude"))
    )
    results = (
        altitude.estimate_geo_altitude(df, CUTOFF)
        for df in (observations_df, masked_df)
    )
    assert_same_rows(*(result.drop("geo_altitude") for result in results))


def test_time_to_landing_beats_training_median_baseline(spark, large_dir):
    training_median = median(
        seconds
        for _, time, seconds in query_tuples(large_dir, DESCENTS_SQL)
        if seconds is not None and time + seconds < CUTOFF
    )
    rows = [
        row
        for row in collect_dicts(estimates.predict_time_to_landing(spark, large_dir))
        if row["actual_seconds"]
    ]
    model_error = median(
        abs(row["predicted_seconds"] - row["actual_seconds"]) for row in rows
    )
    assert model_error <= 0.5 * median(
        abs(training_median - row["actual_seconds"]) for row in rows
    )


def test_every_descent_has_expected_label_and_valid_prediction(spark, data_dir):
    result = estimates.predict_time_to_landing(spark, data_dir).toArrow()
    expected = [row for row in query_tuples(data_dir, DESCENTS_SQL) if row[1] >= CUTOFF]
    assert_same_rows(result.drop_columns("predicted_seconds"), expected)
    assert all(
        0 <= seconds < math.inf for seconds in result["predicted_seconds"].to_pylist()
    )


def test_time_to_landing_ignores_holdout_landings(spark, sample_dir):
    observations_df = inputs.observations(spark, sample_dir)
    without_landings_df = observations_df.where(
        (col("event_time") < CUTOFF) | ~col("on_ground")
    )
    results = (
        landing_time.predict_time_to_landing(df, CUTOFF)
        for df in (observations_df, without_landings_df)
    )
    assert_same_rows(*(result.drop("actual_seconds") for result in results))


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    counts = get_hourly_counts(large_dir)
    rows = collect_dicts(estimates.forecast_hourly_traffic(spark, large_dir))
    baseline = [
        counts[row["origin_country"], CUTOFF - DAY + row["hour_start"].hour * HOUR]
        for row in rows
    ]
    model_error = sum(
        (row["forecast_observations"] - row["actual_observations"]) ** 2 for row in rows
    )
    assert model_error <= 0.8 * sum(
        (prediction - row["actual_observations"]) ** 2
        for prediction, row in zip(baseline, rows)
    )


def test_forecast_covers_every_hour_for_countries_with_history(spark, awkward_dir):
    counts = get_hourly_counts(awkward_dir)
    result = estimates.forecast_hourly_traffic(spark, awkward_dir).toArrow()
    countries = {country for country, hour in counts if hour < CUTOFF}
    hours = range(CUTOFF, CUTOFF + 4 * DAY, HOUR)
    expected = [
        (country, at(hour), counts[country, hour])
        for country in countries
        for hour in hours
    ]
    assert_same_rows(result.drop_columns("forecast_observations"), expected)
    assert all(
        0 <= count < math.inf for count in result["forecast_observations"].to_pylist()
    )


def test_forecast_ignores_holdout_period(spark, sample_dir):
    observations_df = inputs.observations(spark, sample_dir)
    training_df = observations_df.where(col("event_time") < CUTOFF)
    results = (
        forecast.forecast_hourly_traffic(df, CUTOFF)
        for df in (observations_df, training_df)
    )
    assert_same_rows(*(result.drop("actual_observations") for result in results))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_flight_phase_clusters_are_compact_and_ordered_by_altitude(
    spark, data_root, size
):
    points = (
        estimates.cluster_flight_phases(spark, str(data_root / size))
        .toArrow()
        .to_pandas()
    )
    features = points[list(phases.FEATURE_COLUMNS)]
    labels = points["phase"].to_numpy()
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(labels).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids["baro_altitude"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (scaled**2).to_numpy().sum()
    )


def test_every_airborne_point_with_finite_features_is_assigned_a_phase(
    spark, awkward_dir
):
    result = estimates.cluster_flight_phases(spark, awkward_dir).toArrow()
    sql = """SELECT icao24, event_time, baro_altitude, velocity, vertical_rate FROM track_points
             WHERE NOT on_ground AND isfinite(baro_altitude + velocity + vertical_rate)"""
    assert_same_rows(result.drop_columns("phase"), query_tuples(awkward_dir, sql))
    assert (
        result.to_pandas()
        .groupby(list(phases.FEATURE_COLUMNS))["phase"]
        .nunique()
        .max()
        == 1
    )


def test_two_distinct_feature_vectors_produce_two_phases(spark):
    rows = [
        event(
            offset,
            baro_altitude=1000.0 * (offset % 2),
            velocity=200.0,
            vertical_rate=0.0,
        )
        for offset in range(10)
    ]
    actual_df = (
        phases.cluster_flight_phases(create_df(spark, rows))
        .select("baro_altitude", "phase")
        .distinct()
    )
    assert_same_rows(actual_df, [(0.0, 0), (1000.0, 1)])
