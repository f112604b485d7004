"""Tests that the models beat their baselines on held-out days, are deterministic, and handle very small datasets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.models.deletion import (
    get_daily_listings,
    score_deletion_risk,
    train_deletion_model,
)
from ridelake.models.zones import assign_pickup_zones
from ridelake.queries import models
from ridelake.sources.tables import read_table, table_path
from tests.rows import make_offer_observation
from tests.support import connect_duckdb, create_dataframe, collect_sorted_rows

FIRST_OFFERS_SQL = """
SELECT trip_id, price_amount::DOUBLE AS price, distance_in_meters AS metres,
       poll_date IN (SELECT DISTINCT poll_date FROM trip_snapshots ORDER BY 1 DESC LIMIT 5) AS is_recent
FROM trip_snapshots
WHERE trip_id IS NOT NULL AND start_date_time IS NOT NULL AND price_currency = 'EUR' AND price_amount > 0
  AND distance_in_meters > 0
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY poll_date, day_counter, seq) = 1
"""


def compute_holdout_auc(scored_pdf):
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    deleted_count = holdout_pdf.was_deleted.sum()
    mean_rank = holdout_pdf.risk.rank()[holdout_pdf.was_deleted].mean()
    return (mean_rank - (deleted_count + 1) / 2) / (len(holdout_pdf) - deleted_count)


def test_price_model_beats_flat_rate_baseline_without_holdout_leakage(
    spark, generated, tmp_path
):
    scored_df = models.price_model(spark, generated)
    offers_pdf = (
        connect_duckdb(generated)
        .sql(FIRST_OFFERS_SQL)
        .df()
        .merge(scored_df.toPandas(), how="outer", validate="1:1")
    )
    assert (offers_pdf.held_out == offers_pdf.is_recent).all()
    assert np.allclose(offers_pdf.price, offers_pdf.price_amount.astype(float))
    train_pdf = offers_pdf[~offers_pdf.is_recent]
    holdout_pdf = offers_pdf[offers_pdf.is_recent]
    baseline_prices = holdout_pdf.metres * (train_pdf.price / train_pdf.metres).median()
    assert (holdout_pdf.predicted_price - holdout_pdf.price).abs().median() < (
        baseline_prices - holdout_pdf.price
    ).abs().median()

    holdout_dates = connect_duckdb(generated).sql(
        "SELECT DISTINCT poll_date FROM trip_snapshots ORDER BY 1 DESC LIMIT 5"
    )
    factor = F.when(
        F.col("poll_date") >= min(holdout_dates.fetchall())[0], 3
    ).otherwise(1)
    scaled_price = (F.col("price_amount") * factor).cast("decimal(12,2)")
    repriced_df = read_table(spark, generated, "trip_snapshots").withColumn(
        "price_amount", scaled_price
    )
    repriced_df.repartition(3).write.parquet(
        table_path(str(tmp_path), "trip_snapshots")
    )
    rescored_df = models.price_model(spark, str(tmp_path))
    assert collect_sorted_rows(
        rescored_df, "trip_id", "predicted_price"
    ) == collect_sorted_rows(scored_df, "trip_id", "predicted_price")


def test_deleted_trips_get_higher_risk_scores_on_held_out_days(spark, data_dir):
    landing_dir = str(data_dir / "sf0.1")
    scored_pdf = models.trip_deletion_model(spark, landing_dir).toPandas()
    labels = connect_duckdb(landing_dir).sql(
        """SELECT run_date, trip_id, dense_rank() OVER (ORDER BY run_date DESC) <= 2, bool_or(ride_code = 404)
        FROM detail_responses SEMI JOIN (SELECT poll_date AS run_date, trip_id FROM trip_snapshots)
        USING (run_date, trip_id) WHERE ride_code = 404 OR ride_code < 400 GROUP BY run_date, trip_id"""
    )
    assert sorted(row[:4] for row in scored_pdf.itertuples(index=False)) == sorted(
        labels.fetchall()
    )
    assert scored_pdf.risk.between(0, 1).all()
    assert compute_holdout_auc(scored_pdf) > 0.65


@pytest.mark.parametrize("factor", [3, 1 / 3])
def test_deletion_model_is_robust_to_price_scaling(spark, data_dir, tmp_path, factor):
    landing_dir = str(data_dir / "sf0.1")
    scaled_price = (F.col("price_amount") * factor).cast("decimal(12,2)")
    snapshots_df = read_table(spark, landing_dir, "trip_snapshots").withColumn(
        "price_amount", scaled_price
    )
    snapshots_df.write.parquet(table_path(str(tmp_path), "trip_snapshots"))
    (tmp_path / "detail_responses.parquet").symlink_to(
        table_path(landing_dir, "detail_responses")
    )
    assert (
        compute_holdout_auc(models.trip_deletion_model(spark, str(tmp_path)).toPandas())
        > 0.65
    )


def test_saved_model_scores_listings_with_missing_features(spark, tmp_path):
    rows = [
        make_offer_observation(1, 1),
        make_offer_observation(2, 2, price=None, start_date_time=None),
        make_offer_observation(3, 3, distance_in_meters=0),
    ]
    listings_df = get_daily_listings(create_dataframe(spark, "trip_snapshots", rows))
    train_deletion_model(
        listings_df.withColumn("was_deleted", F.lit(False)), str(tmp_path / "model")
    )
    risks = [
        row.risk
        for row in score_deletion_risk(listings_df, str(tmp_path / "model")).collect()
    ]
    assert len(risks) == 3
    assert all(0 <= risk <= 0.5 for risk in risks)


def test_models_use_fallback_predictions_when_all_days_are_held_out(spark, handmade):
    assert {
        row.predicted_price for row in models.price_model(spark, handmade).collect()
    } == {27.9}
    assert {
        row.risk
        for row in models.trip_deletion_model(
            spark, handmade, held_out_days=9
        ).collect()
    } == {0.5}


def test_zones_are_compact_and_independent_of_input_partitioning(spark, generated):
    clusters_df = models.pickup_clusters(spark, generated)
    expected = connect_duckdb(generated).sql(
        """SELECT start_latitude, start_longitude, count(DISTINCT trip_id) FROM trip_snapshots
        WHERE trip_id IS NOT NULL AND start_latitude IS NOT NULL AND start_longitude IS NOT NULL GROUP BY ALL"""
    )
    assert sorted(
        collect_sorted_rows(clusters_df, "latitude", "longitude", "trips")
    ) == sorted(expected.fetchall())

    clusters_pdf = clusters_df.toPandas()
    centroids_pdf = (
        clusters_pdf[["zone_id", "centre_latitude", "centre_longitude"]]
        .drop_duplicates()
        .sort_values("zone_id")
    )
    assert centroids_pdf.zone_id.tolist() == list(range(len(centroids_pdf)))
    assert len(centroids_pdf) <= 20
    points = clusters_pdf[["latitude", "longitude"]].to_numpy()
    squared_distances = ((points[:, None] - centroids_pdf.to_numpy()[:, 1:]) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == clusters_pdf.zone_id).all()
    squared_deviations = (
        (points - np.average(points, axis=0, weights=clusters_pdf.trips)) ** 2
    ).sum(axis=1)
    assert squared_distances.min(axis=1) @ clusters_pdf.trips <= 0.02 * (
        squared_deviations @ clusters_pdf.trips
    )

    repartitioned_df = read_table(spark, generated, "trip_snapshots").repartition(5)
    assert collect_sorted_rows(
        assign_pickup_zones(repartitioned_df)
    ) == collect_sorted_rows(clusters_df)


@pytest.mark.parametrize("points", [0, 1, 3])
def test_small_input_gets_one_zone_per_point(spark, points):
    rows = [
        make_offer_observation(i, i, start_latitude=float(i)) for i in range(points)
    ]
    clusters_df = assign_pickup_zones(create_dataframe(spark, "trip_snapshots", rows))
    assert collect_sorted_rows(clusters_df, "zone_id", "centre_latitude") == [
        (i, float(i)) for i in range(points)
    ]
