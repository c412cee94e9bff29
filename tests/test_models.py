"""Tests that models beat their baselines on held-out data, avoid target leakage and handle edge cases."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from milepost.plans.models import sql
from milepost.plans.models.air_quality import air_quality_fill_in
from milepost.plans.models.anomalies import sensor_anomaly_model
from milepost.plans.models.arrival_time import arrival_time_forecast
from milepost.plans.models.clusters import (
    STYLE_FEATURES,
    driving_style_clusters,
    standby_site_placement,
)
from milepost.plans.models.incident_risk import incident_risk_model
from milepost.plans.models.traffic_speed import traffic_speed_forecast
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import after_noon, record, write_tables

TRAIN_TEST_CUTOFF = datetime(2024, 3, 4)


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def get_scored_and_training_rows(
    job, statement: str, prediction_col: str, spark, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the scored rows and training examples, asserting that the job scores exactly the held-out examples."""
    rows = collect_rows(job(spark, data_dir))
    examples = run_sql(statement, data_dir)
    assert rows
    assert_same_rows(
        drop_columns(rows, prediction_col),
        drop_columns([row for row in examples if not row["training"]], "training"),
    )
    return pd.DataFrame(rows), pd.DataFrame(
        [row for row in examples if row["training"]]
    )


REGRESSIONS = {
    "speed": (traffic_speed_forecast, sql.CAMERA_HOURS, 300, 0.7),
    "index": (air_quality_fill_in, sql.AIR_QUALITY_EXAMPLES, 500, 0.6),
    "s": (arrival_time_forecast, sql.ARRIVAL_EXAMPLES, 7200, 0.75),
}


@pytest.mark.parametrize("measure", REGRESSIONS)
def test_predictions_beat_training_mean_baseline(spark, large_sample_dir, measure):
    job, statement, upper_bound, max_mae_ratio = REGRESSIONS[measure]
    scored_pdf, train_pdf = get_scored_and_training_rows(
        job, statement, f"predicted_{measure}", spark, large_sample_dir
    )
    actual = scored_pdf[f"actual_{measure}"]
    predicted = scored_pdf[f"predicted_{measure}"]
    baseline_mae = (actual - train_pdf[f"actual_{measure}"].mean()).abs().mean()
    assert predicted.between(0, upper_bound).all()
    assert (actual - predicted).abs().mean() <= max_mae_ratio * baseline_mae


def test_incident_risk_meets_auc_and_calibration_thresholds(spark, large_sample_dir):
    scored_pdf, _ = get_scored_and_training_rows(
        incident_risk_model, sql.LABELLED_RECORDS, "risk", spark, large_sample_dir
    )
    n_pos = scored_pdf.has_incident.sum()
    n_neg = (~scored_pdf.has_incident).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.has_incident].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6
    assert 0.5 <= scored_pdf.risk.mean() / scored_pdf.has_incident.mean() <= 2


def is_after_cutoff(row: dict) -> bool:
    return row["event_ts"] is not None and row["event_ts"] >= TRAIN_TEST_CUTOFF


def slower_from_the_split(row: dict) -> dict:
    return (
        {**row, "free_flow_speed": 5.0, "current_speed": 1.0}
        if is_after_cutoff(row)
        else row
    )


def opposite_label(row: dict) -> dict:
    is_labelled = is_after_cutoff(row) and row["has_incident"] is not None
    return (
        {**row, "has_incident": not row["has_incident"], "incident_id": "other"}
        if is_labelled
        else row
    )


def other_hidden_index(row: dict) -> dict:
    return {**row, "air_quality_index": 7.0} if row["record_id"][-1] in "012" else row


@pytest.mark.parametrize(
    ("job", "table", "change", "unchanged"),
    [
        (
            traffic_speed_forecast,
            "traffic_records",
            slower_from_the_split,
            ["camera_id", "predicted_speed"],
        ),
        (
            incident_risk_model,
            "emergency_records",
            opposite_label,
            ["record_id", "risk"],
        ),
        (
            air_quality_fill_in,
            "weather_records",
            other_hidden_index,
            ["record_id", "predicted_index"],
        ),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, awkward, awkward_dir, tmp_path, job, table, change, unchanged
):
    def get_predictions(data_dir: str) -> list[dict]:
        rows = [
            row
            for row in collect_rows(job(spark, data_dir))
            if row.get("hour_start", TRAIN_TEST_CUTOFF) == TRAIN_TEST_CUTOFF
        ]
        assert rows and all(0 <= row[unchanged[-1]] <= 500 for row in rows)
        return [{name: row[name] for name in unchanged} for row in rows]

    changed_dir = write_tables(
        tmp_path, {**awkward, table: list(map(change, awkward[table]))}
    )
    assert_same_rows(get_predictions(changed_dir), get_predictions(awkward_dir))


def test_arrival_forecast_handles_empty_training_set(spark, tmp_path):
    ticks = [
        {
            "tick_id": n,
            "device_id": "van-1",
            "event_ts": after_noon(n * 3600),
            "latitude": latitude,
            "longitude": -2.0,
        }
        for n, latitude in enumerate([50.0, -999.0, 52.3, 52.4, 50.0])
    ]
    input_dir = write_tables(tmp_path, {"device_ticks": ticks})
    scored_pdf, train_pdf = get_scored_and_training_rows(
        arrival_time_forecast, sql.ARRIVAL_EXAMPLES, "predicted_s", spark, input_dir
    )
    assert (
        train_pdf.empty
        and len(scored_pdf) == 2
        and scored_pdf.predicted_s.between(0, 7200).all()
    )


def squared_distances(points: pd.DataFrame, centroids: pd.DataFrame) -> np.ndarray:
    return ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)


def test_driving_style_clusters_are_compact(spark, large_sample_dir):
    rows = collect_rows(driving_style_clusters(spark, large_sample_dir))
    assert_same_rows(
        drop_columns(rows, "style_no"), run_sql(sql.DRIVING_FEATURES, large_sample_dir)
    )
    devices_pdf = pd.DataFrame(rows)
    features = devices_pdf[list(STYLE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    distances = squared_distances(
        scaled_features, scaled_features.groupby(devices_pdf.style_no).mean()
    )
    assert set(devices_pdf.style_no) == {0, 1, 2, 3}
    assert (
        distances[devices_pdf.index, devices_pdf.style_no].sum()
        <= 0.5 * (scaled_features**2).sum().sum()
    )
    assert (distances.argmin(axis=1) == devices_pdf.style_no).mean() >= 0.9


def test_standby_sites_are_centroids_of_nearest_incidents(spark, large_sample_dir):
    rows = collect_rows(standby_site_placement(spark, large_sample_dir))
    onsets = drop_columns(rows, "site_no", "site_latitude", "site_longitude")
    assert_same_rows(onsets, run_sql(sql.ONSETS_IN_SERVICE_AREA, large_sample_dir))
    incidents_pdf = pd.DataFrame(rows)
    points = pd.DataFrame(
        {"x": incidents_pdf.longitude * 68.5, "y": incidents_pdf.latitude * 111.2}
    )
    assigned_sites = pd.DataFrame(
        {
            "x": incidents_pdf.site_longitude * 68.5,
            "y": incidents_pdf.site_latitude * 111.2,
        }
    )
    squared_errors = ((points - assigned_sites) ** 2).sum(axis=1)

    assert (
        set(incidents_pdf.site_no)
        == set(range(len(assigned_sites.drop_duplicates())))
        == set(range(12))
    )
    assert np.allclose(
        squared_errors,
        squared_distances(points, assigned_sites.drop_duplicates()).min(axis=1),
    )
    assert (
        (
            (points.groupby(incidents_pdf.site_no).transform("mean") - assigned_sites)
            ** 2
        ).sum(axis=1)
        <= 1
    ).all()
    assert squared_errors.sum() <= 0.03 * ((points - points.mean()) ** 2).sum().sum()


def test_fewer_points_than_clusters(spark, tmp_path):
    common_fields = {
        "location": "(52.0, -1.0)",
        "speed": 35.0,
        "has_incident": True,
        "incident_id": "only",
    }
    rows = [record(f"r{n}", n, f"van-{n % 2}", **common_fields) for n in range(20)]
    input_dir = write_tables(
        tmp_path, {"vehicle_records": rows, "emergency_records": rows}
    )
    assert [
        row["style_no"]
        for row in collect_rows(driving_style_clusters(spark, input_dir))
    ] == [0, 0]
    (incident,) = collect_rows(standby_site_placement(spark, input_dir))
    assert (incident["site_no"], incident["site_latitude"]) == (0, pytest.approx(52))


def test_injected_faults_and_inconsistent_readings_score_highest(spark, tmp_path):
    rng, ticks = random.Random(2), []
    for n in range(1000):
        base_speed = rng.uniform(20, 100)
        speeds = {
            name: base_speed + rng.gauss(0, 2)
            for name in ("speed", "current_speed", "free_flow_speed")
        }
        other_signals = (
            "fuel_level",
            "temperature",
            "humidity",
            "pressure",
            "wind_speed",
            "air_quality_index",
        )
        ticks.append(
            record(
                f"r{n}",
                n,
                **speeds,
                **{name: rng.randrange(40, 60) for name in other_signals},
            )
        )
    ticks[1] |= {"temperature": -999.0}
    ticks[2] |= {"speed": 100.0, "current_speed": 20.0, "free_flow_speed": 20.0}
    tables = {f"{kind}_records": ticks for kind in ("vehicle", "gps", "traffic")}
    input_dir = write_tables(tmp_path, {**tables, "weather_records": ticks[:900]})

    rows = sorted(
        collect_rows(sensor_anomaly_model(spark, input_dir)),
        key=lambda row: -row["score"],
    )
    assert len(rows) == 1000 and [row["event_ts"] for row in rows[:2]] == [
        after_noon(1),
        after_noon(2),
    ]
    assert rows[0]["anomalous"] and rows[0]["oddest_signal"] == "temperature"
    assert not any(row["anomalous"] for row in rows[2:])


def test_device_arrival_time_does_not_leak_into_its_forecast(spark, tmp_path):
    def run_forecast(arrival_s: int) -> dict:
        journeys = [(f"van-{n}0", 1000 + 50 * n) for n in range(10)] + [
            ("van-1", arrival_s)
        ]
        waypoints = [
            (device_id, *waypoint)
            for device_id, end_s in journeys
            for waypoint in ((0, 52.2), (end_s, 53.0))
        ]
        ticks = [
            {
                "tick_id": n,
                "device_id": device_id,
                "event_ts": after_noon(seconds),
                "latitude": latitude,
                "longitude": -2.0,
            }
            for n, (device_id, seconds, latitude) in enumerate(waypoints)
        ]
        (row,) = collect_rows(
            arrival_time_forecast(
                spark, write_tables(tmp_path / str(arrival_s), {"device_ticks": ticks})
            )
        )
        return row

    early = run_forecast(100)
    late = run_forecast(7000)
    assert (early["actual_s"], late["actual_s"]) == (100, 7000) and early[
        "predicted_s"
    ] == late["predicted_s"]
