"""Tests for model accuracy on held-out data, target leakage, and detection of injected effects."""

import math
import shutil
from datetime import date
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from sunledger.models.daily_shapes import SHARE_COLUMNS
from sunledger.models.loss_causes import CAUSES
from sunledger.queries import models
from sunledger.queries.sql import build_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    TABLE_SCHEMAS,
    to_datetime,
    contract,
    make_reading,
    system,
    make_ticket,
    to_sorted_tuples,
    write_fleet,
)

USABLE_READINGS_SQL = f"({build_sql('usable_readings')})"


@pytest.fixture(params=["sample_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered(sample_fleet, tmp_path):
    """Return a function that copies the sample fleet, replacing one table with the result of a SQL query."""

    def copy_fleet(table_name, sql):
        for name in TABLE_SCHEMAS:
            shutil.copyfile(
                f"{sample_fleet}/{name}.parquet", tmp_path / f"{name}.parquet"
            )
        pq.write_table(run_sql(sql, sample_fleet), tmp_path / f"{table_name}.parquet")
        return str(tmp_path)

    return copy_fleet


def scaled_power_sql(start_date: str, factor: float) -> str:
    return f"SELECT * REPLACE (if(measured_on >= '{start_date}', {factor}, 1) * ac_power AS ac_power) FROM telemetry"


def test_robust_slope_minimises_huber_loss(spark, fleet):
    points = run_sql(
        f"SELECT *, poa_irradiance / 1000 AS x, ac_power / dc_capacity_kw AS y FROM {USABLE_READINGS_SQL}",
        fleet,
    )
    points_by_system = dict(list(points.to_pandas().groupby("system_id")))
    fits = models.robust_efficiency_fit(spark, fleet).collect()
    assert {fit.system_id for fit in fits} == points_by_system.keys()
    for fit in fits:
        x, y = points_by_system[fit.system_id].x, points_by_system[fit.system_id].y
        assert (fit.reading_count, fit.plain_slope) == (
            len(x),
            approx((x @ y) / (x @ x)),
        )
        neg_gradient_below, neg_gradient_above = (
            x @ np.clip(y - (fit.robust_slope + step) * x, -0.02, 0.02)
            for step in (-1e-4, 1e-4)
        )
        assert neg_gradient_below >= -1e-12 and neg_gradient_above <= 1e-12


def test_shape_clusters_are_compact_and_cover_expected_days(spark, sample_fleet):
    band_exprs = ", ".join(
        f"avg(ac_power) FILTER (hour(measured_on) // 2 = {4 + i}) AS m{i}"
        for i in range(4)
    )
    share_exprs = ", ".join(
        f"m{i} / (m0 + m1 + m2 + m3) AS {name}" for i, name in enumerate(SHARE_COLUMNS)
    )
    shapes_sql = f"""
        SELECT system_id, reading_date, {share_exprs}
        FROM (SELECT system_id, measured_on::DATE AS reading_date, {band_exprs}
              FROM ({build_sql("readings")}) JOIN systems USING (system_id)
              WHERE NOT offline AND ac_power BETWEEN 0 AND dc_capacity_kw GROUP BY ALL)
        WHERE m0 + m1 + m2 + m3 > 0"""
    result = models.daily_shape_clusters(spark, sample_fleet).toArrow()
    assert_same_rows(
        result.drop_columns("cluster_id"), run_sql(shapes_sql, sample_fleet)
    )

    points = result.select(SHARE_COLUMNS).to_pandas().to_numpy()
    labels = result["cluster_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_expected_energy_beats_fleet_wide_factor_baseline(spark, sample_fleet):
    baseline_sql = f"""
        WITH online AS (SELECT *, dc_capacity_kw * poa_irradiance AS sun FROM {USABLE_READINGS_SQL} WHERE NOT offline)
        SELECT system_id, measured_on::DATE AS reading_date, count(*) AS reading_count, sum(ac_power) / 4 AS actual_kwh,
               sum(sun) / 4 * (SELECT sum(ac_power) / sum(sun) FROM online WHERE day(measured_on) % 5 > 0)
                   AS expected_kwh
        FROM online WHERE day(measured_on) % 5 = 0 GROUP BY 1, 2 HAVING actual_kwh > 0"""
    predictions = models.expected_energy_model(spark, sample_fleet).toArrow()
    baseline = run_sql(baseline_sql, sample_fleet)
    assert_same_rows(
        predictions.drop_columns("expected_kwh"), baseline.drop_columns("expected_kwh")
    )
    errors = [
        np.median(abs(np.divide(table["expected_kwh"], table["actual_kwh"]) - 1))
        for table in (predictions, baseline)
    ]
    assert errors[0] <= 0.5 * errors[1]


def test_expected_energy_does_not_leak_held_out_power(spark, sample_fleet, altered):
    half_power_fleet = altered(
        "telemetry",
        """SELECT t.* REPLACE (
               if(day(measured_on) % 5 = 0 AND ac_power <= dc_capacity_kw, 0.5, 1) * ac_power AS ac_power)
           FROM telemetry AS t LEFT JOIN systems USING (system_id)""",
    )
    assert_same_rows(
        *(
            models.expected_energy_model(spark, path).drop("actual_kwh")
            for path in (sample_fleet, half_power_fleet)
        )
    )


def test_breach_model_beats_base_rate(spark, sample_fleet):
    examples_sql = f"""
        SELECT system_id, year, month, overall_status = 'BREACH' AS breached FROM ({build_sql("compliance_report")})
        QUALIFY year * 12 + month - lag(year * 12 + month) OVER (PARTITION BY system_id ORDER BY year, month) = 1"""
    predictions = models.next_month_breach_model(spark, sample_fleet).toArrow()
    test_set = run_sql(
        f"FROM ({examples_sql}) WHERE (year, month) >= (2024, 7)", sample_fleet
    )
    assert_same_rows(predictions.drop_columns("breach_probability"), test_set)
    train_set = run_sql(
        f"FROM ({examples_sql}) WHERE (year, month) < (2024, 7)", sample_fleet
    )
    base_rate = train_set["breached"].to_numpy().mean()
    labels = predictions["breached"].to_numpy()
    assert ((predictions["breach_probability"].to_numpy() - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean()


def test_breach_model_does_not_leak_target_month(spark, sample_fleet, altered):
    zero_power_fleet = altered("telemetry", scaled_power_sql("2024-08-01", 0))
    prediction_dfs = (
        models.next_month_breach_model(spark, path).where("month <= 8")
        for path in (sample_fleet, zero_power_fleet)
    )
    assert_same_rows(*(df.drop("breached") for df in prediction_dfs))


def test_resolution_time_model_beats_median_baseline(spark, sample_fleet):
    tickets_sql = f"({build_sql('timed_tickets')}) JOIN contracts USING (system_id)"
    predictions = models.resolution_time_model(spark, sample_fleet).toArrow()
    scored_sql = f"""SELECT ticket_id, system_id, if(resolution_hrs > 0, resolution_hrs, NULL) AS actual_hrs
                 FROM {tickets_sql} WHERE created_at >= '2024-07-01'"""
    assert_same_rows(
        predictions.drop_columns("predicted_hrs"), run_sql(scored_sql, sample_fleet)
    )
    train_set = run_sql(
        f"FROM {tickets_sql} WHERE resolution_hrs > 0 AND resolved_at < '2024-07-01'",
        sample_fleet,
    )
    predictions_pdf = predictions.to_pandas()
    median = np.median(train_set["resolution_hrs"])
    errors = [
        np.log(hours / predictions_pdf.actual_hrs).abs().mean()
        for hours in (predictions_pdf.predicted_hrs, median)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_resolution_time_model_does_not_leak_scored_ticket_outcomes(
    spark, sample_fleet, altered
):
    backdated_fleet = altered(
        "incidents",
        """SELECT * REPLACE (if(created_at >= '2024-07-01', TIMESTAMP '2024-01-01', resolved_at) AS resolved_at,
                             'open' AS status) FROM incidents""",
    )
    prediction_dfs = (
        models.resolution_time_model(spark, path)
        for path in (sample_fleet, backdated_fleet)
    )
    assert_same_rows(*(df.drop("actual_hrs") for df in prediction_dfs))


def test_forecast_beats_persistence_baseline(spark, sample_fleet):
    daily_energy_sql = """
        WITH days AS (
            SELECT system_id, measured_on::DATE AS day, sum(ac_power) / 4 AS kwh
            FROM telemetry JOIN systems USING (system_id)
            WHERE dc_capacity_kw > 0 AND ac_power BETWEEN 0 AND dc_capacity_kw GROUP BY ALL)
        SELECT system_id, b.day AS reading_date, a.kwh AS previous_kwh, b.kwh AS actual_kwh
        FROM days AS a JOIN days AS b USING (system_id) WHERE b.day = a.day + 1 AND b.day >= '2024-07-01'"""
    forecast = models.daily_energy_forecast(spark, sample_fleet).toArrow()
    assert_same_rows(
        forecast.drop_columns("forecast_kwh"), run_sql(daily_energy_sql, sample_fleet)
    )
    forecast_pdf = forecast.to_pandas()
    errors = [
        ((kwh - forecast_pdf.actual_kwh).abs() / (kwh + forecast_pdf.actual_kwh))
        .fillna(0)
        .mean()
        for kwh in (forecast_pdf.forecast_kwh, forecast_pdf.previous_kwh)
    ]
    assert errors[0] <= 0.95 * errors[1]


def test_forecast_does_not_leak_target_day(spark, sample_fleet, altered):
    half_power_fleet = altered("telemetry", scaled_power_sql("2024-07-20", 0.5))
    forecast_dfs = (
        models.daily_energy_forecast(spark, path)
        for path in (sample_fleet, half_power_fleet)
    )
    assert_same_rows(
        *(
            df.where("reading_date <= '2024-07-20'").drop("actual_kwh")
            for df in forecast_dfs
        )
    )


@pytest.mark.parametrize(
    "query, valid",
    [
        (models.expected_energy_model, "expected_kwh BETWEEN 0 AND 1e12"),
        (models.next_month_breach_model, "breach_probability BETWEEN 0 AND 1"),
        (models.resolution_time_model, "predicted_hrs BETWEEN 1e-9 AND 1e9"),
        (models.daily_energy_forecast, "forecast_kwh BETWEEN 0 AND 1e12"),
        (models.daily_shape_clusters, "cluster_id BETWEEN 0 AND 3"),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_fleet, query, valid
):
    assert set(to_sorted_tuples(query(spark, awkward_fleet).selectExpr(valid))) == {
        (True,)
    }


@pytest.mark.parametrize(
    "query",
    [
        models.next_month_breach_model,
        models.resolution_time_model,
        models.daily_energy_forecast,
    ],
)
def test_model_predicts_without_training_data(spark, awkward_fleet, query):
    predictions = [
        row[-1] for row in query(spark, awkward_fleet, date(2000, 1, 1)).collect()
    ]
    assert predictions and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )


def make_daylight_readings(
    system_id,
    days,
    efficiency=lambda ts: 0.8,
    sun=lambda ts: 800.0,
    broken=lambda ts: False,
):
    """Generate hourly daylight readings with 1% noise for a 10 kW system, starting on 2024-01-01."""
    rng = Random(system_id)
    timestamps = [
        to_datetime("2024-01-01", days=day, hours=hour)
        for day in days
        for hour in range(8, 17)
    ]
    return [
        make_reading(
            system_id,
            ts,
            0.0 if broken(ts) else sun(ts) / 100 * efficiency(ts) * rng.gauss(1, 0.01),
            code=float(broken(ts)),
            poa_irradiance=sun(ts),
            module_temp=25.0,
        )
        for ts in timestamps
    ]


def test_change_points_detect_steps_but_not_drift_outages_or_single_day_outliers(
    spark, tmp_path
):
    days = range(120)
    fleet = write_fleet(
        tmp_path,
        telemetry=[
            *make_daylight_readings(
                1,
                days,
                lambda ts: (
                    0.4 if date(2024, 2, 10) <= ts.date() < date(2024, 3, 5) else 0.8
                ),
            ),
            *make_daylight_readings(
                2, days, lambda ts: 0.8 - 0.002 * ts.timetuple().tm_yday
            ),
            *make_daylight_readings(
                3,
                days,
                broken=lambda ts: ts.month == 2,
                sun=lambda ts: 200.0 * ts.month,
            ),
            *make_daylight_readings(4, days, lambda ts: 0.1 if ts.day == 15 else 0.8),
        ],
        systems=[system(i) for i in (1, 2, 3, 4)],
    )
    change_points_df = models.performance_change_points(spark, fleet)
    assert to_sorted_tuples(
        change_points_df, "system_id", "change_date", "direction", "relative_change"
    ) == [
        (1, date(2024, 2, 10), "drop", approx(-0.5, abs=0.02)),
        (1, date(2024, 3, 5), "recovery", approx(1.0, abs=0.04)),
    ]


def test_injected_losses_are_attributed_to_correct_causes(spark, tmp_path):
    days = range(182)
    fleet = write_fleet(
        tmp_path,
        telemetry=[
            *make_daylight_readings(
                1, days, sun=lambda ts: 400.0 if ts.month == 6 else 800.0
            ),
            *make_daylight_readings(2, days, lambda ts: 0.5 if ts.month == 6 else 0.8),
            *make_daylight_readings(
                3, days, lambda ts: 0.1 if ts.month == 6 and ts.hour >= 14 else 0.8
            ),
            *make_daylight_readings(
                4, days, broken=lambda ts: ts.month == 6 and ts.day > 18
            ),
            *make_daylight_readings(5, range(167)),
            *make_daylight_readings(6, days),
            make_reading(7, "2024-06-01", 4.0),
        ],
        systems=[system(i) for i in range(1, 8)],
        contracts=[contract(i, kwh=360.0) for i in range(1, 8)],
        incidents=[
            make_ticket("T1", 4, "2024-06-19"),
            make_ticket("T2", 4, "2024-06-20", category="sensor_error"),
        ],
    )
    monthly_losses = sorted(models.production_loss_causes(spark, fleet).collect())
    assert [
        (row.system_id, row.month, row.main_cause, row.equipment_tickets)
        for row in monthly_losses
    ] == [
        (1, 6, "weather", 0),
        (2, 6, "degradation", 0),
        (3, 6, "shading", 0),
        (4, 6, "equipment", 1),
        (5, 6, "missing_data", 0),
        (7, 6, "unexplained", 0),
    ]
    assert all(
        row[f"{row.main_cause}_kwh"] > 0.95 * row.shortfall_kwh
        for row in monthly_losses
    )


def test_sentinel_values_and_seasonality_are_not_attributed_to_weather(spark, tmp_path):
    def seasonal_irradiance(ts):
        return 400.0 if ts.month == 12 else 800.0

    days = range(366)
    readings = [
        *make_daylight_readings(
            1, days, sun=lambda ts: 400.0 if ts.month == 6 else seasonal_irradiance(ts)
        ),
        *make_daylight_readings(2, days, sun=seasonal_irradiance),
        *make_daylight_readings(3, days, sun=seasonal_irradiance),
        make_reading(3, "2024-04-10 12:30", -9999.0),
    ]
    system_ids = (1, 2, 3)
    fleet = write_fleet(
        tmp_path,
        telemetry=readings,
        systems=[*map(system, system_ids)],
        contracts=[contract(i, kwh=360.0) for i in system_ids],
    )
    assert to_sorted_tuples(
        models.production_loss_causes(spark, fleet), "system_id", "month", "main_cause"
    ) == [
        (1, 6, "weather"),
        (1, 12, "season"),
        (2, 12, "season"),
        (3, 4, "bad_readings"),
        (3, 12, "season"),
    ]


def test_losses_by_cause_sum_to_shortfall(spark, fleet):
    result = models.production_loss_causes(spark, fleet).toArrow()
    shortfall_sql = f"""SELECT system_id, year, month, energy_expected_kwh - energy_actual_kwh AS shortfall_kwh
                FROM ({build_sql("compliance_summary")}) WHERE energy_status = 'BREACH'"""
    assert_same_rows(
        result.select(["system_id", "year", "month", "shortfall_kwh"]),
        run_sql(shortfall_sql, fleet),
    )
    losses_by_cause = (
        result.select([f"{cause}_kwh" for cause in (*CAUSES, "unexplained")])
        .to_pandas()
        .to_numpy()
    )
    assert (losses_by_cause >= 0).all()
    assert losses_by_cause.sum(axis=1) == approx(result["shortfall_kwh"].to_numpy())
