"""Small test cases with manually calculated expected results."""

from datetime import date

from pytest import approx

from sunledger import Warehouse
from sunledger.jobs.upkeep import curate_readings
from sunledger.queries import compliance, dashboard
from tests.rows import (
    to_datetime,
    contract,
    make_reading,
    system,
    to_sorted_tuples,
    write_fleet,
)


def test_outlook_matches_final_status_for_steady_loggers_including_mid_month_starts(
    spark, tmp_path
):
    def make_june_readings(system_id, first_day, faults):
        timestamps = [
            to_datetime("2024-06-01", days=day - 1, hours=hour)
            for day in range(first_day, 31)
            for hour in range(10)
        ]
        return [
            make_reading(system_id, ts, 4.0, code=float(i < faults))
            for i, ts in enumerate(timestamps)
        ]

    readings = [
        *make_june_readings(1, first_day=1, faults=9),
        *make_june_readings(2, first_day=21, faults=4),
        *make_june_readings(3, first_day=21, faults=6),
    ]
    fleet = write_fleet(
        tmp_path,
        telemetry=readings,
        contracts=[contract(i, sla=0.95, kwh=150.0) for i in (1, 2, 3)],
    )
    outlook_df = compliance.month_outlook(spark, fleet)
    projection_columns = [
        "projected_kwh",
        "projected_energy_status",
        "projected_uptime_pct",
        "projected_uptime_breach",
    ]
    projected_rows = to_sorted_tuples(
        outlook_df.select("system_id", *projection_columns).distinct()
    )
    assert projected_rows == [
        (1, 300, "COMPLIANT", 0.97, False),
        (2, 100, "BREACH", 0.96, False),
        (3, 100, "BREACH", 0.94, True),
    ]

    summary_exprs = [
        "system_id",
        "energy_actual_kwh",
        "energy_status",
        "uptime_pct",
        "uptime_status = 'BREACH'",
    ]
    assert (
        to_sorted_tuples(
            compliance.compliance_summary(spark, fleet).selectExpr(*summary_exprs)
        )
        == projected_rows
    )
    assert to_sorted_tuples(
        outlook_df.where("system_id = 2"), "reading_date", "energy_to_date_kwh"
    )[1] == (date(2024, 6, 22), 20)


def test_energy_recheck_changes_status_only_for_nonstandard_sampling_intervals(
    spark, tmp_path
):
    def make_four_hour_readings(system_id, interval_minutes, power):
        return [
            make_reading(
                system_id, to_datetime("2024-06-01 10:00", minutes=offset), power
            )
            for offset in range(0, 241, interval_minutes)
        ]

    readings = [
        *make_four_hour_readings(1, 60, 8.0),
        *make_four_hour_readings(2, 15, 8.0),
        *make_four_hour_readings(3, 5, 4.0),
    ]
    fleet = write_fleet(
        tmp_path,
        telemetry=readings,
        contracts=[contract(i, kwh=20.0) for i in (1, 2, 3)],
    )
    assert to_sorted_tuples(compliance.energy_verdict_recheck(spark, fleet)) == [
        (1, 2024, 6, 20, 10, approx(32), "BREACH", "COMPLIANT"),
        (3, 2024, 6, 20, 49, approx(16), "COMPLIANT", "BREACH"),
    ]


def test_status_transitions_span_year_boundary_but_not_missing_months(spark, tmp_path):
    kwh_by_month = {
        "2023-10": 200,
        "2023-11": 102,
        "2023-12": 102,
        "2024-01": 50,
        "2024-03": 200,
    }
    readings = [
        make_reading(1, f"{month}-10", 4.0 * energy)
        for month, energy in kwh_by_month.items()
    ]
    fleet = write_fleet(
        tmp_path,
        telemetry=readings,
        systems=[system(1)],
        contracts=[contract(1, kwh=100.0)],
    )
    assert to_sorted_tuples(dashboard.status_transitions(spark, fleet)) == [
        ("AT_RISK", "AT_RISK", 1, 0.5),
        ("AT_RISK", "BREACH", 1, 0.5),
        ("COMPLIANT", "AT_RISK", 1, 1.0),
    ]


def test_each_invalid_value_is_quarantined_once_with_reason(spark, tmp_path):
    values = [
        (-9999, 0),
        (10, 1500),
        (-10.5, -1),
        (1, 300),
        (1, 300),
        (1, 300),
        (1, 300),
        (1, 301),
        (None, 300),
    ]
    readings = [
        make_reading(
            1, to_datetime("2024-06-01", hours=h), kw, poa_irradiance=irradiance
        )
        for h, (kw, irradiance) in enumerate(values)
    ]
    store = Warehouse(spark, str(tmp_path / "curated"))
    curate_readings(
        spark,
        write_fleet(tmp_path / "raw", telemetry=readings * 2, systems=[system(1)]),
        store.folder,
    )
    assert to_sorted_tuples(
        store.quarantined_values.read(), "sensor", "value", "reason"
    ) == [
        ("ac_power", -9999, "marker"),
        ("ac_power", -10.5, "beyond_capacity"),
        ("poa_irradiance", -1, "out_of_range"),
        *[("poa_irradiance", 300, "stuck")] * 4,
    ]
    curated_values = [
        row[1:]
        for row in to_sorted_tuples(
            store.telemetry.read(), "measured_on", "ac_power", "poa_irradiance"
        )
    ]
    assert curated_values == [
        (None, 0),
        (10, 1500),
        (None, None),
        *[(1, None)] * 4,
        (1, 301),
        (None, 300),
    ]
