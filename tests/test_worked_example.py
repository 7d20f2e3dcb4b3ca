"""Tests on a small, hand-verifiable fleet with a month at each compliance threshold."""

from datetime import date

import pytest
from pytest import approx

from sunledger import CompliancePolicy, StandardTerms, Warehouse
from sunledger.jobs.report import build_report
from sunledger.plans import (
    heatmap,
    incident_board,
    overview,
    service_desk,
    sites,
    trends,
)
from sunledger.plans.compliance import compliance_report
from sunledger.plans.contracts import standard_contracts
from sunledger.plans.incident_board import IncidentFilter
from sunledger.schemas import INCIDENTS
from tests.rows import (
    to_datetime,
    contract,
    make_df,
    make_reading,
    system,
    make_ticket,
    to_sorted_tuples,
    write_fleet,
)

# (system ID, month, reading count, offline reading count, power per reading)
MONTHLY_ROWS = [
    (1, "2020-01-01", 100, 0, 8.0),
    (1, "2020-02-01", 100, 5, 4.0),
    (1, "2020-03-01", 100, 6, 2.0),
    (2, "2020-01-01", 100, 0, 8.0),
    (3, "2020-01-01", 105, 0, 4.0),
    (3, "2020-02-01", 100, 0, None),
    (4, "2020-01-01", 100, 0, 8.0),
]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    fleet_dir = write_fleet(
        tmp_path_factory.mktemp("worked"),
        telemetry=[
            make_reading(
                system_id,
                to_datetime(month, minutes=15 * i),
                power,
                code=float(i < offline_count),
            )
            for system_id, month, reading_count, offline_count, power in MONTHLY_ROWS
            for i in range(reading_count)
        ],
        systems=[
            system(1, "Alpha", "North", 60.0),
            system(2, "Beta", "South", 50.0),
            system(3, "Gamma", "East", 1.0),
            system(4, "Delta", "West", None),
        ],
        contracts=[
            contract(1),
            contract(2, sla=0.99, hours=(8, 48)),
            contract(3, sla=0.98, hours=(8, 48)),
        ],
        incidents=[
            *[
                make_ticket(f"T{number}", 1, "2020-01-10", 4, 24)
                for number in (1, 2, 3, 4)
            ],
            make_ticket("T5", 1, "2020-01-31 23:00", 5, 25, severity="P1"),
            make_ticket("T6", 1, "2020-02-10"),
            make_ticket("T7", 1, "2020-03-10", 4.5, 30),
            make_ticket("T8", 2, "2020-06-10", 9, 50, severity="P1"),
        ],
    )
    return Warehouse(spark, fleet_dir)


@pytest.fixture(scope="module")
def run(spark, fleet, tmp_path_factory):
    return build_report(
        spark, fleet.folder, fleet.folder, str(tmp_path_factory.mktemp("report"))
    )


@pytest.fixture(scope="module")
def report(run):
    return run.report


def test_metric_at_sla_threshold_is_at_risk_and_null_energy_is_compliant(report):
    assert to_sorted_tuples(
        report, "system_id", "month", "uptime_status", "energy_status", "overall_status"
    ) == [
        (1, 1, "COMPLIANT", "COMPLIANT", "COMPLIANT"),
        (1, 2, "AT_RISK", "AT_RISK", "AT_RISK"),
        (1, 3, "BREACH", "BREACH", "BREACH"),
        (2, 1, "AT_RISK", "COMPLIANT", "AT_RISK"),
        (3, 1, "COMPLIANT", "COMPLIANT", "COMPLIANT"),
        (3, 2, "COMPLIANT", "COMPLIANT", "COMPLIANT"),
    ]


def test_ticket_penalty_applies_only_above_breach_rate_threshold(report):
    columns = (
        "total_incidents",
        "open_incidents",
        "response_breach_rate",
        "resolution_breach_rate",
    )
    assert to_sorted_tuples(
        report, "system_id", "month", *columns, "fleet_risk_score"
    ) == [
        (1, 1, 5, 0, 0.2, 0.2, 100),
        (1, 2, 1, 1, 0, 0, 70),
        (1, 3, 1, 0, 1, 1, 20),
        (2, 1, 0, 0, 0, 0, 85),
        (3, 1, 0, 0, 0, 0, 100),
        (3, 2, 0, 0, 0, 0, 100),
    ]


def test_stricter_policy_changes_energy_and_clamps_score_at_zero(fleet):
    policy = CompliancePolicy(readings_per_hour=8, breach_penalty=60)
    report_df = compliance_report(
        fleet.telemetry.read(), *fleet.records(), policy
    ).where("system_id = 1")
    assert to_sorted_tuples(
        report_df, "month", "energy_actual_kwh", "fleet_risk_score"
    ) == [(1, 100, 85), (2, 50, 25), (3, 25, 0)]


def test_run_summary(run):
    assert run.total_rows == 6
    assert str(run).splitlines() == [
        "6 system months: 50.0% COMPLIANT, 33.3% AT_RISK, 16.7% BREACH",
        "Lowest mean scores:",
        "  1. Alpha (id 1): 63.3",
        "  2. Beta (id 2): 85.0",
        "  3. Gamma (id 3): 100.0",
    ]


def test_snapshot_forward_fills_null_metric_from_earlier_month(report):
    assert to_sorted_tuples(
        overview.latest_snapshot(report), "system_name", "period", "energy_actual_kwh"
    ) == [
        ("Alpha", date(2020, 3, 1), 50),
        ("Beta", date(2020, 1, 1), 200),
        ("Gamma", date(2020, 2, 1), 105),
    ]


def test_fleet_kpis_and_status_counts(report):
    assert to_sorted_tuples(overview.fleet_kpis(report)) == [
        (3, approx(100 / 3), 1, approx(205 / 3))
    ]
    gamma_status_counts = overview.fleet_status_counts(
        report.where("system_id = 3")
    ).collect()
    assert [tuple(row) for row in gamma_status_counts] == [
        ("COMPLIANT", 1, 1),
        ("AT_RISK", 2, 0),
        ("BREACH", 3, 0),
    ]


def test_date_range_starting_mid_month_excludes_that_month(report):
    trend_df = trends.compliance_trend(
        report, date(2020, 1, 15), date(2020, 3, 1)
    ).where("metric = 'Energy'")
    assert to_sorted_tuples(trend_df, "period", "compliance_rate") == [
        (date(2020, 2, 1), 50),
        (date(2020, 3, 1), 0),
    ]


def test_default_date_range_covers_entire_report(report):
    rates_df = trends.compliance_rates_in_range(report)
    assert to_sorted_tuples(rates_df, "reporting_systems", "overall_compliant") == [
        (1, 0),
        (2, 0.5),
        (3, approx(2 / 3)),
    ]
    assert set(to_sorted_tuples(rates_df, "first_period", "last_period")) == {
        (date(2020, 1, 1), date(2020, 3, 1))
    }


def test_heatmap_matrix_sorts_rows_and_columns_and_leaves_missing_cells_null(report):
    cells_df = heatmap.risk_heatmap(report)
    matrix_df = heatmap.full_matrix(cells_df)
    assert matrix_df.columns == ["system_name", "2020-01", "2020-02", "2020-03"]
    expected_rows = [
        ("Alpha", 100, 70, 20),
        ("Beta", 85, None, None),
        ("Gamma", 100, 100, None),
    ]
    assert [tuple(row) for row in matrix_df.collect()] == expected_rows
    assert to_sorted_tuples(heatmap.full_matrix(cells_df, ["2020-02"])) == [
        ("Alpha", 70),
        ("Beta", None),
        ("Gamma", 100),
    ]


def test_site_lookup_requires_exact_name_match(report):
    gamma_df = sites.site_drilldown(report, "Gamma")
    assert to_sorted_tuples(
        gamma_df, "row_no", "uptime_percent", "sla_percent", "energy_actual_kwh"
    ) == [
        (1, 100, 98, 105),
        (2, 100, 98, None),
    ]
    assert sites.site_drilldown(report, "gamma").isEmpty()
    assert to_sorted_tuples(sites.site_profiles(report, 2)) == [
        (2, date(2020, 1, 1), "Beta", "South", 50, 0.99, 8, 48)
    ]


def test_incident_kpis_ignore_null_times_and_combine_both_filters(fleet):
    filters = {
        "all": IncidentFilter([], []),
        "both": IncidentFilter(["P1"], [1]),
        "none": IncidentFilter(["P3"]),
    }
    assert to_sorted_tuples(
        incident_board.incident_kpis(fleet.incidents.read(), filters)
    ) == [
        ("all", 8, 1, approx(34.5 / 7), approx(201 / 7)),
        ("both", 1, 0, 5, 25),
        ("none", 0, 0, None, None),
    ]


def test_incident_board_is_sorted_newest_first(fleet):
    board_rows = incident_board.incident_board(
        fleet.incidents.read(), IncidentFilter(system_ids=[1])
    ).collect()
    assert [row.ticket_id for row in board_rows] == [
        "T7",
        "T6",
        "T5",
        "T1",
        "T2",
        "T3",
        "T4",
    ]
    assert to_sorted_tuples(
        incident_board.site_incident_history(fleet.incidents.read(), 2),
        "row_no",
        "ticket_id",
    ) == [(1, "T8")]


def test_incident_board_rounds_half_to_even(spark):
    tickets = [
        make_ticket(f"T{minutes:04d}", 1, "2020-01-01", minutes / 60)
        for minutes in range(3, 3000, 6)
    ]
    board_df = incident_board.incident_board(make_df(spark, tickets, INCIDENTS))
    assert [
        hours for _, hours in to_sorted_tuples(board_df, "ticket_id", "response_hrs")
    ] == [(k + k % 2) / 10 for k in range(500)]


def test_overdue_tickets_as_of_a_given_time(fleet):
    overdue_df = service_desk.overdue_tickets(
        fleet.incidents.read(), fleet.contracts.read(), to_datetime("2020-02-11")
    )
    assert to_sorted_tuples(overdue_df, "ticket_id", "duty", "overdue_hrs") == [
        ("T6", "response", 20)
    ]


def test_only_systems_above_50_kw_get_shorter_sla_time_limits(fleet):
    contracts_df = standard_contracts(
        fleet.systems.read(), StandardTerms(0.96, date(2024, 3, 10), date(2026, 1, 1))
    )
    assert to_sorted_tuples(
        contracts_df,
        "contract_id",
        "min_monthly_kwh",
        "response_time_hrs",
        "resolution_time_hrs",
    ) == [
        ("CONTRACT-1", 4800, 4, 24),
        ("CONTRACT-2", 4000, 8, 48),
        ("CONTRACT-3", 80, 8, 48),
        ("CONTRACT-4", None, 8, 48),
    ]
    assert set(to_sorted_tuples(contracts_df, "uptime_sla_pct", "effective_date")) == {
        (0.96, to_datetime("2024-03-10"))
    }


@pytest.mark.parametrize(
    "terms", [{"uptime_sla": 97}, {"expiry_date": date(2010, 1, 1)}]
)
def test_invalid_terms_raise_value_error(terms):
    with pytest.raises(ValueError):
        StandardTerms(**terms)
