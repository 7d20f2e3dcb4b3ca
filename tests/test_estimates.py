"""Compare sketch estimates with exact counts, and fault groups with a brute-force pairwise reference."""

from random import Random

import pytest

from sunledger import settings
from sunledger.queries import telemetry
from sunledger.queries.sql import build_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import to_datetime, make_reading, system, write_fleet


@pytest.fixture(params=["sample_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def test_power_quantile_rank_error_is_within_half_a_percent(spark, fleet):
    exact = run_sql(
        "SELECT system_id, list(ac_power) AS power FROM telemetry WHERE ac_power > 0 GROUP BY ALL",
        fleet,
    )
    power_by_system = {row["system_id"]: row["power"] for row in exact.to_pylist()}
    estimates = telemetry.approx_power_quantiles(spark, fleet).collect()
    assert {row.system_id: row.reading_count for row in estimates} == {
        key: len(kw) for key, kw in power_by_system.items()
    }
    for row in estimates:
        for quantile, estimate in [
            (0.5, row.p50_kw),
            (0.95, row.p95_kw),
            (0.99, row.p99_kw),
        ]:
            assert (
                sum(value < estimate for value in power_by_system[row.system_id])
                <= (quantile + 0.005) * row.reading_count + 1
            )
            assert (
                sum(value <= estimate for value in power_by_system[row.system_id])
                >= (quantile - 0.005) * row.reading_count - 1
            )


def test_fleet_activity_is_within_five_percent(spark, fleet):
    exact = run_sql(
        f"""
        SELECT label, count(*), count(DISTINCT system_id), count(DISTINCT system_id) FILTER (offline),
               count(DISTINCT (system_id, measured_on))
        FROM (SELECT *, unnest([strftime(measured_on, '%Y-%m'), strftime(measured_on, '%Y'), 'all']) AS label
              FROM ({build_sql("readings")}))
        GROUP BY label
        """,
        fleet,
    )
    assert {
        row[0]: (row[1], list(row[2:]))
        for row in telemetry.approx_fleet_activity(spark, fleet).collect()
    } == {
        label: (row_count, pytest.approx(counts, rel=0.05))
        for label, row_count, *counts in zip(*exact.to_pydict().values())
    }


def test_frequent_faults_includes_common_pairs_and_excludes_rare_pairs(spark, fleet):
    exact = run_sql(
        """SELECT system_id, inverter_error_code, count(*)
           FROM telemetry WHERE has_error_code AND inverter_error_code <> 0 GROUP BY ALL""",
        fleet,
    )
    counts = {
        (system_id, code): count
        for system_id, code, count in zip(*exact.to_pydict().values())
    }
    total = sum(counts.values())
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in telemetry.approx_frequent_faults(spark, fleet).collect()
    }
    assert actual == {pair: (counts[pair], total) for pair in actual}
    assert {
        pair for pair, count in counts.items() if count >= 0.002 * total
    } <= actual.keys()
    assert all(counts[pair] >= 0.001 * total for pair in actual)


@pytest.mark.parametrize("tile_size", [7, 1024])
def test_fault_groups_match_reference_for_site_with_many_systems(
    spark, tmp_path, configure, tile_size
):
    configure(settings.OVERLAP_TILE_SIZE.key, tile_size)
    rng = Random(3)
    chain_ids = rng.sample(range(60), 60)
    # Each event is (affected system IDs, day, hour, error code).
    events = [
        *[
            (pair, 2 * i + repeat, 9, 1.0)
            for i, pair in enumerate(zip(chain_ids, chain_ids[1:]))
            for repeat in (0, 1)
        ],
        *[(range(100, 220), day, 10, 2.0) for day in (0, 1)],
        *[
            (rng.sample(range(200, 300), 6), rng.randrange(30), 11, 3.0)
            for _ in range(40)
        ],
        *[((300, 301), 0, hour, 4.0) for hour in (12, 13)],
        *[((302, 303, 400, 401), day, 14, 5.0) for day in (0, 1)],
    ]
    fleet = write_fleet(
        tmp_path,
        telemetry=[
            make_reading(
                system_id,
                to_datetime(
                    "2024-01-01", days=day, hours=hour, minutes=rng.randrange(60)
                ),
                code=code,
            )
            for system_ids, day, hour, code in events
            for system_id in system_ids
        ],
        systems=[
            *map(system, range(303)),
            system(303, "", "town"),
            system(400, "", None),
            system(401, "", None),
        ],
    )
    assert_same_rows(
        telemetry.shared_fault_groups(spark, fleet),
        run_sql(build_sql("shared_fault_groups"), fleet),
    )
