"""Generate a small random fleet dominated by edge cases: ties, nulls, duplicates and boundary values.

All names, files and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.rows import (
    to_datetime,
    contract,
    make_reading,
    system,
    make_ticket,
    write_fleet,
)

SYSTEM_IDS = range(1, 15)

# Covers year and month ends, both DST transitions, a leap day, and dates 365 days apart.
BOUNDARY_DATES = [
    "2023-03-11",
    "2023-03-31",
    "2023-11-04",
    "2023-12-31",
    "2024-02-28",
    "2024-03-10",
    "2024-06-30",
]

READING_INTERVALS = [
    timedelta(minutes=minutes) for minutes in (0, 5, 15, 15, 15, 30, 60, 60, 90, 120)
] + [
    timedelta(microseconds=1),
    timedelta(minutes=60, microseconds=1),
    timedelta(minutes=90, microseconds=1),
]
LONG_READING_INTERVALS = [timedelta(hours=24), timedelta(hours=24, microseconds=1)]

SYSTEM_NAMES = [
    None,
    "",
    "Barn",
    "Barn",
    "barn",
    "Barn ",
    "Éole",
    "E\u0301ole",
    "\uff5e",
    "\U0001f31e",
    '"Old"\r\nMill, 2',
]
TICKET_HOURS = [None, None, -1, 0, 0.25, 0.35, 4, 4 + 1 / 3.6e9, 8, 24, 48, 168, 500]
VALID_NUMBER_STRINGS = [
    "0",
    "0",
    "0.0",
    "-0",
    "7",
    " 2.5 ",
    '"3.25"',
    "+.5",
    "4.",
    "1e2",
]
ALL_NUMBER_STRINGS = [
    *VALID_NUMBER_STRINGS,
    "1e999",
    "",
    " ",
    "NaN",
    "inf",
    "1d",
    "0x1",
]
LOCATIONS = [None, "A", "A", "A", "A", "a"]
INVALID_TIMESTAMPS = [
    "",
    "  ",
    "2024-02-30 10:00:00",
    "2024-03-10",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:00Z",
    "clock lost",
]


def write_edge_case_fleet(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    readings = [
        row for system_id in SYSTEM_IDS[:-1] for row in _random_readings(rng, system_id)
    ]
    readings.append(make_reading(99, "2024-03-10 02:30:00", code=3.0))
    systems = [
        system(
            i,
            rng.choice(SYSTEM_NAMES),
            rng.choice(LOCATIONS),
            rng.choice([None, 0, 8, 8, 50, 64]),
        )
        for i in SYSTEM_IDS[1:]
    ]
    tickets = [_random_ticket(rng, f"T{index}", readings) for index in range(400)]
    return write_fleet(
        folder,
        telemetry=rng.sample(readings, len(readings)),
        systems=systems,
        contracts=[
            _random_contract(rng, system_id)
            for system_id in SYSTEM_IDS
            if system_id != 2
        ],
        incidents=tickets,
        incident_updates=_random_updates(rng, readings),
        telemetry_files=[
            _random_logger_file(rng, index, readings) for index in range(90)
        ],
        catalog_files=[_random_catalog_file(rng, index, systems) for index in range(4)],
    )


def _random_readings(rng: Random, system_id: int) -> list[dict]:
    rows, error_code, irradiance = [], 0.0, 500.0
    for day in rng.sample(BOUNDARY_DATES, 6):
        timestamp = to_datetime(day, hours=rng.choice([0, 7, 8, 22]))
        for _ in range(150 if system_id == 3 else 25):
            timestamp += rng.choice(
                LONG_READING_INTERVALS if rng.random() < 0.02 else READING_INTERVALS
            )
            if rng.random() < 0.3:
                error_code = rng.choice(
                    [0.0, 0.0, 0.0, 0.0, -0.0, None, 7.0, 7.0, -1.5]
                )
            if rng.random() < 0.25:
                irradiance = rng.choice(
                    [None, -9999.0, 0.0, 49.0, 50.0, 500.0, 800.0, 1500.0, 1501.0]
                )
            rows.append(
                make_reading(
                    system_id,
                    timestamp,
                    (
                        None
                        if system_id == 4 and day > "2024"
                        else rng.choice([None, -0.5, 0, 2, 4, 4, 8, 50, 9000])
                    ),
                    error_code if system_id != 5 else 0.0,
                    poa_irradiance=irradiance,
                    has_error_code=rng.random() < 0.95,
                    module_temp=rng.choice([None, 20.0, 45.0]),
                    received_at=rng.choice(
                        [
                            to_datetime(timestamp, hours=48),
                            to_datetime(day, days=3),
                            to_datetime(timestamp, days=40),
                        ]
                    ),
                )
            )
    return rows + rng.sample(rows, 10)


def _random_contract(rng: Random, system_id: int) -> dict:
    return contract(
        system_id,
        sla=rng.choice([0.5, 0.6, 0.98, 0.99]),
        kwh=rng.choice([0, 20, 100, 5000]),
        hours=rng.choice([(4, 24), (8, 48), (0, 0)]),
        effective_date=to_datetime(
            rng.choice(["2020-01-01", "2023-03-31 18:00", "2024-03-11"])
        ),
        expiry_date=to_datetime(
            rng.choice(["2023-12-31", "2024-02-29 06:00", "2026-01-01"])
        ),
    )


def _random_ticket(rng: Random, ticket_id: str, readings: list[dict]) -> dict:
    base_reading = rng.choice(readings[::9])
    return make_ticket(
        ticket_id,
        base_reading["system_id"] if rng.random() < 0.95 else rng.choice([14, 77]),
        to_datetime(
            base_reading["measured_on"],
            hours=rng.choice([0, 0, 0, 2, 24, 168, -1 / 3.6e9, -900]),
        ),
        rng.choice(TICKET_HOURS),
        rng.choice(TICKET_HOURS),
        severity=rng.choice([None, "", "p1", "P1", "P2", "P3", "P3 "]),
        category=rng.choice(
            [None, "grid_fault", "grid_fault", "inverter_fault", "other"]
        ),
        status=rng.choice([None, "open", "open", "Open", "resolved", "resolved"]),
    )


def _random_updates(rng: Random, readings: list[dict]) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "updated_at": to_datetime("2025-01-01", hours=rng.randrange(4)),
        }
        | _random_ticket(rng, f"T{rng.randrange(370, 420)}", readings)
        for update_id in range(120)
    ]
    return updates + rng.sample(updates, 15)


def _random_logger_file(rng: Random, file_index: int, readings: list[dict]) -> dict:
    sampled_readings = rng.choices(readings[::150], k=rng.choice([0, 1, 12, 12]))
    folder = rng.choice(
        [f"system_id={rng.choice([3, 3, 4, 6, '007', 500])}"] * 6
        + ["system_id=unassigned"]
    )
    subfolder = rng.choice(
        ["year=2024", "year=2024", "year=/month=3/day=10", "year=2023/late", "misc"]
    )
    name_template = rng.choice(
        [
            "log {}.csv",
            "log{}.csv",
            "lög%20{}.csv",
            "a+{}.csv",
            "[{}].csv",
            "{}.csv.tmp",
            "{}.CSV",
        ]
    )
    columns = rng.sample(
        "system_id,ac_power__1,ac_power,AC_POWER,inverter_error_code__22,poa_irradiance,x__1__2,y__a".split(
            ","
        ),
        rng.randrange(8),
    )
    columns += [
        '"note, free"',
        "measured_on" if rng.random() < 0.95 else " measured_on",
    ]
    rng.shuffle(columns)

    def random_field(column: str, row: dict) -> str:
        if column == "measured_on":
            valid_timestamps = [
                row["measured_on"].isoformat(),
                f" {row['measured_on']} ",
                f'"{to_datetime(row["measured_on"], days=400)}"',
            ]
            return rng.choice(
                valid_timestamps if rng.random() < 0.85 else INVALID_TIMESTAMPS
            )
        if column == "system_id":
            return rng.choice([str(row["system_id"])] * 4 + ["", "3.0", "n/a"])
        return rng.choice(
            ['"door ""B"", open"', '""', "5", ""]
            if "note" in column
            else ALL_NUMBER_STRINGS
        )

    lines = [
        ",".join(random_field(column, row) for column in columns)
        for row in sampled_readings
    ]
    header = ",".join(columns)
    lines = [
        rng.choice([line] * 8 + [line[: len(line) // 2], f"{line},9,9", "", header])
        for line in lines
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(
        [""] * rng.choice([0, 0, 2]) + [header, *lines]
    ) + rng.choice([line_ending, ""])
    return {
        "file_path": f"{rng.choice([''] * 15 + ['backup/'])}{folder}/{subfolder}/{name_template.format(file_index)}",
        "file_text": rng.choice(["", "\ufeff"]) + (text if rng.random() < 0.9 else ""),
        "delivered_at": datetime(2025, 1, rng.randrange(1, 5)),
    }


def _random_catalog_file(rng: Random, file_index: int, systems: list[dict]) -> dict:
    columns = "system_id,System_Public_Name,site_location,dc_capacity_kW,first_timestamp,years,qa_note".split(
        ","
    )
    rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerows([[]] * rng.randrange(2) + [columns])
    for base_system in rng.sample(systems, 5):
        overrides = rng.choice(
            [{}] * 6
            + [{"system_id": value} for value in (200 + file_index, "pending", "1.0")]
            + [
                {"first_timestamp": value}
                for value in (
                    "2024-03-10 02:30:00",
                    "2023-02-29 00:00:00",
                    "2024-03-10",
                )
            ]
            + [
                {"dc_capacity_kw": "about 5"},
                {"years": "2.5"},
                {"site_location": " A "},
            ]
        )
        record = base_system | {"qa_note": 'first line\n"second", line\\'} | overrides
        writer.writerows(
            [[record.get(column.lower()) for column in columns]] * rng.choice([1, 1, 2])
            + [[]]
        )
    return {
        "file_path": f"catalog/operator {file_index}.csv",
        "file_text": rng.choice(["", "\ufeff"]) + buffer.getvalue(),
    }
