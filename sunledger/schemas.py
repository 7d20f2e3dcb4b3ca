"""Schemas of the stored tables. All timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

MONTH_KEY = ["system_id", "year", "month"]
READING_KEY = ["system_id", "measured_on"]
SENSORS = [
    "ac_power",
    "poa_irradiance",
    "inverter_error_code",
    "module_temp",
    "ambient_temp",
]


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENTS = build_schema(
    system_id=LONG,
    measured_on=TIMESTAMP,
    ac_power=DOUBLE,
    poa_irradiance=DOUBLE,
    inverter_error_code=DOUBLE,
    has_error_code=BOOLEAN,
    module_temp=DOUBLE,
    ambient_temp=DOUBLE,
)

TELEMETRY = build_schema(MEASUREMENTS, received_at=TIMESTAMP)

# Undeclared sensors are stored in a map column: their names are not known in advance, may differ
# only in case, and would otherwise widen the table with every new logger model.
READINGS = build_schema(TELEMETRY, status=STRING, other_sensors=MapType(STRING, STRING))

REJECTED_LINES = build_schema(
    file_path=STRING, line_no=LONG, line_text=STRING, reason=STRING
)

QUARANTINED_VALUES = build_schema(
    system_id=LONG, measured_on=TIMESTAMP, sensor=STRING, value=DOUBLE, reason=STRING
)

CATALOG_FILES = build_schema(file_path=STRING, file_text=STRING)

TELEMETRY_FILES = build_schema(CATALOG_FILES, delivered_at=TIMESTAMP)

SYSTEMS = build_schema(
    system_id=LONG,
    system_public_name=STRING,
    site_location=STRING,
    dc_capacity_kw=DOUBLE,
    first_timestamp=TIMESTAMP,
    last_timestamp=TIMESTAMP,
    years=DOUBLE,
    qa_status=STRING,
)

CATALOG_RECORDS = build_schema(file_path=STRING, **dict.fromkeys(SYSTEMS.names, STRING))

CONTRACTS = build_schema(
    contract_id=STRING,
    system_id=LONG,
    effective_date=TIMESTAMP,
    expiry_date=TIMESTAMP,
    uptime_sla_pct=DOUBLE,
    min_monthly_kwh=DOUBLE,
    response_time_hrs=LONG,
    resolution_time_hrs=LONG,
)

INCIDENTS = build_schema(
    ticket_id=STRING,
    system_id=LONG,
    created_at=TIMESTAMP,
    responded_at=TIMESTAMP,
    resolved_at=TIMESTAMP,
    severity=STRING,
    category=STRING,
    status=STRING,
)

INCIDENT_UPDATES = build_schema(
    build_schema(update_id=LONG, updated_at=TIMESTAMP), INCIDENTS
)

SYSTEM_MONTH = build_schema(system_id=LONG, year=INT, month=INT)

_VERDICT_COLUMNS = build_schema(
    uptime_pct=DOUBLE,
    uptime_status=STRING,
    energy_actual_kwh=DOUBLE,
    energy_expected_kwh=DOUBLE,
    energy_status=STRING,
    overall_status=STRING,
)

_TICKET_COLUMNS = build_schema(
    total_incidents=LONG,
    open_incidents=LONG,
    response_breach_rate=DOUBLE,
    resolution_breach_rate=DOUBLE,
)

COMPLIANCE_SUMMARY = build_schema(SYSTEM_MONTH, _VERDICT_COLUMNS)

TICKET_METRICS = build_schema(SYSTEM_MONTH, _TICKET_COLUMNS)

COMPLIANCE_REPORT = build_schema(
    SYSTEM_MONTH,
    build_schema(system_name=STRING, site_location=STRING, dc_capacity_kw=DOUBLE),
    _VERDICT_COLUMNS,
    build_schema(
        uptime_sla_pct=DOUBLE, response_time_hrs=LONG, resolution_time_hrs=LONG
    ),
    _TICKET_COLUMNS,
    fleet_risk_score=INT,
)
