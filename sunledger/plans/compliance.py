"""Monthly compliance report covering each system's uptime, energy production and ticket SLAs.

Readings and tickets are each aggregated to one row per system and month before the report joins,
so the readings are scanned once and only partial aggregates are shuffled. Each system has at most
one contract, and contract dates are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from sunledger.functions.clock import month_start, year_and_month
from sunledger.functions.numeric import fraction_where
from sunledger.functions.readings import is_online, nominal_kwh
from sunledger.functions.tickets import SLA_OBLIGATIONS, is_open
from sunledger.functions.verdicts import (
    energy_status,
    overall_status,
    risk_score,
    uptime_status,
)
from sunledger.operators.lookup import skew_safe_join
from sunledger.policy import DEFAULT_POLICY, CompliancePolicy
from sunledger.schemas import COMPLIANCE_REPORT, COMPLIANCE_SUMMARY, MONTH_KEY


def monthly_performance(
    readings: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute energy, mean irradiance and uptime for each system and calendar month that has readings.

    Readings are not deduplicated, and gaps do not reduce uptime. A month with no non-null
    power values has null energy, not 0.
    """
    return (
        readings.groupBy("system_id", month_start("measured_on").alias("period"))
        .agg(
            F.sum(nominal_kwh(policy=policy)).alias("total_ac_energy_kwh"),
            avg("poa_irradiance").alias("avg_irradiance"),
            count("*").alias("total_intervals"),
            count_if(is_online()).alias("online_intervals"),
        )
        .select(
            "system_id",
            *year_and_month("period"),
            "total_ac_energy_kwh",
            "avg_irradiance",
            "total_intervals",
            "online_intervals",
            (col("online_intervals") / col("total_intervals")).alias("uptime_pct"),
        )
    )


def compliance_summary(
    monthly: DataFrame, contracts: DataFrame, policy: CompliancePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the uptime, energy and overall status for each ``monthly_performance`` row that has a contract."""
    return _evaluate_monthly_compliance(monthly, contracts, policy).select(
        *COMPLIANCE_SUMMARY.names
    )


def with_time_limits(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the hours allowed for each SLA obligation to the tickets, dropping those without a contract."""
    return skew_safe_join(
        incidents,
        contracts.select("system_id", *[sla.allowed_hours for sla in SLA_OBLIGATIONS]),
    )


def ticket_breach_flags(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each ticket's response and resolution deadlines and the breach flags behind the monthly rates."""
    return with_time_limits(incidents, contracts).select(
        "ticket_id",
        "system_id",
        *year_and_month("created_at"),
        *[sla.due_at().alias(f"{sla.name}_due_at") for sla in SLA_OBLIGATIONS],
        *[sla.breached().alias(f"{sla.name}_breached") for sla in SLA_OBLIGATIONS],
    )


def ticket_metrics(incidents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute ticket counts and response and resolution breach rates per system and creation month.

    Tickets still awaiting a response or resolution are not breaches, but count in the denominator.
    """
    return (
        with_time_limits(incidents, contracts)
        .groupBy("system_id", *year_and_month("created_at"))
        .agg(
            count("*").alias("total_incidents"),
            count_if(is_open()).alias("open_incidents"),
            *[
                fraction_where(sla.breached()).alias(f"{sla.name}_breach_rate")
                for sla in SLA_OBLIGATIONS
            ],
        )
    )


def compliance_report(
    readings: DataFrame,
    systems: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one scored row per system and month with readings, for registered systems under contract."""
    return score_months(
        monthly_performance(readings, policy), systems, contracts, incidents, policy
    )


def score_months(
    monthly: DataFrame,
    systems: DataFrame,
    contracts: DataFrame,
    incidents: DataFrame,
    policy: CompliancePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the compliance report rows for the given ``monthly_performance`` rows.

    Tickets lower the score but never change a status, and produce no row for a month without readings.
    """
    system_details = systems.select(
        "system_id",
        col("system_public_name").alias("system_name"),
        "site_location",
        "dc_capacity_kw",
    )
    ticket_stats = ticket_metrics(incidents, contracts)
    return (
        _evaluate_monthly_compliance(monthly, contracts, policy)
        .join(system_details, "system_id")
        .join(ticket_stats, MONTH_KEY, "left")
        .fillna(0, [name for name in ticket_stats.columns if name not in MONTH_KEY])
        .withColumn("fleet_risk_score", risk_score(policy))
        .select(*COMPLIANCE_REPORT.names)
    )


def _evaluate_monthly_compliance(
    monthly: DataFrame, contracts: DataFrame, policy: CompliancePolicy
) -> DataFrame:
    """Join monthly performance to all contract terms and add the uptime, energy and overall status."""
    return (
        monthly.join(contracts, "system_id")
        .withColumnsRenamed(
            {
                "total_ac_energy_kwh": "energy_actual_kwh",
                "min_monthly_kwh": "energy_expected_kwh",
            }
        )
        .withColumns(
            {
                "uptime_status": uptime_status(
                    col("uptime_pct"), col("uptime_sla_pct"), policy
                ),
                "energy_status": energy_status(
                    col("energy_actual_kwh"), col("energy_expected_kwh"), policy
                ),
            }
        )
        .withColumn(
            "overall_status", overall_status(col("uptime_status"), col("energy_status"))
        )
    )
