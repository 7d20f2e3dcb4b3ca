"""Column expressions for monthly compliance statuses and the combined risk score."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

from sunledger.policy import (
    AT_RISK,
    BREACH,
    COMPLIANT,
    DEFAULT_POLICY,
    CompliancePolicy,
)


def _compliance_status(
    actual: Column, target: Column, at_risk_threshold: Column
) -> Column:
    """Classify a metric against its thresholds. A null metric matches neither comparison, so it is compliant."""
    return (
        when(actual < target, BREACH)
        .when(actual < at_risk_threshold, AT_RISK)
        .otherwise(COMPLIANT)
    )


def uptime_status(
    uptime: Column, target: Column, policy: CompliancePolicy = DEFAULT_POLICY
) -> Column:
    """Classify uptime against its SLA. The at-risk threshold is not capped at 1, so a 0.99 SLA is at best at risk."""
    return _compliance_status(uptime, target, target + policy.uptime_margin)


def energy_status(
    kwh: Column, minimum: Column, policy: CompliancePolicy = DEFAULT_POLICY
) -> Column:
    return _compliance_status(kwh, minimum, minimum * policy.energy_headroom)


def overall_status(*statuses: Column) -> Column:
    """Return the most severe of the given statuses."""
    return (
        when(lit(BREACH).isin(*statuses), BREACH)
        .when(lit(AT_RISK).isin(*statuses), AT_RISK)
        .otherwise(COMPLIANT)
    )


def risk_penalties(policy: CompliancePolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return a report row's score penalties for uptime, energy, response and resolution."""

    def status_penalty(status: Column) -> Column:
        return when(status == BREACH, policy.breach_penalty).when(
            status == AT_RISK, policy.at_risk_penalty
        )

    def ticket_penalty(breach_rate: Column) -> Column:
        return when(breach_rate > policy.tolerated_breach_rate, policy.ticket_penalty)

    return {
        "uptime": status_penalty(col("uptime_status")).otherwise(0),
        "energy": status_penalty(col("energy_status")).otherwise(0),
        "response": ticket_penalty(col("response_breach_rate")).otherwise(0),
        "resolution": ticket_penalty(col("resolution_breach_rate")).otherwise(0),
    }


def risk_score(policy: CompliancePolicy = DEFAULT_POLICY) -> Column:
    """Return the maximum score minus all penalties, floored at 0. Higher scores mean lower risk."""
    return greatest(policy.full_score - sum(risk_penalties(policy).values()), lit(0))
