"""Business constants: labels, thresholds, penalties and standard contract terms."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from sunledger.errors import InvalidTermsError

# System status for a single reading.
ONLINE = "online"
OFFLINE = "offline"

# Monthly compliance statuses, from best to worst.
COMPLIANT = "COMPLIANT"
AT_RISK = "AT_RISK"
BREACH = "BREACH"
VERDICTS = (COMPLIANT, AT_RISK, BREACH)

# Ticket severities, categories and statuses assigned by the service desk.
SEVERITIES = ("P1", "P2", "P3")
CATEGORIES = (
    "inverter_fault",
    "communication_loss",
    "degraded_output",
    "sensor_error",
    "grid_fault",
)
OPEN = "open"
RESOLVED = "resolved"

# Sentinel that loggers report for a missing power value.
POWER_SENTINEL = -9999.0

# Irradiance in W/m²: the level at which panels are rated, the minimum for a meaningful
# conversion ratio, and the maximum valid sensor value.
RATED_IRRADIANCE = 1000.0
MIN_USABLE_IRRADIANCE = 50.0
MAX_PLAUSIBLE_IRRADIANCE = 1500.0

# Temperatures in °C: the level at which panels are rated, the valid sensor range, and the
# defaults used when sensors are missing.
RATED_TEMPERATURE = 25.0
PLAUSIBLE_TEMPERATURES = (-60.0, 110.0)
TYPICAL_AIR_TEMPERATURE = 15.0
PANEL_WARMING_AT_RATED_IRRADIANCE = 30.0


@dataclass(frozen=True)
class CompliancePolicy:
    """Parameters for monthly metrics, compliance thresholds and risk scoring."""

    readings_per_hour: float = 4.0
    uptime_margin: float = 0.02
    energy_headroom: float = 1.05
    tolerated_breach_rate: float = 0.2
    full_score: int = 100
    breach_penalty: int = 30
    at_risk_penalty: int = 15
    ticket_penalty: int = 10


@dataclass(frozen=True)
class StandardTerms:
    """Default contract terms for a system without a negotiated contract."""

    uptime_sla: float = 0.97
    effective_date: date = date(2015, 1, 1)
    expiry_date: date = date(2025, 12, 31)
    id_prefix: str = "CONTRACT-"
    monthly_kwh_per_kw: float = 80.0
    large_above_kw: float = 50.0
    large_response_hrs: int = 4
    large_resolution_hrs: int = 24
    small_response_hrs: int = 8
    small_resolution_hrs: int = 48

    def __post_init__(self) -> None:
        if not 0 <= self.uptime_sla <= 1:
            raise InvalidTermsError(
                f"uptime_sla is a fraction of 1, got {self.uptime_sla}"
            )
        if self.expiry_date < self.effective_date:
            raise InvalidTermsError(
                f"the term ends ({self.expiry_date}) before it starts ({self.effective_date})"
            )


DEFAULT_POLICY = CompliancePolicy()
DEFAULT_TERMS = StandardTerms()
