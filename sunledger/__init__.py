"""Sunledger monitors service contract compliance for a fleet of solar systems using Spark."""

from sunledger.errors import MissingInputError, RejectedLinesError, SunledgerError
from sunledger.policy import CompliancePolicy, StandardTerms
from sunledger.session import build_session
from sunledger.sources.warehouse import Warehouse

__all__ = [
    "CompliancePolicy",
    "MissingInputError",
    "RejectedLinesError",
    "StandardTerms",
    "SunledgerError",
    "Warehouse",
    "build_session",
]
