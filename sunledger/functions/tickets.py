"""SLA durations and deadlines for service tickets. Response and resolution times both start at ticket creation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from sunledger.functions.clock import hours_between, add_hours
from sunledger.policy import OPEN


class SlaObligation(NamedTuple):
    """A ticket action that the contract requires the service team to complete within a given number of hours."""

    name: str
    done_at: str
    allowed_hours: str

    def hours_taken(self) -> Column:
        return hours_between("created_at", self.done_at)

    def due_at(self) -> Column:
        return add_hours("created_at", self.allowed_hours)

    def breached(self) -> Column:
        """Return true if completed strictly after the deadline. Pending obligations do not count as breaches."""
        return coalesce(col(self.done_at) > self.due_at(), lit(False))


RESPONSE_SLA = SlaObligation("response", "responded_at", "response_time_hrs")
RESOLUTION_SLA = SlaObligation("resolution", "resolved_at", "resolution_time_hrs")
SLA_OBLIGATIONS = (RESPONSE_SLA, RESOLUTION_SLA)


def is_open() -> Column:
    return col("status") == OPEN
