"""Exceptions that jobs report as user-facing messages instead of Spark stack traces."""


class SunledgerError(Exception):
    """Base class for fatal job errors. The message tells the operator what to fix."""


class MissingInputError(SunledgerError, FileNotFoundError):
    """A required table or folder is missing or contains no matching files."""


class RejectedLinesError(SunledgerError, ValueError):
    """Ingestion in strict mode encountered invalid lines."""


class InvalidTermsError(SunledgerError, ValueError):
    """The contract terms are impossible to satisfy."""


class DuplicateKeyError(SunledgerError, ValueError):
    """A table contains duplicate values for a unique key."""
