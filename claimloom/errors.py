"""Exceptions that abort a job."""


class DataQualityError(Exception):
    """Raised when a blocking data quality check fails."""
