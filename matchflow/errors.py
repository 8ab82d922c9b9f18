"""Exceptions that abort a job before it modifies any data."""


class MissingInputError(RuntimeError):
    """Raised when a job's required input is missing."""


class NoSnapshotError(MissingInputError):
    """Raised when there are no fixtures to process."""
