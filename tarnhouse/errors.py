"""Data validation errors raised by the jobs."""


class LoadCheckError(RuntimeError):
    """Raised when a job's stored output does not reconcile with its input."""
