"""Exceptions shared across the package."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit, rather than returning an unconverged model."""


class TooManyColumnsError(ValueError):
    """Raised when a wide table would exceed the column limit, rather than silently dropping columns."""
