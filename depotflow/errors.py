"""Exceptions raised by loads on invalid input in strict mode or on write conflicts."""


class RejectedRowsError(ValueError):
    """A strict load encountered invalid input. Nothing was written."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table or its input during a write. No data was lost; retry the load."""
