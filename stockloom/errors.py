"""Custom exceptions raised by jobs."""


class StockloomError(Exception):
    """Base class for all exceptions in this package."""


class MissingInputError(StockloomError):
    """A required input table or column is missing."""


class AxisTooLongError(StockloomError):
    """A column has too many distinct values to pivot on."""


class OutputsFailedError(StockloomError):
    """One or more outputs of a run failed. Raised after all outputs have been attempted."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__(f"Failed outputs: {', '.join(failures)}")
        self.failures = failures
