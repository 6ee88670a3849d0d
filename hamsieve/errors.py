"""Application-level exceptions, as distinct from Spark or cluster failures."""


class HamsieveError(Exception):
    """Base class for all exceptions raised by this library."""


class ConfigError(HamsieveError, ValueError):
    """A setting is missing, unknown or out of range."""


class DataError(HamsieveError, ValueError):
    """The input data is invalid: it is empty, or is missing columns or a label class."""


class MissingInputError(HamsieveError, FileNotFoundError):
    """A required table, matrix or model is missing or only partially written."""


class NotFittedError(HamsieveError, RuntimeError):
    """Fitted state was accessed before fitting."""


class StageError(HamsieveError, RuntimeError):
    """A stage finished without producing any usable output."""
