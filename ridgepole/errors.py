"""Exceptions raised to fail a job rather than produce unreliable results."""


class RidgepoleError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingColumnsError(RidgepoleError):
    """An input is missing required columns."""


class ColumnTypeError(RidgepoleError):
    """A column does not have the required data type."""


class MissingTablesError(RidgepoleError):
    """The job's target tables are missing from the warehouse."""


class UnfinishedWriteError(RidgepoleError):
    """A view would expose a table whose rewrite by another job is in progress or was interrupted."""


class NullKeyError(RidgepoleError):
    """Rows to be written to a keyed table have nulls in their key columns."""


class EmptyInputError(RidgepoleError):
    """A job's input is missing, or has too few usable rows to fit or validate a model."""


class UnknownTargetError(RidgepoleError):
    """A target is neither the price nor a known transformation of it."""


class UnknownRunError(RidgepoleError):
    """A run is not registered or has no logged predictions."""


class NoChampionError(RidgepoleError):
    """No registered run is in production."""


class UnusableModelError(RidgepoleError):
    """A saved model is missing, incomplete or numerically invalid."""


class ExportError(RidgepoleError):
    """An export was requested with an invalid name, format or destination."""


class TooManyRowsError(RidgepoleError):
    """Metadata that is expected to be small, such as a list of dates or models, exceeds its row limit."""
