"""Exceptions for problems with a job's input or configuration, as opposed to bugs."""


class CohortwiseError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class MissingInputError(CohortwiseError, FileNotFoundError):
    """A required file, directory or table does not exist."""


class InvalidInputError(CohortwiseError, ValueError):
    """An input or parameter is invalid, such as a table missing a required column."""


class ConfigurationError(CohortwiseError):
    """A required setting is missing from the Spark session or environment."""


class LateFileError(CohortwiseError):
    """A stream received rows so far out of order that their state had already been evicted."""


class LoadError(CohortwiseError):
    """A database load was incomplete; the published table is unchanged."""
