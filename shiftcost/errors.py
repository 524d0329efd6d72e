"""Errors caused by invalid input or requests, as opposed to cluster failures."""


class InputError(ValueError):
    """Base class for non-retryable errors."""


class SchemaError(InputError):
    """A declared column is missing from a table or has the wrong type."""


class RunDateError(InputError):
    """A run date is malformed, or a date range ends before it starts."""


class MalformedRecordError(InputError):
    """A job in strict mode found a malformed record that it would otherwise tolerate."""


class MissingInputError(InputError):
    """A required table, folder, store or model does not exist."""
