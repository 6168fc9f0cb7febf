"""Exceptions raised when a job's input, model or configuration is invalid."""


class KilowatchError(Exception):
    """Base class for all kilowatch errors."""


class InputError(KilowatchError):
    """The input is missing required columns or rows."""


class TooFewRowsError(InputError):
    """There is not enough training data."""


class ModelError(KilowatchError):
    """A saved model or its cleaning parameters are incompatible with the input data."""


class NoModelError(ModelError):
    """No usable model of the requested kind has been saved."""


class SettingsError(KilowatchError):
    """The Spark session or job configuration is invalid."""
