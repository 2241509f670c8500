"""Exceptions for job failures that the user can act on."""


class StarsiftError(Exception):
    """Base class for errors raised by this package."""


class InputError(StarsiftError, ValueError):
    """An input is missing, lacks a required column or has no usable data."""


class ModelError(StarsiftError, ValueError):
    """A saved model or encoder checkpoint is missing or malformed."""


class ConfigurationError(StarsiftError, RuntimeError):
    """The Spark session is missing a required setting."""


class ConvergenceError(StarsiftError, RuntimeError):
    """An iterative fit did not converge within the maximum number of iterations."""
