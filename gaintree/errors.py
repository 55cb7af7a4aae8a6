"""Exceptions raised when a job cannot process its input."""


class GainTreeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InvalidDataError(GainTreeError, ValueError):
    """The input rows or settings are invalid for the requested job."""


class TreeNotFoundError(GainTreeError, LookupError):
    """The node table contains no tree with the requested name."""


class TooLargeError(GainTreeError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""
