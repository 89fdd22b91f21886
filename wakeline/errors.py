"""Exceptions that jobs raise to their callers."""


class InputError(ValueError):
    """Raised when an input or setting is missing, empty or malformed."""
