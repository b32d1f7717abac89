"""Exceptions caused by bad data. They are not retryable: the same input always fails the same way."""


class DataError(Exception):
    """Base class for errors caused by the data rather than by the cluster."""


class PayloadError(DataError):
    """Raised when a batch is empty or contains a malformed payload."""


class QualityGateError(DataError):
    """Raised when a load is empty, unusually small or stale."""


class DuplicateKeyError(DataError):
    """Raised when a source has duplicates of a key that must be unique."""
