"""Exceptions that abort a job."""


class DataQualityError(Exception):
    """A data quality check failed. Retrying with the same data will fail again."""


class SchemaMismatchError(DataQualityError):
    """A required column is missing or has an incompatible type."""


class InvalidSamplesError(DataQualityError):
    """A delivery ingested in strict mode contains invalid values."""


class EmptyInputError(DataQualityError):
    """The input has no gradable samples. Published results are left unchanged."""


class TooFewRowsError(DataQualityError):
    """A table has fewer rows than the required minimum."""


class StoreBusyError(Exception):
    """The write was not applied because another writer is active or committed first. A later retry may succeed."""
