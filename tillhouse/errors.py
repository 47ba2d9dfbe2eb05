"""Exceptions caused by the data rather than by code or cluster failures."""


class DataError(ValueError):
    """Base class for data errors that prevent a job from continuing."""


class InvalidExportsError(DataError):
    """Raised when CSV exports violate the input contract during a strict ingest."""


class NoUsableDataError(DataError):
    """Raised when loading the input would overwrite the warehouse with an empty dataset."""


class IncompleteErasureError(DataError):
    """Raised when rows deleted from the tables remain on disk in directories from earlier runs."""


class AcceptanceCheckError(DataError):
    """Raised when a loaded warehouse fails an acceptance check."""


class RejectedRowsError(DataError):
    """Raised when purchases fail validation during a strict load."""


class ConstraintError(DataError):
    """Raised when tables about to be written violate not-null, unique or foreign key constraints."""


class DuplicateQuartilesError(DataError):
    """Raised when a measure has too few distinct values to produce unique quartile boundaries."""
