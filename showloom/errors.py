"""Exceptions that abort a job."""


class CatalogError(Exception):
    """Base class for this library's exceptions."""


class MissingNamespaceError(CatalogError):
    """The namespace that a job should write to does not exist."""


class LandingError(CatalogError):
    """Raised when a landing directory is missing or empty, or a file is rejected in strict mode."""


class DataQualityError(CatalogError):
    """Raised when a table is missing columns or rows, or contains invalid values in strict mode."""
