"""Exceptions raised by cartoncast jobs."""


class CartoncastError(Exception):
    """Base class for all cartoncast exceptions."""


class DataCheckError(CartoncastError):
    """A table failed a data quality check that downstream stages depend on."""


class EmptyResultError(CartoncastError):
    """A job unexpectedly produced no rows, which indicates invalid input."""


class SchemaMismatchError(CartoncastError):
    """An input's columns or types do not match the expected schema."""


class StorageError(CartoncastError):
    """A table or the shared scratch folder cannot be used."""


class SettingsError(CartoncastError, ValueError):
    """A run was configured with invalid settings."""
