"""Errors that callers are expected to handle."""


class BarmillError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingColumnError(BarmillError):
    """An input is missing a column specified in the settings."""


class FileFormatError(BarmillError):
    """A file format other than ``csv`` or ``parquet`` was requested."""


class LedgerError(BarmillError):
    """A stored ledger does not have the columns required by the operation."""


class SettingsError(BarmillError):
    """A job or session setting is missing or invalid."""


class StorageError(BarmillError):
    """A write would corrupt or conflict with existing data."""


class ModelError(BarmillError):
    """A model cannot be fitted to the required quality."""
