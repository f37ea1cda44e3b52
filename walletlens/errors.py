"""Custom exceptions raised by the jobs."""


class WalletLensError(Exception):
    """Base class of every error raised by this library."""


class InputError(WalletLensError):
    """Raised when a required file, column or setting is missing."""


class DataQualityError(WalletLensError):
    """Raised when the data fails a blocking data quality check."""
