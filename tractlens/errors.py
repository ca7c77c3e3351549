"""Exceptions raised when a job cannot produce a result from its input."""


class TractlensError(Exception):
    """Base class for all tractlens errors."""


class SourceError(TractlensError):
    """An input is missing or does not have the declared columns."""


class PublishError(TractlensError):
    """An output could not be published."""


class ConflictError(PublishError):
    """A concurrent run published to the same location."""


class ConstraintError(TractlensError):
    """A warehouse violates its declared constraints and was not published."""


class FitError(TractlensError, ValueError):
    """A model cannot be fitted to the training data."""


class SingleClassError(FitError):
    """A classifier's training data contains only one class."""
