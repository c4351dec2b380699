"""Exceptions with actionable, user-facing messages."""


class HotfireError(Exception):
    """Base class for errors raised by this package."""


class MissingOutputError(HotfireError):
    """A required output of an upstream job is missing."""


class EmptySplitError(HotfireError):
    """The train or test split has no feature rows."""


class TooManyRowsError(HotfireError):
    """A table expected to be small, such as a model's terms, exceeds its row limit."""


class CheckpointMismatchError(HotfireError):
    """A stream's output table exists without its checkpoint, or vice versa."""
