"""Exceptions for expected job failures (not bugs), reported as one-line messages."""


class TermwiseError(Exception):
    """Base class for errors caused by a job's inputs or configuration."""


class MissingInputError(TermwiseError):
    """A required table or column is missing."""


class NoModelError(TermwiseError):
    """No saved model of the requested type exists."""


class QualityGateError(TermwiseError):
    """Data-quality checks failed, so downstream stages must not run."""


class TrainingError(TermwiseError):
    """The requested model cannot be fitted on the labelled data."""


class TooLargeError(TermwiseError):
    """An object that must be small, such as a calendar or a model, exceeds its size limit."""
