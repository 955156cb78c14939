"""Exceptions raised for invalid job input."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


class QualityError(ValueError):
    """Rows violate a data quality rule while the job is running in strict mode."""


class EmptySplitError(ValueError):
    """The training or evaluation split is empty."""


class SizeLimitError(ValueError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""
