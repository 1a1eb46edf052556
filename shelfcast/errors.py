"""Exception types that callers may want to handle separately."""


class SchemaError(ValueError):
    """A table is missing a column, or a column's type does not match the declared schema."""


class NotFittedError(RuntimeError):
    """An encoder or forecaster was used before it was fitted or loaded."""


class ArtifactError(FileNotFoundError):
    """A saved model or run does not exist or was only partially written."""
