"""Exceptions and validation for invalid parameters, input and persisted state."""


class MalformedEdgeFile(ValueError):
    """An edge file contains a line that is not a pair of 64-bit integers."""


class SettingsMismatch(ValueError):
    """Two sketches, or a job and its persisted state, were created with different parameters."""


class BatchOutOfOrder(ValueError):
    """A stream batch arrived after one with a higher batch number."""


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, got {value!r}"
            )
