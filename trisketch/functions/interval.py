"""Inclusive value range for filtering items."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Interval:
    """A closed interval ``[left, right]`` of 64-bit integers."""

    left: int = -(2**63)
    right: int = 2**63 - 1

    def __post_init__(self) -> None:
        if self.left > self.right:
            raise ValueError(f"the interval [{self.left}, {self.right}] is reversed")
        if self.left < -(2**63) or self.right >= 2**63:
            raise ValueError(
                f"the ends of [{self.left}, {self.right}] must fit 64 bits"
            )

    def contains(self, column: str = "item") -> Column:
        """Return a range filter on the untransformed column to allow Parquet predicate pushdown."""
        return F.col(column).between(self.left, self.right)
