"""Count sketch dimensions and hash functions, required to interpret its counters."""

import math
from dataclasses import dataclass

from trisketch.errors import require_positive
from trisketch.functions.hashing import (
    Hash,
    IndexedHash,
    common_prime,
    draw_hashes,
    hash_from_dict,
    hash_to_dict,
)


@dataclass(frozen=True)
class SketchSpec:
    """Count sketch parameters: each row has ``width`` counters, a bucket hash and a sign hash."""

    width: int
    bucket_hashes: tuple[Hash, ...]
    sign_hashes: tuple[Hash, ...]

    def __post_init__(self) -> None:
        require_positive(depth=self.depth, width=self.width)
        if len(self.sign_hashes) != self.depth:
            raise ValueError("every sketch row needs one bucket hash and one sign hash")
        common_prime((*self.bucket_hashes, *self.sign_hashes))

    @classmethod
    def seeded(
        cls, depth: int, width: int, seed: int, prime: int | None = None
    ) -> "SketchSpec":
        """Build a spec from ``seed``, using linear hashes modulo ``prime`` if set, else wide hashes."""
        require_positive(depth=depth, width=width)
        hashes = draw_hashes(2 * depth, seed, prime)
        return cls(width, hashes[0::2], hashes[1::2])

    @classmethod
    def for_error(
        cls, error: float, failure: float, max_counters: int, seed: int
    ) -> "SketchSpec":
        """Return the minimum-depth spec within ``max_counters`` whose estimation error exceeds
        ``error`` times the L2 norm of all frequencies with probability at most ``failure``.

        By Chebyshev's inequality, a row exceeds the bound with probability at most
        ``1 / (width * error**2)``. The median exceeds it only if a majority of rows do.
        """
        if not (0 < error < 1 and 0 < failure < 1):
            raise ValueError(
                f"error and failure must lie between 0 and 1, got {error}, {failure}"
            )
        for depth in range(1, 100, 2):
            majority = depth // 2 + 1
            row_failure = (failure / math.comb(depth, majority)) ** (1 / majority)
            width = math.ceil(1 / (row_failure * error**2))
            if depth * width <= max_counters:
                return cls.seeded(depth, width, seed)
        raise ValueError(f"{max_counters} counters are too few for an error of {error}")

    @classmethod
    def from_dict(cls, fields: dict) -> "SketchSpec":
        """Deserialize a spec from the output of :meth:`to_dict`."""
        buckets, signs = (
            tuple(map(hash_from_dict, fields[key])) for key in ("buckets", "signs")
        )
        return cls(fields["width"], buckets, signs)

    def to_dict(self) -> dict:
        """Return the parameters as a JSON-serializable dict."""
        return {
            "depth": self.depth,
            "width": self.width,
            "buckets": [hash_to_dict(hash_fn) for hash_fn in self.bucket_hashes],
            "signs": [hash_to_dict(hash_fn) for hash_fn in self.sign_hashes],
        }

    @property
    def depth(self) -> int:
        """The number of rows."""
        return len(self.bucket_hashes)

    @property
    def size(self) -> int:
        """The number of counters."""
        return self.depth * self.width

    @property
    def period(self) -> int | None:
        """The prime modulus of the hashes, if any. Items congruent modulo it always collide."""
        return common_prime((*self.bucket_hashes, *self.sign_hashes))

    def bucket_sql(self, row: int | str) -> str:
        """Return SQL for the bucket of column ``item`` in ``row`` (an index or a column name)."""
        return IndexedHash(self.bucket_hashes, str(row)).sql("item", self.width)

    def sign_sql(self, row: int | str) -> str:
        """Return SQL for the sign of column ``item`` in ``row``: -1 for an even hash, else +1."""
        return f"(2 * {IndexedHash(self.sign_hashes, str(row)).sql('item', 2)} - 1)"
