"""Seeded hash families for 64-bit ids.

Every random choice in the library is a function of a row's values and a seed, so results do not
depend on how data is partitioned and a retried task repeats its choices. Hashes render themselves
as SQL text, which keeps them inside generated code and makes wide projections cheap to build.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from trisketch.errors import require_positive

# The modulus of the linear family, and the largest one whose products still fit 64 bits.
DEFAULT_PRIME = 8191
LARGEST_PRIME = 2**31 - 1


@dataclass(frozen=True)
class LinearHash:
    """``(a * x + b) mod prime``, the universal family of Carter and Wegman.

    Ids that are equal modulo ``prime`` collide under every member of the family, and only pairs of
    ids are independent. Use :class:`WideHash` where either matters.
    """

    a: int
    b: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        if not 2 <= self.prime <= LARGEST_PRIME or not _is_prime(self.prime):
            raise ValueError(
                f"prime must be a prime up to {LARGEST_PRIME}, got {self.prime}"
            )
        if not (1 <= self.a < self.prime and 0 <= self.b < self.prime):
            raise ValueError(f"need 1 <= a < prime and 0 <= b < prime, got {self}")

    def sql(self, column: str, buckets: int) -> str:
        """SQL for the bucket of ``column``."""
        return _linear_sql(f"{self.a}L", f"{self.b}L", self.prime, column, buckets)


@dataclass(frozen=True)
class WideHash:
    """A seeded xxHash of all 64 bits of an id."""

    seed: int

    def sql(self, column: str, buckets: int) -> str:
        """SQL for the bucket of ``column``."""
        return _wide_sql(f"{self.seed}L", column, buckets)


Hash = LinearHash | WideHash


def draw_hashes(count: int, seed: int, prime: int | None = None) -> tuple[Hash, ...]:
    """Draw ``count`` hashes from ``seed``: linear ones modulo ``prime``, else wide ones."""
    require_positive(count=count)
    rng = random.Random(seed)
    if prime is None:
        return tuple(WideHash(rng.getrandbits(63)) for _ in range(count))
    return tuple(
        LinearHash(rng.randrange(1, prime), rng.randrange(prime), prime)
        for _ in range(count)
    )


@dataclass(frozen=True)
class IndexedHash:
    """Whichever of ``hashes``, all of one family, the column ``index`` selects, counting from 0.

    Its code has the same size for any number of hashes. Written out side by side, even five of them
    can make a generated method too long for the JVM to compile, which slows a stage several times.
    """

    hashes: Sequence[Hash]
    index: str

    def sql(self, column: str, buckets: int | str) -> str:
        """SQL for the bucket of ``column``."""
        if prime := common_prime(self.hashes):
            return _linear_sql(
                self._selected("a"), self._selected("b"), prime, column, buckets
            )
        return _wide_sql(self._selected("seed"), column, buckets)

    def _selected(self, parameter: str) -> str:
        values = ", ".join(
            f"{getattr(function, parameter)}L" for function in self.hashes
        )
        return f"array({values})[{self.index}]"


def common_prime(hashes: Sequence[Hash]) -> int | None:
    """The prime of linear hashes, or ``None`` for wide ones. A mixture is refused."""
    primes = {getattr(function, "prime", None) for function in hashes}
    if len(primes) != 1:
        raise ValueError(
            "hashes that are used together must be of one family and one prime"
        )
    return primes.pop()


def hash_to_dict(function: Hash) -> dict:
    """The parameters of a hash, ready for JSON."""
    return asdict(function)


def hash_from_dict(fields: dict) -> Hash:
    """The inverse of :func:`hash_to_dict`."""
    return WideHash(**fields) if "seed" in fields else LinearHash(**fields)


def edge_hash_sql(u: str, v: str, seed: int) -> str:
    """SQL for the random number of edge ``u < v``: the first 32 bits of ``md5('seed,u,v')``.

    MD5 is slower than xxHash, but any other system can reproduce a split made with it.
    """
    return f"bigint(conv(substr(md5(concat_ws(',', {seed}, {u}, {v})), 1, 8), 16, 10))"


def _linear_sql(a: str, b: str, prime: int, column: str, buckets: int | str) -> str:
    """The id is reduced before it is multiplied, so nothing overflows."""
    return f"int(({a} * pmod({column}, {prime}) + {b}) % {prime} % {buckets})"


def _wide_sql(seed: str, column: str, buckets: int | str) -> str:
    return f"int(pmod(xxhash64({seed}, bigint({column})), {buckets}))"


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
