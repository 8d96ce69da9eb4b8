"""Gibbs sampling for a hierarchical Pitman-Yor process in Chinese restaurant form (Teh, 2006).

In the standard terminology, a context is a restaurant, a word is a dish, and an occurrence is a
customer. Each table adds one customer to the parent restaurant, whose context is one word shorter.
Predictions depend on a seating only through the table count per dish, so only that is sampled.
"""

from dataclasses import dataclass

import numpy as np

from trisketch.errors import require_positive

# Table counts for dishes with up to this many customers are sampled using precomputed Stirling
# numbers. Larger dishes use a saddle-point approximation of the same distribution.
MAX_TABULATED_CUSTOMERS = 64
_NEWTON_STEPS = 6


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler settings, with one discount and strength per context length from zero.

    The number of discounts is the n-gram order. The chain starts with one table per dish. After
    ``burn_in`` sweeps, predictive probabilities are averaged over the next ``samples`` sweeps.
    """

    discounts: tuple[float, ...] = (0.7, 0.8)
    strengths: tuple[float, ...] = (10.0, 10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        require_positive(order=self.order, burn_in=self.burn_in, samples=self.samples)
        pairs = zip(self.discounts, self.strengths, strict=True)
        if not all(0 < discount < 1 and strength > 0 for discount, strength in pairs):
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths above 0"
            )

    @property
    def order(self) -> int:
        """Number of words in the longest n-gram."""
        return len(self.discounts)

    @property
    def kept_sweeps(self) -> range:
        """Indices of the post-burn-in sweeps to average; sweep 0 is the initial state."""
        return range(self.burn_in + 1, self.burn_in + 1 + self.samples)


@dataclass(frozen=True)
class Seating:
    """Customer and table counts per dish and per restaurant, and each dish's restaurant index."""

    customers: np.ndarray
    tables: np.ndarray
    restaurant: np.ndarray
    all_customers: np.ndarray
    all_tables: np.ndarray

    def predictive(
        self, parent_probs: np.ndarray, discount: float, strength: float
    ) -> np.ndarray:
        """Return each dish's predictive probability, given its probability in the parent context."""
        weights = (strength + discount * self.all_tables)[
            self.restaurant
        ] * parent_probs  # new table
        weights += (
            -discount * self.tables + self.customers
        )  # existing tables for the dish
        weights /= (strength + self.all_customers)[self.restaurant]
        return weights


def sample_new_table_rates(
    total_tables: np.ndarray, discount: float, strength: float, random_bits: np.ndarray
) -> np.ndarray:
    """Sample each restaurant's new-table rate from a gamma distribution with mean ``strength +
    discount * total_tables``, using the Wilson-Hilferty transform. Dishes are conditionally
    independent given the rate, so even the largest restaurant can be resampled across tasks.
    """
    shape = strength / discount + total_tables
    cube_root = 1 - 1 / (9 * shape) + _normal(random_bits) / (3 * np.sqrt(shape))
    return discount * shape * np.maximum(cube_root, 0.01) ** 3


def sample_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, random_bits: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count in one block update over all its ``customers``.

    A count ``t`` has weight ``S(customers, t) * rate ** t``, where the generalized Stirling number
    ``S`` sums over all seatings at ``t`` tables. ``random_bits`` holds 64 bits per dish.
    """
    stirling = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    sizes = np.minimum(customers, MAX_TABULATED_CUSTOMERS + 1).astype(np.uint8)
    ends = np.cumsum(np.bincount(sizes, minlength=MAX_TABULATED_CUSTOMERS + 2))
    *indices_by_size, large_indices = np.split(
        np.argsort(sizes, kind="stable"), ends[:-1]
    )
    tables = np.minimum(customers, 1)
    for size, indices in enumerate(indices_by_size[2:], start=2):
        counts = np.arange(1, size + 1)[:, None]
        weights = stirling[size, counts] + counts * np.log(rates[indices])
        cumulative = np.exp(weights - weights.max(axis=0), out=weights)
        for row in range(1, size):  # several times faster than cumsum across rows
            cumulative[row] += cumulative[row - 1]
        tables[indices] = 1 + (
            cumulative < _uniform(random_bits[indices]) * cumulative[-1]
        ).sum(axis=0)
    tables[large_indices] = _sample_many_tables(
        customers[large_indices],
        rates[large_indices],
        discount,
        random_bits[large_indices],
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of ``log S(customers, tables)`` up to ``max_customers``."""
    lookup = np.full((max_customers + 1, max_customers + 1), -np.inf)
    lookup[1, 1] = 0
    for n in range(1, max_customers):
        table_counts = slice(1, n + 1)
        existing_table_term = lookup[n, table_counts] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        lookup[n + 1, 1:] = lookup[n, :-1]
        lookup[n + 1, table_counts] = np.logaddexp(
            lookup[n + 1, table_counts], existing_table_term
        )
    return lookup


def _sample_many_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, random_bits: np.ndarray
) -> np.ndarray:
    """Sample table counts by saddle-point approximation. Table sizes are exponentially tilted so
    their expected total is ``customers``. Conditional on that total, the number of tables after the
    first is approximately normal."""
    other_customers = customers - 1
    one_minus_discount = 1 - discount
    tilt = other_customers / (rates + one_minus_discount)
    for _ in range(_NEWTON_STEPS):
        tilted_rates = rates * (1 + tilt) ** -discount
        slope = 1 - discount * tilt / (1 + tilt) * tilted_rates / (
            tilted_rates + one_minus_discount
        )
        step = (
            np.log(other_customers / (tilt * (tilted_rates + one_minus_discount)))
            / slope
        )
        tilt = np.exp(
            np.minimum(
                np.log(tilt) + step, np.log(other_customers / one_minus_discount)
            )
        )
    tilted_rates = rates * (1 + tilt) ** -discount
    expected_tables = (rates - tilted_rates) / discount
    expected_customers = tilt * tilted_rates
    # Second and third cumulants of the customer count under the tilted distribution.
    size_biased_mean = 1 + one_minus_discount * tilt
    first_table_variance = one_minus_discount * tilt * (1 + tilt)
    second_cumulant = expected_customers * size_biased_mean + first_table_variance
    third_cumulant = expected_customers * (
        size_biased_mean**2 + first_table_variance
    ) + first_table_variance * (1 + 2 * tilt)
    mean = expected_tables + expected_customers * (
        third_cumulant / second_cumulant - size_biased_mean
    ) / (2 * second_cumulant)
    variance = expected_tables - expected_customers**2 / second_cumulant
    samples = np.rint(mean + np.sqrt(np.maximum(variance, 0)) * _normal(random_bits))
    return 1 + np.clip(samples, 0, other_customers).astype(np.int64)


def _uniform(random_bits: np.ndarray) -> np.ndarray:
    return ((random_bits >> 32) + 0.5) / 2**32


def _normal(random_bits: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_uniform(random_bits))) * np.cos(
        2 * np.pi * _uniform(random_bits << 32)
    )
