"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count ``t``. Given the
dish's parent probability ``p`` and one auxiliary gamma variable per restaurant, dishes are independent.
For a dish with ``c`` customers, ``P(t)`` is proportional to ``S(c, t) * (rate * p) ** t``, where ``S`` are
the generalized Stirling numbers (Teh, 2006). All dishes can therefore be resampled in parallel, in any task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from prefspark.llm.arrays import run_offsets

# Above this customer count, table counts are sampled from a binomial with matching mean and variance.
MAX_EXACT_CUSTOMERS = 256
_BISECTIONS = 48


@dataclass(frozen=True)
class PitmanYor:
    """The discount and strength parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive"
            )

    def own_mass(self, n_customers: np.ndarray, n_tables: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability of joining one of a dish's existing tables."""
        return n_customers - self.discount * n_tables

    def parent_mass(self, n_tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalized probability of opening a new table in a restaurant with ``n_tables`` tables."""
        return self.strength + self.discount * n_tables

    def draw_rates(
        self, n_tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary gamma variable given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + n_tables)

    def draw_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. ``rates`` is the restaurant's rate times the dish's parent probability."""
        n_tables = np.ones(len(n_customers), dtype=np.int64)
        log_stirling = self._log_stirling()
        capped_counts = np.minimum(n_customers, MAX_EXACT_CUSTOMERS + 1).astype(
            np.int16
        )
        order = np.argsort(capped_counts, kind="stable")
        for start, end in pairwise(run_offsets(capped_counts[order])):
            dishes = order[start:end]
            count = capped_counts[dishes[0]]
            if count > MAX_EXACT_CUSTOMERS:
                n_tables[dishes] += self._further_tables(
                    n_customers[dishes], rates[dishes], rng
                )
            elif count > 1:
                log_weights = log_stirling[count, 1 : count + 1, None] + np.arange(
                    count
                )[:, None] * np.log(rates[dishes])
                cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                n_tables[dishes] += (
                    cumulative < rng.random(len(dishes)) * cumulative[-1]
                ).sum(axis=0)
        return n_tables

    def _log_stirling(self) -> np.ndarray:
        log_stirling = np.full(
            (MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf
        )
        np.fill_diagonal(log_stirling, 0)
        for n in range(1, MAX_EXACT_CUSTOMERS):
            existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
                log_stirling[n, :n], existing_table_term
            )
        return log_stirling

    def _further_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count minus one, using moments from the generating function's saddle point ``1 - gap``."""
        d = self.discount
        low = -np.log(n_customers) + np.log(1 - self.discount) - 1
        high = np.zeros(len(n_customers))
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            gap, z = np.exp(mid), -np.expm1(mid)
            exceeds_count = z * (rates * gap**d + 1 - d) > gap * (n_customers - 1)
            low = np.where(exceeds_count, mid, low)
            high = np.where(exceeds_count, high, mid)
        mean = rates * -np.expm1(d * mid) / d
        covariance = rates * z * gap ** (d - 1)
        customer_variance = covariance * (1 + (1 - d) * z / gap) + (1 - d) * z / gap**2
        success_prob = np.minimum(covariance**2 / (customer_variance * mean), 1)
        trial_fraction, n_trials = np.modf(mean / success_prob)
        samples = rng.binomial(n_trials.astype(np.int64), success_prob) + rng.binomial(
            1, trial_fraction * success_prob
        )
        return np.minimum(samples, n_customers.astype(np.int64) - 1)
