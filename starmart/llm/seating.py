"""Gibbs sampling for the Pitman-Yor Chinese restaurant process (Teh, 2006).

In the standard terminology, a restaurant is a context, a dish is a word, and a customer is an
occurrence. Each table contributes one customer to the parent restaurant. Predictions depend on the
seating arrangement only through the table count per dish, so that count is sampled directly, which
resamples all of the dish's customers at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sampling is exact up to this many customers per dish, and uses a saddle-point approximation above.
MAX_EXACT_CUSTOMERS = 64


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the discounted probability of joining one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability of opening a new table, i.e. the backoff weight of the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_table_weight(
        self, rng: np.random.Generator, total_tables: np.ndarray
    ) -> np.ndarray:
        """Sample a per-restaurant auxiliary variable that makes dishes conditionally independent."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, rng: np.random.Generator, customers: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sample each dish's table count ``t`` in proportion to ``S(customers, t) * weight ** t``.

        ``S`` is the generalized Stirling number, which sums over all seatings with ``t`` tables.
        ``weight`` is the restaurant's table weight times the parent's probability of the dish.
        """
        tables = np.minimum(customers, 1)
        log_weight = np.log(np.maximum(weight, np.finfo(float).tiny))
        capped_counts = np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.uint8)
        bounds = np.cumsum(
            np.bincount(capped_counts, minlength=MAX_EXACT_CUSTOMERS + 2)
        )
        _, _, *exact_groups, approx_idx = np.split(
            np.argsort(capped_counts, kind="stable"), bounds[:-1]
        )

        log_stirling = np.zeros(1)
        for n_seated, dish_idx in enumerate(exact_groups, 1):
            log_existing_table = log_stirling + np.log(
                n_seated - self.discount * np.arange(1, n_seated + 1)
            )
            log_new_table = np.append(-np.inf, log_stirling)
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), log_new_table
            )
            if len(dish_idx):
                log_mass = log_stirling[:, None] + np.outer(
                    range(n_seated + 1), log_weight[dish_idx]
                )
                cum_mass = np.exp(log_mass - log_mass.max(axis=0)).cumsum(axis=0)
                tables[dish_idx] += (
                    cum_mass < rng.random(len(dish_idx)) * cum_mass[-1]
                ).sum(axis=0)
        if len(approx_idx):
            new_table_prob = self._opening_share(
                customers[approx_idx], log_weight[approx_idx]
            )
            tables[approx_idx] += rng.binomial(
                customers[approx_idx] - 1, new_table_prob
            )
        return tables

    def _opening_share(
        self, customers: np.ndarray, log_weight: np.ndarray
    ) -> np.ndarray:
        """Estimate tables per customer at the saddle point of the generating function."""
        logit = np.zeros(len(customers))
        for _ in range(30):
            log_point = -np.logaddexp(0, -logit)
            log_complement = -np.logaddexp(0, logit)
            residual = (
                log_weight
                + log_point
                - (1 - self.discount) * log_complement
                - np.log(customers)
            )
            logit -= residual / (1 - self.discount * np.exp(log_point))
        tables = (
            -np.exp(log_weight)
            * np.expm1(self.discount * log_complement)
            / self.discount
        )
        return np.minimum(tables / customers, 1)
