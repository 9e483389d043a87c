"""Stratified random holdouts and folds of exact size.

Each row gets a seeded hash of its key, and the hash thresholds between splits are computed as exact
quantiles. Membership is then a plain column expression: the rows are never shuffled, and the same
keys and seed give the same splits under any file layout.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED, random_hash
from thinfile.functions.numbers import count_edges_below
from thinfile.operators.quantiles import OrderStatistics
from thinfile.schema import LABEL

HOLDOUT_FRACTION = Fraction(1, 5)

Strata = Mapping[Hashable, Column]


@dataclass(frozen=True)
class Holdout:
    """A sampled holdout: its filter predicate, and the total and held-out counts per stratum."""

    contains_row: Column
    rows: dict[Hashable, int]
    held_out: dict[Hashable, int]


class StratifiedSampler:
    """Sample rows within each stratum in the order of a seeded hash.

    `strata` maps names to a few disjoint predicates, and `key` must be a unique bigint column.
    """

    def __init__(
        self, rows: DataFrame, strata: Strata, key: str, seed: int, salt: str
    ) -> None:
        row_hash = random_hash(key, seed, salt)
        self._tickets = {
            name: F.when(predicate, row_hash) for name, predicate in strata.items()
        }
        self._order = OrderStatistics(rows, self._tickets)
        self.counts = self._order.counts

    def winners(self, quotas: Mapping[Hashable, int]) -> Column:
        """Return a non-null predicate that selects exactly each stratum's quota of rows."""
        thresholds = self._order.values_at(
            {name: [quota] for name, quota in quotas.items() if quota}
        )
        predicates = (
            self._tickets[name] <= threshold
            for name, (threshold,) in thresholds.items()
        )
        return F.coalesce(*predicates, F.lit(False))

    def folds(self, count: int) -> Column:
        """Return a 1-based fold number; within a stratum, fold sizes differ by at most one."""
        end_ranks = {
            name: [
                math.ceil(Fraction(fold * size, count))
                for fold in range(1, count)
                if size
            ]
            for name, size in self.counts.items()
        }
        edges = self._order.values_at(end_ranks)
        return (
            F.coalesce(
                *(count_edges_below(self._tickets[name], edges[name]) for name in edges)
            )
            + 1
        )


def build_label_strata() -> Strata:
    """Build one stratum per label to preserve the ratio of defaulted to repaid rows."""
    return {label: F.col(LABEL) == label for label in (0, 1)}


def sample_holdout(
    rows: DataFrame,
    strata: Strata,
    *,
    key: str = "applicant_id",
    share: Fraction = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Holdout:
    """Hold out `ceil(share * n)` of the n rows in the strata, in proportion to stratum size."""
    sampler = StratifiedSampler(rows, strata, key, seed, "holdout")
    quotas = allocate_proportionally(
        math.ceil(share * sum(sampler.counts.values())), sampler.counts
    )
    return Holdout(sampler.winners(quotas), sampler.counts, quotas)


def allocate_proportionally(
    sample_size: int, sizes: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Split `sample_size` in proportion to `sizes` by largest remainder; earlier keys win ties."""
    total = sum(sizes.values()) or 1
    quotas = {name: sample_size * size // total for name, size in sizes.items()}
    by_remainder = sorted(sizes, key=lambda name: -(sample_size * sizes[name] % total))
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas
