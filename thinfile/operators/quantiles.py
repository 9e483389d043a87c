"""Exact column quantiles by iterative histogram refinement, without sorting.

The first scan builds a histogram of each column. Each further scan subdivides the bins containing a
target rank into thousands of finer bins, until those hold a single value. This converges in a few
scans on any table, shuffles only bin counts, and gives results independent of file layout.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.numbers import finite

DECILES = tuple(Fraction(step, 10) for step in range(1, 10))

# These two settings limit the number of bins a scan returns, regardless of the row count.
_BINS_PER_DOUBLING = 128
_FINE_BINS_PER_SCAN = 2**17

# The magnitude of every non-zero double exceeds two to this power.
_SMALLEST_EXPONENT = -1075


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


class OrderStatistics:
    """Order statistics for a few numeric expressions over `rows`, ignoring nulls.

    The expressions must be finite, and either all doubles or all bigints.
    """

    def __init__(self, rows: DataFrame, series: Mapping[Hashable, Column]) -> None:
        self._rows = rows
        self._series = dict(series)
        self._bins = self._count(list(series), _magnitude_bin(F.col("value")))

    @property
    def counts(self) -> dict[Hashable, int]:
        """The number of non-null values in each series."""
        return {
            name: sum(bin_.rows for bin_ in bins) for name, bins in self._bins.items()
        }

    def values_at(
        self, ranks: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list]:
        """Return each series' values at the given 1-based ascending ranks."""
        while True:
            target_bins = {
                name: self._bins_at(name, series_ranks)
                for name, series_ranks in ranks.items()
            }
            unresolved = {
                name: sorted({bin_ for bin_ in bins if bin_.low < bin_.high})
                for name, bins in target_bins.items()
            }
            if not any(unresolved.values()):
                return {
                    name: [bin_.low for bin_ in bins]
                    for name, bins in target_bins.items()
                }
            self._subdivide({name: bins for name, bins in unresolved.items() if bins})

    def known_position(self, name: Hashable, rank: int, tolerance: int) -> int:
        """Snap `rank` to a bin endpoint within `tolerance`, if any, to avoid another scan."""
        end_ranks = [0, *accumulate(bin_.rows for bin_ in self._bins[name])]
        index = bisect_left(end_ranks, rank)
        candidates = (
            end
            for end in (end_ranks[index - 1] + 1, end_ranks[index])
            if abs(end - rank) <= tolerance
        )
        return next(candidates, rank)

    def _bins_at(self, name: Hashable, ranks: Sequence[int]) -> list[_Bin]:
        """Return each rank's bin, narrowed to one value if the rank is the bin's first or last."""
        bins, target_bins = self._bins[name], []
        end_ranks = list(accumulate(bin_.rows for bin_ in bins))
        for rank in ranks:
            index = bisect_left(end_ranks, rank)
            bin_ = bins[index]
            value = {
                end_ranks[index] - bin_.rows + 1: bin_.low,
                end_ranks[index]: bin_.high,
            }.get(rank)
            target_bins.append(bin_ if value is None else _Bin(value, value, 1))
        return target_bins

    def _subdivide(self, target_bins: Mapping[Hashable, Sequence[_Bin]]) -> None:
        max_targets = max(map(len, target_bins.values()))
        num_sub_bins = max(
            2, _FINE_BINS_PER_SCAN // sum(map(len, target_bins.values()))
        )
        lows = F.lit([[bin_.low for bin_ in bins] for bins in target_bins.values()])[
            F.col("series")
        ]
        highs = F.lit([[bin_.high for bin_ in bins] for bins in target_bins.values()])[
            F.col("series")
        ]

        def build_sub_bin_key(index: int) -> Column:
            value = F.col("value")
            low = F.get(lows, index)
            high = F.get(highs, index)
            sub_bin = F.floor((value - low) / (high - low) * num_sub_bins)
            return F.when(value.between(low, high), sub_bin * max_targets + index)

        histograms = self._count(
            list(target_bins), F.coalesce(*map(build_sub_bin_key, range(max_targets)))
        )
        for name, sub_bins in histograms.items():
            self._bins[name] = sorted(
                [*set(self._bins[name]) - set(target_bins[name]), *sub_bins]
            )

    def _count(
        self, names: Sequence[Hashable], bin_key: Column
    ) -> dict[Hashable, list[_Bin]]:
        """Build sorted histograms by `bin_key`, which groups adjacent values; skip null keys."""
        values = F.array(*(self._series[name] for name in names))
        bin_stats = (
            self._rows.select(F.posexplode(values).alias("series", "value"))
            .filter(F.col("value").isNotNull())
            .groupBy("series", bin_key.alias("bin"))
            .agg(F.min("value"), F.max("value"), F.count("*"))
        )
        histograms: dict[Hashable, list[_Bin]] = {name: [] for name in names}
        for series_index, key, *stats in bin_stats.collect():
            if key is not None:
                histograms[names[series_index]].append(_Bin(*stats))
        return {name: sorted(bins) for name, bins in histograms.items()}


def _magnitude_bin(value: Column) -> Column:
    """Return a signed log-scale bin key. Bins are about 0.5% wide, and zero has its own bin."""
    log_magnitude = F.log2(F.abs(value.cast("double"))) - _SMALLEST_EXPONENT
    return F.coalesce(
        F.floor(F.signum(value) * log_magnitude * _BINS_PER_DOUBLING), F.lit(0)
    )


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return each column's values at ranks `ceil(probability * n)` among its n finite values.

    Quantiles are never interpolated. A column without finite values gets an empty list.
    """
    return compute_approx_quantiles(
        rows, columns, probabilities, rank_error=Fraction(0)
    )


def compute_approx_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    rank_error: Fraction,
) -> dict[str, list[float]]:
    """Approximate `compute_exact_quantiles` within `rank_error * n` ranks where that saves scans.

    Unlike a sketch, this returns the same values regardless of partitioning or row order.
    """
    order_stats = OrderStatistics(
        rows, {name: finite(F.col(name).cast("double")) for name in columns}
    )
    return order_stats.values_at(
        {
            name: [
                order_stats.known_position(
                    name, math.ceil(probability * count), int(rank_error * count)
                )
                for probability in probabilities
                if count
            ]
            for name, count in order_stats.counts.items()
        }
    )
