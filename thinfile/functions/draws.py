"""Deterministic random sampling based on a seed and a row key.

Unlike `rand(seed)`, these expressions are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile.functions.numbers import count_edges_below

DEFAULT_SEED = 42


def random_hash(key: Column | str, seed: int, purpose: str) -> Column:
    """Return a seeded 64-bit hash of the key. Distinct bigint keys never collide.

    `purpose` salts the hash, so samples drawn for different purposes are independent.
    """
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), key)


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_hash(key, seed, purpose), 12) + 0.5) * 2.0**-52


def choice(key: Column | str, seed: int, purpose: str, options: Sequence) -> Column:
    """Select one of the options uniformly at random."""
    return F.get(
        F.lit(list(options)),
        F.pmod(F.hash(random_hash(key, seed, purpose)), len(options)),
    )


def standard_normals(key: Column | str, seed: int, purpose: str) -> Iterator[Column]:
    """Yield independent standard normal samples indefinitely, using the Box-Muller transform."""
    for pair_index in count():
        radius = F.sqrt(
            -2.0 * F.log(uniform(key, seed, f"{purpose} radius {pair_index}"))
        )
        angle = math.tau * uniform(key, seed, f"{purpose} angle {pair_index}")
        yield from (radius * F.cos(angle), radius * F.sin(angle))


def poisson_quantile(share: Column, mean: float) -> Column:
    """Evaluate the Poisson inverse CDF at `share`. A uniform input gives a Poisson sample."""
    truncated_support = range(int(mean + 10 * math.sqrt(mean)) + 10)
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in truncated_support
    )
    return count_edges_below(share, list(accumulate(pmf)))
