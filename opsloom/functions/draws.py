"""Deterministic random values derived from a row's key and a seed.

``F.rand(seed)`` depends on partitioning and row order, so a task retry or rerun can produce different
values. Hashing the key makes them reproducible across attempts, cluster sizes and file layouts.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    cos,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    regexp_replace,
    shiftrightunsigned,
    size,
    sqrt,
    to_json,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
MAX_RANDOM_KEY = 2**63 - 1
MAX_BERNOULLI_TRIALS = 64


def _to_unit_interval(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / 2**53


class KeyedRandom:
    """Deterministic random value generator for rows identified by ``keys``.

    Every method takes a ``salt``. Draws with different salts are independent, and repeating a call
    with the same salt returns the same value.
    """

    def __init__(self, *keys: str, seed: int = DEFAULT_SEED):
        self._keys = [col(key) for key in keys]
        self._seed = seed

    def _hash(self, salt: str) -> Column:
        # xxhash64 skips nulls, so without the markers (null, 'a') and ('a', null) would collide.
        null_markers = [key.isNull() for key in self._keys]
        return xxhash64(lit(f"{self._seed}:{salt}"), *null_markers, *self._keys)

    def ticket(self, salt: str) -> Column:
        """Return a random integer sort key from 0 to ``MAX_RANDOM_KEY``."""
        return shiftrightunsigned(self._hash(salt), 1)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        return shiftrightunsigned(self._hash(salt), 11) * ((high - low) / 2**53) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability (a Bernoulli trial)."""
        return self.uniform(salt) < probability

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return floor(self.uniform(salt) * (high - low + 1)) + low

    def normal(self, salt: str, mean: float = 0.0, stddev: float = 1.0) -> Column:
        """Sample a normally distributed double using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{salt}:radius")))
        return (
            radius * cos(self.uniform(f"{salt}:angle", high=math.tau)) * stddev + mean
        )

    def binomial(
        self, salt: str, trials: Column, probability: Column | float
    ) -> Column:
        """Sample a binomial count, using a normal approximation for trials beyond ``MAX_BERNOULLI_TRIALS``."""
        n_exact = least(trials, lit(MAX_BERNOULLI_TRIALS)).cast("int")
        seeds = array_repeat(self._hash(salt), n_exact)
        successes = F.filter(
            seeds,
            lambda seed, trial: _to_unit_interval(xxhash64(seed, trial)) < probability,
        )
        n_approx = trials - n_exact
        approx = F.round(
            n_approx * probability
            + self.normal(salt) * sqrt(n_approx * probability * (1 - probability))
        )
        return size(successes) + least(
            greatest(approx.cast("bigint"), lit(0)), n_approx
        )

    def category(self, salt: str, weights: Mapping[str, float]) -> Column:
        """Sample a category with probability proportional to its weight. Never returns null."""
        if any(weight < 0 for weight in weights.values()) or not any(weights.values()):
            raise ValueError(
                f"Weights must not be negative and one must be positive, got {dict(weights)}"
            )
        positive_weights = {
            name: weight for name, weight in weights.items() if weight > 0
        }
        *others, last = positive_weights
        sample = self.uniform(salt, high=sum(positive_weights.values()))
        upper_bounds = accumulate(positive_weights.values())
        return coalesce(
            *(when(sample < bound, name) for name, bound in zip(others, upper_bounds)),
            lit(last),
        )

    def uuid(self, salt: str) -> Column:
        """Return a lowercase 128-bit id in the 8-4-4-4-12 UUID format."""
        keys_json = to_json(array(*(key.cast("string") for key in self._keys)))
        digest = md5(concat(lit(f"{self._seed}:{salt}"), keys_json))
        return regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        )
