"""Deterministic, seeded random values.

Each value is a hash of a row's key, the seed and a salt. Unlike ``rand``, it does not depend on
partitioning, so a recomputed task produces the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

_DOUBLE_STEPS = 2**53


def _hash_mod(key: Column, seed: int, salt: str, modulus: int) -> Column:
    return pmod(xxhash64(key, lit(seed), lit(salt)), lit(modulus))


def draw_int(key: Column, seed: int, salt: str, low: int, high: int) -> Column:
    """Sample an integer between ``low`` and ``high``, inclusive."""
    return _hash_mod(key, seed, salt, high - low + 1) + low


def draw_uniform(key: Column, seed: int, salt: str, low: float, high: float) -> Column:
    """Sample a double uniformly from ``[low, high)``."""
    return (
        _hash_mod(key, seed, salt, _DOUBLE_STEPS) / _DOUBLE_STEPS * (high - low) + low
    )


def draw_choice(key: Column, seed: int, salt: str, choices: Sequence[object]) -> Column:
    """Sample one of ``choices`` with equal probability."""
    return get(lit(list(choices)), _hash_mod(key, seed, salt, len(choices)).cast("int"))


def draw_uuid(key: Column, seed: int, salt: str) -> Column:
    """Generate a deterministic string in UUID version 4 format."""
    digest = md5(concat_ws("/", key.cast("string"), lit(str(seed)), lit(salt)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
