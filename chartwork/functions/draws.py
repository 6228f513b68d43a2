"""Deterministic pseudorandom values.

Each value is a hash of the seed, a tag and the row index, so it is stable across
repartitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, md5, pmod, regexp_replace, xxhash64


def seeded_uuid(seed: int, tag: str, index: Column) -> Column:
    """Generate a lowercase version 4 UUID whose random bits are derived from the seed, tag and index."""
    digest = md5(concat(lit(f"{seed}/{tag}/"), index.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )


@dataclass(frozen=True)
class SeededSampler:
    """A uniform sampler of values for one table's rows. Samples with different tags are independent."""

    seed: int
    table: str
    index: Column

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        hash_value = xxhash64(lit(f"{self.seed}/{self.table}/{tag}"), self.index)
        return pmod(hash_value, lit(high - low + 1)) + low

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        """Sample one value from ``options``."""
        return get(
            lit(list(options)), self.integer(tag, 0, len(options) - 1).cast("int")
        )
