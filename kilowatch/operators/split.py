"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_FRACTION = 0.2
SEED = 42

_HASH_BUCKETS = 1_000_000


def is_held_out(
    *keys: Column | str, share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a boolean column that is true for rows in the test set.

    Rows are assigned by hashing the seed and their keys. Unlike `randomSplit`, this does not depend
    on partitioning, row order or other rows, and duplicates always end up in the same split.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS)) < round(
        share * _HASH_BUCKETS
    )
