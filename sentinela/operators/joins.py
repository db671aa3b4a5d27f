"""Join keys that keep rows without a key from meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_key(key: Column, *others: str | Column) -> Column:
    """A second equality key for an outer join on ``key``.

    Rows with a key get the key's hash, so that both sides still agree.  Rows
    without one match nothing anyway; they get a hash of ``others`` and so
    spread over all tasks.  Both sides must pass ``key`` with one type.
    """
    return F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*others) if others else F.lit(0))
