"""Top-1 per key as an aggregation.

Picking one row per key is written as ``min_by``/``max_by`` over an explicit
ordering struct rather than a ranking window: it aggregates partially before
the shuffle, so a key holding a large share of the rows never lands in one
task, and the chosen row is fully determined by the ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordering(cols, nulls_last: bool = True) -> Column:
    """Struct that sorts rows by ``cols`` in order; nulls after (or before) every value in each column."""
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        flag = F.isnull(c) if nulls_last else F.isnotnull(c)
        fields += [flag.alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys, order, latest: bool = False, nulls_last: bool = True) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (the greatest if ``latest``).

    ``nulls_last`` ranks nulls behind every value in the chosen direction. The other columns of the chosen row are kept together, so they all come
    from one input row.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in keys])
    pick = F.max_by if latest else F.min_by
    # For the greatest row, "nulls last" means nulls must compare lowest.
    nulls_high = nulls_last != latest
    chosen = df.groupBy(*keys).agg(pick(payload, ordering(order, nulls_high)).alias("_row"))
    return chosen.select(*keys, "_row.*").select(*df.columns)
