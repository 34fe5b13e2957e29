"""Join helpers: broadcast a join side only after measuring its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, row_bytes: Column, limit_bytes: int) -> DataFrame:
    """``broadcast(side)`` when its estimated size is within the limit, else ``side``.

    ``row_bytes`` estimates the in-memory size of one row. The estimate costs
    one aggregation over ``side``, which is meant for small configuration-like
    tables (rules, file lists). Beyond the limit the side is returned as is and
    Spark plans a shuffle join; adaptive execution can still pick a broadcast
    at run time when the real size turns out small.
    """
    size = side.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]
    return F.broadcast(side) if size <= limit_bytes else side
