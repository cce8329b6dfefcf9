"""Heavy hitters: values holding at least a given share of all rows, with exact counts.

Counting every value exactly would shuffle one partial count per distinct value and task, close
to the whole column when most values are rare.  Instead each partition keeps a Misra-Gries
summary of at most `k` counters (Arrow batches, one column, in `mapInPandas`).  A value missing
from a partition's summary holds at most n/(k+1) of that partition's n rows, and a kept counter
undercounts by at most as much, so summed over partitions every value's true count is at most its
summed counters plus N/(k+1).  With k = ceil(2/share), only values whose summed counters reach
share·N − N/(k+1) can qualify.  There are at most 2/share of them, since the counters sum to at
most N.  Those few candidates are then counted exactly with an `isin` filter, which reaches the
scan.  Only the summaries (at most k rows per partition) are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A partition's running counters are reduced once they hold this many times `k` values.
REDUCE_FACTOR = 50


def counters_for(share: float) -> int:
    """Counters per partition summary so that a summary's error stays within half of `share`."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be in (0, 1], got {share}")
    return math.ceil(2 / share)


def _summaries(column: str, k: int):
    """The per-partition summary function.  It refers to nothing but pandas and its own closure,
    so it is shipped to the Python workers by value and needs no install of this package there."""
    reduce_at = REDUCE_FACTOR * k

    def reduced(counts: pd.Series) -> pd.Series:
        # One Misra-Gries step: subtract the (k+1)-th largest counter from all, keep the positive.
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[column]
            rows += len(values)
            counts = pd.concat([counts, values.dropna().value_counts()]).groupby(level=0).sum()
            if len(counts) > reduce_at:
                counts = reduced(counts)
        counts = reduced(counts)
        yield pd.DataFrame({column: counts.index.astype(object), "counter": counts.to_numpy(dtype="int64"), "rows": 0})
        # One row per partition carries its row count (NULL values included) under a NULL value.
        yield pd.DataFrame({column: [None], "counter": [0], "rows": [rows]})

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, count_name: str = "rows") -> DataFrame:
    """Values of string `column` (NULL is no value) holding at least `share` of all rows of `df`,
    each with its exact row count."""
    k = counters_for(share)
    schema = f"{column} string, counter bigint, rows bigint"
    summaries = df.select(F.col(column).cast("string").alias(column)).mapInPandas(_summaries(column, k), schema)
    summaries = summaries.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = summaries.agg(F.sum("rows")).collect()[0][0] or 0
        floor = share * total - total / (k + 1)
        merged = summaries.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("counter").alias("counter"))
        # At most 2/share rows reach the driver (see the module notes).
        candidates = [r[0] for r in merged.where(F.col("counter") >= F.lit(floor)).select(column).collect()]
    finally:
        summaries.unpersist()
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{column} string, {count_name} bigint")
    return (
        df.where(F.col(column).cast("string").isin(candidates))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= F.lit(share * total))
    )
