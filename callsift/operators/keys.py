"""Surrogate keys: unique integers 1..n that continue across daily loads, without a global sort.

Rows are numbered where they already are.  Each partition is sorted locally by load, then every
row's position within its partition is known from `monotonically_increasing_id`.  A small table of
row counts per (load, partition) gives each block its starting offset, so keys are dense, loads are
keyed in order, and no task ever holds more than one input partition.  The numbered frame is
checkpointed first, so the counts and the numbering see the same rows even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.session import cut_lineage

# monotonically_increasing_id keeps the partition index in the upper 31 bits and the row's
# position within the partition in the lower 33 bits.
_ROW_BITS = 33


def _position_in_partition(id_col: Column) -> Column:
    return id_col.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def surrogate_keys(df: DataFrame, load: Column | str, key: str = "cdr_id", start: Column | int = 0) -> DataFrame:
    """Add `key`: dense integers `start + 1 ..`, every key of a load above all keys of earlier
    loads (ordered by `load`).  Which row of a load gets which of its keys is not specified."""
    load_col = F.col(load) if isinstance(load, str) else load
    staged = df.withColumn("_load", load_col).withColumn("_part", F.spark_partition_id())
    staged = staged.withColumn("_seq", F.monotonically_increasing_id())
    ordered = staged.sortWithinPartitions("_load", "_seq").withColumn(
        "_pos", _position_in_partition(F.monotonically_increasing_id())
    )
    numbered = cut_lineage(ordered)
    blocks = numbered.groupBy("_load", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    running = Window.orderBy(F.col("_load").asc_nulls_first(), "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    base = F.lit(start) if isinstance(start, int) else start
    offsets = offsets.select(F.col("_load").alias("_o_load"), F.col("_part").alias("_o_part"), "_offset", "_first")
    match = F.col("_load").eqNullSafe(F.col("_o_load")) & (F.col("_part") == F.col("_o_part"))
    keyed = numbered.join(offsets, match, "inner").drop("_o_load", "_o_part")
    value = base + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return keyed.withColumn(key, value.cast("bigint")).drop("_load", "_part", "_seq", "_pos", "_offset", "_first")
