"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import work_dir

BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared work folder and read it back.

    This cuts the lineage: later steps read files that survive the loss of an executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a side of narrow rows for broadcast if its counted rows stay within `limit`.

    A larger side is left to a shuffled join.  `rows` is the count where it is already known."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= limit else df


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def fold(column: str, modulus: int):
    """crc32 of the id as text modulo `modulus`: the rule that splits rows into folds."""
    return F.crc32(F.col(column).cast("string")) % modulus


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.column(0):
            numbers = np.frombuffer(row.as_py())
            total = numbers if total is None else total + numbers
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])


def sum_arrays(parts: DataFrame, size: int) -> np.ndarray:
    """Add up arrays of `size` doubles, one per task (sums binary).

    Some tasks add up groups of them first, so that the driver gets few."""
    groups = max(1, int(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    total = np.zeros(size)
    for row in parts.repartition(groups).mapInArrow(_add_up, "sums binary").toLocalIterator():
        total += np.frombuffer(row.sums)
    return total
