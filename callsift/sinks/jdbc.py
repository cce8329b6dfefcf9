"""Append the fact projections to tables of an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsift.operators import facts


def append_fact_tables(
    scored: DataFrame,
    url: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append `cdr_details`, `cdr_activity` and `cdr_fraud_analysis` rows built from scored rows.

    Keys are left to the database.  `num_partitions` bounds the concurrent connections; each
    writer task sends inserts in batches of `batch_size`."""
    for table, frame in facts.project_all(scored).items():
        writer = frame.write.option("batchsize", str(batch_size))
        if num_partitions:
            writer = writer.option("numPartitions", str(num_partitions))
        writer.jdbc(url, table, mode="append", properties=properties)
