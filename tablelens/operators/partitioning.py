"""Sizing helpers for range-partitioned plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_PARTITIONS = 200


def range_partitions(spark: SparkSession, requested: int | None = None) -> int:
    """Number of range partitions for distributed ranking.

    Defaults to ``spark.sql.shuffle.partitions``, which a cluster sizes to its
    data volume, so range partitions grow with the data rather than being a
    fixed constant. Falls back to 200 when the setting is not a number.
    """
    if requested:
        return int(requested)
    value = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_PARTITIONS))
    try:
        return max(1, int(value))
    except ValueError:
        return DEFAULT_PARTITIONS


def materialize(df: DataFrame, name: str = "ranked") -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Used where a plan reads one physically partitioned table in two branches
    (partition totals and the rows themselves) and derives values from the
    physical partition: both branches must see exactly the same rows per
    partition, which independent re-planning (each branch sampling its own
    range bounds) would not guarantee. The partition-derived columns are
    stored, so the copy is self-describing, costs one write, and survives the
    loss of the executors that computed it.
    """
    from tablelens.sources.writers import output_folder

    path = output_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
