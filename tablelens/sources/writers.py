"""Sinks: where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when the session names none (a local run or a
test) do we create a private scratch folder and register it as the
checkpoint folder, so every later job in the session uses the same place.
Every run writes into a fresh, uniquely named sub-folder, so nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally if unset.

    A machine-local scratch folder is only created in local mode, where the
    driver and the executors share one machine; on a cluster the session must
    name a folder every executor can reach.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="tablelens-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table.

    Reading the result back cuts the lineage: later steps start from the
    stored files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV that :func:`tablelens.sources.read_csv` reads back unchanged.

    Header line, commas, fields quoted only when needed with quotes doubled
    inside them, NULL as an empty unquoted field, and leading or trailing
    spaces kept (Spark trims them on write unless told otherwise).
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
