"""Intermediate tables and model files in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tablelens.sources.writers import output_folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of ``name`` under the session's checkpoint folder, which all executors reach."""
    return output_folder(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps survive a lost executor."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """:func:`stored`, after which Spark deletes the shuffle files of all jobs that nothing refers to any more.

    Spark finds these only when the driver's memory is cleaned up, which can
    come hours after a large shuffle; until then they fill the executors' disks.
    """
    written = stored(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return written


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_bytes(uri: str, *parts: object) -> None:
    """Write one file so that it appears whole or not at all, also when two attempts write it."""
    fs, path = _open(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    own = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(own) as out:
        for part in parts:
            out.write(memoryview(part).cast("B"))
    try:
        fs.move(own, path)
    except OSError:  # some stores don't replace what another attempt has written
        if fs.get_file_info(path).type != pafs.FileType.File:
            raise
        fs.delete_file(own)


def local_file(uri: str) -> tuple[str, bool]:
    """A path on this machine with the content of ``uri``; True if it is a copy to unlink after mapping."""
    fs, path = _open(uri)
    if isinstance(fs, pafs.LocalFileSystem):
        return path, False
    handle, copy = tempfile.mkstemp()
    with fs.open_input_stream(path) as source, os.fdopen(handle, "wb") as out:
        while block := source.read(1 << 22):
            out.write(block)
    return copy, True
