"""Exact copies: group texts by a 128-bit hash and compare bytes inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import stored

#: ASCII white space, which does not tell two texts apart.
IGNORED = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    for character in IGNORED:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the copy of its text that stays.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. Of equal texts the longest original stays, and of
    those the smallest doc_id; repeated rows count each in ``group_size``, and
    share ``kept``. Other columns of ``docs`` are ignored. An empty table gives
    an empty result.

    Rows are grouped by hash alone, with partial sums before each shuffle.
    Only texts whose hash occurs twice are then compared byte by byte with one
    text of their group; texts that differ form groups of their own.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = docs.select(
        "doc_id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        without_white_space(F.coalesce("text", F.lit(""))).alias("body"),
    ).withColumn("hash", hashed(F.col("body").cast("binary")))
    rows = stored(texts.select("doc_id", "length", "hash", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")), "copy-hashes")

    repeated = rows.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("sample_id")).where("n > 1")
    suspects = stored(texts.join(repeated, "hash").select("hash", "doc_id", "sample_id", "body"), "copy-texts")
    samples = suspects.where(F.col("doc_id").eqNullSafe(F.col("sample_id"))).groupBy("hash").agg(F.min("body").alias("sample"))
    others = (
        suspects.join(samples, "hash")
        .where(F.col("body") != F.col("sample"))
        .select("doc_id", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), F.col("body").alias("other"))
        .distinct()
    )

    classed = rows.join(others, (rows.doc_id.eqNullSafe(others.doc_id)) & (rows.text_sha256 == others.text_sha256), "left").select(
        rows.doc_id, "length", "hash", rows.text_sha256, "other"
    )
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").alias("keep_id")))
    groups = classed.groupBy("hash", "other").agg(F.count("*").alias("group_size"), best.alias("best"))
    a, b = classed.alias("a"), groups.alias("b")
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & F.col("a.other").eqNullSafe(F.col("b.other"))).select(
        "a.doc_id",
        F.col("b.best.keep_id").alias("keep_id"),
        "b.group_size",
        F.col("a.doc_id").eqNullSafe(F.col("b.best.keep_id")).alias("kept"),
        "a.text_sha256",
    )
