"""Passages of whole lines that occurred before: found by winnowing, extended and removed.

Lines are compared without surrounding white space. A chunk is a line and as
many lines after it as give ``CHUNK_WORDS`` words. Within every stretch of
``WINDOW_WORDS`` words, the chunk with the smallest hash is a fingerprint. Two
copies of a passage of ``CHUNK_WORDS + WINDOW_WORDS - 1`` words or more
therefore share a fingerprint at the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.storage import stored

CHUNK_WORDS = 25
WINDOW_WORDS = 25


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, and per document: the hash of each line with words, its place among all lines, and the words before it."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    words = "size(filter(split(line, '[ \\\\t\\\\x0B\\\\f\\\\r]+'), w -> w != ''))"
    return (
        docs.select("doc_id", F.posexplode(lines).alias("line_no", "line"))
        .withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c")))
        .withColumn("words", F.expr(words))
        .where("words > 0")
        .select("doc_id", "line_no", F.xxhash64("line").alias("hash"), "words")
    )


def repeated_runs(docs: DataFrame, chunk_words: int = CHUNK_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Runs of lines that stand earlier in the table: doc_id, first_line, last_line, words.

    "Earlier" is by doc_id, then by line. A run matches the first occurrence of
    one of its fingerprints and is as long as both go on alike; it has at least
    ``chunk_words`` words. Every line of a run has an equal line earlier, so
    the first occurrence of a line is never part of a run. Null and empty texts
    have no runs. Each doc_id must be unique.
    """
    by_line = Window.partitionBy("doc_id").orderBy("line_no")
    lines = _lines(docs).withColumn("before", F.sum("words").over(by_line) - F.col("words")).withColumn("at", F.row_number().over(by_line))
    by_words = Window.partitionBy("doc_id").orderBy("before")
    chunked = lines.withColumn("chunk", F.xxhash64(F.collect_list("hash").over(by_words.rangeBetween(0, chunk_words - 1)))).withColumn(
        "chunk_size", F.sum("words").over(by_words.rangeBetween(0, chunk_words - 1))
    )
    marks = F.min(F.when(F.col("chunk_size") >= chunk_words, F.struct("chunk", "at"))).over(by_words.rangeBetween(0, window_words - 1))
    per_document = stored(
        chunked.withColumn("mark", marks)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", "hash", "line_no", "before", "words"))).alias("lines"),
            F.collect_set("mark").alias("marks"),
        )
        .select(
            "doc_id", "marks", F.col("lines.hash").alias("hashes"), F.col("lines.line_no").alias("line_no"), F.col("lines.before").alias("before"), F.col("lines.words").alias("words")
        ),
        "line-fingerprints",
    )
    marks = per_document.select("doc_id", F.explode("marks").alias("mark")).select("doc_id", "mark.chunk", "mark.at")
    first = marks.groupBy("chunk").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Neighbouring fingerprints of one run lead to the same earlier passage, so each distance between two documents is kept once per side.
    links = (
        marks.join(first.drop("n"), "chunk")
        .where("doc_id != first.doc_id or at != first.at")
        .groupBy("doc_id", F.col("first.doc_id").alias("source_id"), (F.col("at") - F.col("first.at")).alias("shift"))
        .agg(F.collect_set("at").alias("ats"))
    )
    source = per_document.select(F.col("doc_id").alias("source_id"), F.col("hashes").alias("source_hashes"))
    pairs = links.join(per_document.drop("marks"), "doc_id").join(source, "source_id")
    # Lines that differ from the line ``shift`` places earlier split the document into stretches that match.
    breaks = "filter(sequence(0, size(hashes) + 1), i -> not coalesce(i > 0 and i - shift > 0 and get(hashes, i - 1) = get(source_hashes, i - shift - 1), false))"
    stretches = pairs.withColumn("breaks", F.expr(breaks)).withColumn(
        "run", F.explode(F.expr("filter(transform(breaks, (b, k) -> struct(b + 1 as low, get(breaks, k + 1) - 1 as high)), r -> r.high >= r.low)"))
    )
    return (
        stretches.where("exists(ats, a -> a between run.low and run.high)")
        .select(
            "doc_id",
            F.expr("get(line_no, run.low - 1)").alias("first_line"),
            F.expr("get(line_no, run.high - 1)").alias("last_line"),
            F.expr("get(before, run.high - 1) + get(words, run.high - 1) - get(before, run.low - 1)").alias("words"),
        )
        .distinct()
    )


def without_repeated_lines(docs: DataFrame, chunk_words: int = CHUNK_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every repeated run of lines removed, and ``removed_lines`` (int), how many went.

    Documents without such runs keep their text as it is, null included. The
    text of a document that is a copy as a whole becomes empty. Other columns
    stay; one that is named ``removed_lines`` is replaced.
    """
    runs = repeated_runs(docs, chunk_words, window_words).groupBy("doc_id").agg(F.collect_set(F.struct("first_line", "last_line")).alias("__runs"))
    gone = "filter(sequence(0, size(__lines) - 1), i -> exists(__runs, r -> i between r.first_line and r.last_line))"
    kept = "array_join(filter(__lines, (line, i) -> not exists(__runs, r -> i between r.first_line and r.last_line)), '\n')"
    columns = [c for c in docs.columns if c != "removed_lines"]
    return (
        docs.select(*columns)
        .join(runs, "doc_id", "left")
        .withColumn("__lines", F.when(F.col("__runs").isNotNull(), F.split("text", "\n")))
        .withColumn("removed_lines", F.coalesce(F.expr(f"size({gone})"), F.lit(0)))
        .withColumn("text", F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.expr(kept)))
        .select(*columns, "removed_lines")
    )
