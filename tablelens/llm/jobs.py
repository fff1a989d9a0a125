"""Each operator on the tables of a folder: ``<folder>/documents.parquet`` and, where needed, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import language, language_model, toxicity
from tablelens.llm.benchmark_overlap import benchmark_overlaps
from tablelens.llm.exact_copies import exact_copies
from tablelens.llm.packing import pack_documents
from tablelens.llm.pseudonyms import pseudonymise
from tablelens.llm.repeated_lines import without_repeated_lines
from tablelens.llm.secret_spans import find_secrets
from tablelens.llm.shards import shuffle_into_shards
from tablelens.llm.similar_documents import similar_documents
from tablelens.llm.vector_codes import compress_vectors
from tablelens.sources.readers import table_path

#: Shards that the documents are dealt to.
SHARDS = 8


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    return find_secrets(_read(spark, folder, "documents"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    docs = _read(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _read(spark, folder, "labels").where(~held_out(4)))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def run_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Uses the key in the setting ``tablelens.pseudonymKey`` (hexadecimal), or else a new one, which nobody can invert later."""
    key = spark.conf.get("tablelens.pseudonymKey", None)
    return pseudonymise(_read(spark, folder, "documents"), bytes.fromhex(key) if key else secrets.token_bytes(32))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    docs = _read(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out(4)))
    return language.identify_languages(docs, model).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(_read(spark, folder, "documents"), tokenizer_path())


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(_read(spark, folder, "documents"))


def run_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_overlaps(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    docs = _read(spark, folder, "documents")
    scores = language_model.score_texts(docs, language_model.train(docs.where(~held_out(7))))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return without_repeated_lines(_read(spark, folder, "documents"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_copies(_read(spark, folder, "documents"))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' places in shards of equal row counts, with the size and checksum of each text.

    ``grown_shard`` is null: with another number of shards, all rows move.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(_read(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    return compress_vectors(_read(spark, folder, "embeddings"))
