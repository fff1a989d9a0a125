"""A corpus prepared for training, stage by stage: filter, deduplicate, decontaminate and pack.

``run`` stores what each stage returns and passes it to the next, so a lost
executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.benchmark_overlap import without_benchmark
from tablelens.llm.jobs import tokenizer_path
from tablelens.llm.language import identify_languages, learn_languages
from tablelens.llm.packing import pack_documents
from tablelens.llm.repeated_lines import without_repeated_lines
from tablelens.llm.similar_documents import without_similar
from tablelens.llm.storage import stored
from tablelens.sources.readers import table_path


#: Texts that score less are in no learned language. Of 2,498 labelled documents kept from training, the lowest had 0.59;
#: Russian, Japanese, Dutch, Polish and Italian texts and random letters had at most 0.26.
LEAST_SCORE = 0.4
#: The share of labelled documents that may lie below the limit. Where little text is labelled all score low, and the limit falls with them.
LABELLED_BELOW = 0.05
#: Texts with fewer than six letters are too short to tell their language.
SIX_LETTERS = r"(?:\p{L}\P{L}*+){6}"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with text in a language that the corpus names; ``lang`` stays as delivered.

    Texts without a letter go, and so do those of six letters or more whose
    score lies below ``LEAST_SCORE``. If no row names a language, none can be
    learned, and all documents with a letter stay.
    """
    model = learn_languages(docs)
    worded = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return worded
    judged = worded.where(F.col("text").rlike(SIX_LETTERS))
    low = identify_languages(judged.where("lang is not null"), model).approxQuantile("score", [LABELLED_BELOW], 0.001)
    foreign = identify_languages(judged, model).where(F.col("score") < min([LEAST_SCORE, *low])).select("doc_id").distinct()
    return worded.join(foreign, "doc_id", "left_anti").select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stood in earlier ones; those that were such passages as a whole go."""
    edited = without_repeated_lines(docs)
    left = edited.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.withColumn("n_chars", length).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return without_similar(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of equal length."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("similar", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage for ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
