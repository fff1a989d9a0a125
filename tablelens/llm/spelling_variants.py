"""Group spelling variants: words one edit apart, found by signatures of their letters.

A word is seen as a set of numbered letters ("noon" is n1, n2, o1, o2). Adding
or removing one letter changes one member of that set, and replacing a letter
changes two. The possible members are dealt into a few parts, so that two
words one edit apart agree in all parts but one or two: every choice of parts
to leave out gives one signature, and no such pair is missed. One edit also
leaves either the first or the second half of a word as it was; that half is
part of the signature, which keeps anagrams and rearranged syllables apart.
Words with equal signatures are joined and their edit distance is measured.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import stored

#: Latin letters, with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form must occur this many times as often as the word.
FORM_RATIO = 2
#: Parts that the letters are dealt into, for words of equal length and for words that differ by a letter.
REPLACED_PARTS = 4
ADDED_PARTS = 3


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every longest run of Latin letters in ``text``, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("word"))
    return runs.withColumn("word", F.translate("word", UPPER, LOWER))


def numbered_letters(word: Column) -> Column:
    """The letters of ``word``, each with its number among equal letters."""

    def numbered(letter: Column) -> Column:
        times = F.char_length(word) - F.char_length(F.replace(word, letter, F.lit("")))
        return F.transform(F.sequence(F.lit(1), times), lambda i: F.concat(letter, i.cast("string")))

    return F.flatten(F.transform(F.array_distinct(F.split(word, "")), numbered))


def _signed(words: DataFrame, parts: int, changed: int, length: Column) -> DataFrame:
    """``words`` with every signature under which one meets others, if at most ``changed`` letters differ.

    ``length`` is that of the shorter word of a pair.
    """
    half = F.floor(length / 2).cast("int")
    halves = (F.substring(F.col("word"), F.lit(1), half), F.right(F.col("word"), length - half))

    def dealt(part: int) -> Column:
        return F.array_join(F.array_sort(F.filter("letters", lambda x: F.pmod(F.xxhash64(x), F.lit(parts)) == part)), "")

    split = words.select("word", "n", "length", *(dealt(part).alias(f"part_{part}") for part in range(parts)))
    signatures = (
        F.xxhash64(F.lit(number), length, half_word, *(f"part_{i}" for i in kept))
        for number, kept in enumerate(combinations(range(parts), parts - changed))
        for half_word in (F.struct(F.lit(side).alias("side"), x.alias("half")) for side, x in enumerate(halves))
    )
    return split.select("word", "n", F.explode(F.array(*signatures)).alias("signature"))


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of words that differ by one added, removed or replaced letter: word, n, other, other_n, each pair once.

    ``counted`` has distinct words of two letters or more and their counts n.
    """
    words = counted.select("word", "n", F.char_length("word").alias("length"), numbered_letters(F.col("word")).alias("letters"))

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b.withColumnsRenamed({"word": "other", "n": "other_n"}), "signature")

    equal = _signed(words, REPLACED_PARTS, 2, F.col("length"))
    shorter, longer = _signed(words, ADDED_PARTS, 1, F.col("length")), _signed(words, ADDED_PARTS, 1, F.col("length") - 1)
    met_words = met(equal, equal).where("word < other").unionByName(met(shorter, longer))
    return met_words.where(F.levenshtein("word", "other", 1) == 1).drop("signature").distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """The commoner spelling, if any, of each word that ``words`` (one row for each occurrence) holds often enough.

    Words are the distinct values of ``word`` with ``LEAST_LETTERS`` letters or
    more that occur ``LEAST_COUNT`` times or more; null is no word, and other
    columns are ignored. Upper and lower case differ. An empty table gives an
    empty result.

    Returns word; n, its occurrences; n_near, the number of words one edit
    away; form, the most frequent of those (of equals the first in code-point
    order) if it occurs at least ``FORM_RATIO`` times as often, else null;
    form_n, that form's occurrences; root, where the forms lead from word to
    word, or the word itself.
    """
    counted = stored(
        words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT),
        "word-counts",
    )
    pairs = near_words(counted)
    ends = F.array(
        F.struct(F.col("word"), (-F.col("other_n")).alias("rarity"), F.col("other").alias("near")),
        F.struct(F.col("other").alias("word"), (-F.col("n")).alias("rarity"), F.col("word").alias("near")),
    )
    nearest = pairs.select(F.inline(ends)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("rarity", "near")).alias("best")
    )
    has_form = -F.col("best.rarity") >= FORM_RATIO * F.col("n")
    forms = stored(
        counted.join(nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.near")).alias("form"),
            F.when(has_form, -F.col("best.rarity")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(_roots(forms.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. A form is commoner than its word, so the way ends; each step doubles its length."""
    steps = forms.withColumnRenamed("form", "root")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(
            steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
