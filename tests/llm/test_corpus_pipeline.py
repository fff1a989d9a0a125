import random

from corpus_pipeline import known_language

SCHEMA = "doc_id long, text string, lang string"


def test_texts_in_languages_not_learned_go(spark):
    rng = random.Random(10)
    stems = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["quark", "zwirn", "knopf", "pfad"]}
    rows = [(i, " ".join(rng.choices(stems[x], k=30)), x) for i, x in enumerate(list(stems) * 20)]
    noise = "".join(rng.choice("bcdfghjklmnpqrstvwxz ") for _ in range(200))
    kept = [(50, "lorem ipsum dolor", None), (51, "Ok.", None)]
    gone = [(60, "Сегодня утром в городе прошёл сильный дождь.", None), (61, "今日は朝から強い雨が降りました。", None), (62, noise, None), (63, "12 34", None), (64, None, "xx")]
    docs = spark.createDataFrame([*rows, *kept, *gone], SCHEMA)
    assert sorted(known_language(spark, docs, "").collect()) == [*rows, *kept]


def test_little_labelled_text_keeps_its_documents(spark):
    rows = [(1, "The rain fell on the town all morning.", "en"), (2, "Most people stayed at home and read the news.", "en")]
    assert sorted(known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()) == rows


def test_without_any_named_language_all_worded_texts_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "Сегодня", None), (3, "12 34", None), (4, None, None)], SCHEMA)
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2]
