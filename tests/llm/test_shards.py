import pytest
from pyspark.sql import functions as F

from tablelens.llm.shards import communication_matrix, shuffle_into_shards
from tests.llm.corpus import documents, odd_texts


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_every_row_gets_one_place_in_shards_of_equal_size(spark, shards):
    texts = [*odd_texts(), *(str(i % 7) for i in range(25))]
    docs = documents(spark, texts).withColumnsRenamed({"hash": "place", "length": "shard"}).repartition(5)
    found = shuffle_into_shards(docs, shards)
    assert found.columns == ["doc_id", "text", "place", "line_no", "set_id", "score", "shard", "slot"]
    rows = found.collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts)) and len(rows) == len(texts)
    sizes = [len(texts) // shards + (s < len(texts) % shards) for s in range(shards)]
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s, n in enumerate(sizes) for i in range(n)]


def test_no_rows_and_repeated_rows(spark):
    assert shuffle_into_shards(documents(spark, ["a"]).limit(0), 8).count() == 0
    same = spark.createDataFrame([(None, "a")] * 9, "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(same, 2).collect()) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]


def test_matrix_follows_the_hypergeometric_law(spark):
    partitions, rows, shards = 3000, 12, 4
    places = spark.range(partitions * rows).select((F.shiftleft(F.floor(F.col("id") / rows), 33) + F.col("id") % rows).alias("place"))
    matrix = [r.counts for r in communication_matrix(places, shards).collect()]
    assert all(sum(counts) == rows for counts in matrix)
    assert [sum(column) for column in zip(*matrix)] == [partitions * rows // shards] * shards
    variance = sum((n - rows / shards) ** 2 for counts in matrix for n in counts) / (partitions * shards)
    assert variance == pytest.approx(rows / shards * (1 - 1 / shards), rel=0.06)


def test_order_does_not_depend_on_the_order_of_the_input(spark):
    found = shuffle_into_shards(spark.range(4000).repartitionByRange(8, "id").withColumnRenamed("id", "doc_id"), 2)
    assert abs(found.agg(F.corr("doc_id", F.col("shard") * 2000 + F.col("slot"))).first()[0]) < 0.08
