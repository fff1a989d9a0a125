import random

import numpy as np
import pytest

from tablelens.llm.similar_documents import _split_common, connected, segments_for, shingle_sets, similar_documents
from tests.llm.corpus import documents, odd_texts, sentence


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = odd_texts()
    for size in (4, 5, 6, 8, 9, 10, 14, 25, 60, 150, 400):
        base = sentence(rng, size).split()
        for changes in (0, 0, 1, 1, 2, 3, size // 50, size // 30, size // 25):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            texts.append(" ".join(words[rng.randint(0, size // 20) :]))
    rng.shuffle(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert found == expected_groups(texts)


def test_variants_of_one_text_that_mostly_differ_too_much(spark):
    rng = random.Random(3)
    base = sentence(rng, 120).split()
    texts = []
    for i in range(150):  # more changes than similar texts allow, some of them shared
        words = list(base) if i % 5 else texts[rng.randrange(len(texts))].split() if texts else list(base)
        for _ in range(rng.choice((1, 2, 3, 4, 5, 6, 8))):
            words[rng.randrange(len(words))] = f"w{rng.randrange(40)}"
        texts.append(" ".join(words[: rng.choice((120, 120, 118, 110))]))
    passage = " ".join(base[:60])
    texts += [f"{passage} {sentence(rng, 30)}" for _ in range(40)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert found == expected_groups(texts)


def test_sets_with_common_keys_are_indexed_by_a_fifth_of_their_shingles(spark):
    rng = random.Random(4)
    base, texts = sentence(rng, 120).split(), []
    for _ in range(40):
        words = list(base)
        for _ in range(3):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    sets = shingle_sets(docs)
    found = _split_common(sets.selectExpr("1L AS key", "set_id"), sets, docs).groupBy("set_id", "n_shingles").count().collect()
    assert found and all(r["count"] <= r.n_shingles // 5 + 1 for r in found)


def test_large_sets_of_different_sizes(spark):
    rng, texts = random.Random(5), []
    for size in (560, 2_200):  # some of each lie on either side of a size where counts get finer
        base = sentence(rng, size).split()
        texts += [" ".join(base[:n]) for n in (size, size * 9 // 10, size * 3 // 4, size * 6 // 10, size * 47 // 100)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    assert found == expected_groups(texts)


def test_segment_weights_exceed_the_largest_difference():
    for band in range(4, 40):
        for documents_ in (1, 10**4, 10**9):
            plan = segments_for(band, documents_)
            assert plan is None or plan.spare >= 0 and plan.loose <= plan.count


def test_connected_finds_the_smallest_node_of_long_paths(spark):
    order = np.random.RandomState(0).permutation(60).tolist()
    links = [*zip(order[:40], order[1:40], strict=False), *zip(order[40:], order[41:], strict=False)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: min(part) for part in (order[:40], order[40:]) for n in part if n != min(part)}


def test_no_rows(spark):
    assert similar_documents(documents(spark, ["a"]).limit(0)).count() == 0
