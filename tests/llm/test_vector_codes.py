import hashlib
import math

import numpy as np
import pytest

from tablelens.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def expected_codes(rows, parts, entries, rounds):
    """Every part compared with every entry."""
    kept = sorted((r[:3] for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    whole = np.array([[math.floor(1024 * x) for x in v] for _, v, _ in kept]).reshape(len(kept), parts, width)
    books = [whole[:entries, p].copy() for p in range(parts)]

    def assign(p):
        apart = ((whole[:, p, None] - books[p][None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(parts):
            entry, _ = assign(p)
            for e in set(entry.tolist()):
                books[p][e] = whole[entry == e, p].sum(0) // (entry == e).sum()
    found = [assign(p) for p in range(parts)]
    errors = sum(distance for _, distance in found).tolist()
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    return [(i, "".join(f"{entry[k]:02x}" for entry, _ in found), errors[k], by_label[label], digest) for k, (i, _, label) in enumerate(kept)]


@pytest.mark.parametrize("entries", [1, 7, 256])
def test_codes_equal_those_of_a_full_search(spark, entries):
    rng = np.random.default_rng(entries)
    rows = [(i, rng.normal(0, 0.1, 12).round(2).tolist(), int(i % 4) if i % 5 else None, 0) for i in range(300)]
    rows += [(1000 + i, rows[3][1], 1, 0) for i in range(40)]
    rows += [(2000, None, 1, 0), (2001, [], 1, 0), (2002, [None] * 12, 1, 0), (2003, [0.0] * 11 + [math.nan], 1, 0), (2004, [-math.inf] * 12, 2, 0)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=entries, rounds=3)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == expected_codes(rows, 4, entries, 3)


def test_search_keeps_the_first_of_equally_near_entries():
    book = np.array([[2, 0], [0, 2], [0, 0], [0, 2]])
    entry, distance = nearest_entries(np.array([[1, 1], [0, 3], [9, 9], [-5, 5]]), book)
    assert entry.tolist() == [0, 1, 0, 1] and distance.tolist() == [2, 1, 130, 34]


def test_no_usable_vectors(spark):
    found = compress_vectors(spark.createDataFrame([(1, None, 2, 0)], SCHEMA))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.count() == 0


def test_short_vectors_count_as_if_zeros_followed(spark):
    rows = [(1, [0.5, 0.25, 1.0], 1, 0), (2, [0.5, 0.25, 1.0, 0.0], 1, 0)]
    codes = {r.vec_id: (r.code, r.error) for r in compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, rounds=1).collect()}
    assert codes[1] == codes[2] == ("0000", 0)
