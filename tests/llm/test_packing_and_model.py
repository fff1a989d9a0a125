import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelens.llm import language_model
from tablelens.llm.packing import ByteTokenizer, pack, pack_documents, packing_plan
from tests.llm.corpus import documents, odd_texts, sentence


def test_plans_hold_every_piece_and_waste_little():
    rng = random.Random(7)
    for _ in range(20):
        counts = Counter(rng.randint(1, 100) for _ in range(rng.randint(1, 400)))
        plan, packed = packing_plan(counts, 100), Counter()
        for n, lengths in plan:
            assert sum(lengths) <= 100
            packed.update({k: n * v for k, v in Counter(lengths).items()})
        least = math.ceil(sum(k * v for k, v in counts.items()) / 100)
        large = sum(v for k, v in counts.items() if k > 50)
        assert packed == counts and sum(n for n, _ in plan) <= max(least, large) * 1.23 + 1


def test_packed_documents_hold_all_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, tokenizer = random.Random(8), Tokenizer.from_file(path)
    texts = [*odd_texts(), "a <|endoftext|> b", "it's  we'll\n\n x…  ", *(sentence(rng, rng.randint(1, 900)) for _ in range(30))]
    rows, pieces, sequences = pack_documents(documents(spark, texts), path).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        assert [a for a, _ in sorted(held)] == [0, *np.cumsum([n for _, n in sorted(held)])[:-1]] and sum(n for _, n in held) <= 1024


@pytest.mark.parametrize("space", [" ", "\n", "\u00a0"])
def test_a_million_spaces_in_a_row_are_tokenised(space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "before" + space * 1_000_000 + "after"
    assert ByteTokenizer(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0


def test_scores_equal_those_of_plain_counting(spark):
    rng = random.Random(9)
    words = [sentence(rng, 1) for _ in range(40)]
    training = [" ".join(rng.choices(words, range(1, 41), k=rng.randint(0, 60))) for _ in range(80)] + [None]
    texts = [*odd_texts(), *(" ".join(rng.choices([*words, "unknown"], k=20)) for _ in range(10))]
    model = language_model.train(documents(spark, training))

    split = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    single, pairs = Counter(), Counter()
    for text in training:
        single.update(split(text))
        pairs.update(zip([b"\n", *split(text)], split(text), strict=False))
    before = Counter(b for _, b in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        return language_model.discounts(np.array(n))

    of_words, of_pairs = discounts(before.values()), discounts(pairs.values())
    less = lambda count, by: count - (by[min(count, 3) - 1] if count else 0)
    spread = (len(pairs) - sum(less(c, of_words) for c in before.values())) / len(pairs)

    def probability(previous, word):
        alone = less(before[word], of_words) / len(pairs) + spread / (len(single) + 1)
        if not single[previous]:
            return alone
        often = {b: c for (a, b), c in pairs.items() if a == previous}
        rest = 1 - sum(less(c, of_pairs) for c in often.values()) / single[previous]
        return less(often.get(word, 0), of_pairs) / single[previous] + rest * alone

    assert abs(sum(probability(words[-1].encode(), w) for w in [*single, b"unknown word"]) - 1) < 1e-9
    total = sum(single.values())
    for r in language_model.score_texts(documents(spark, texts), model).collect():
        tokens = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(single[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((single[t] + 1) / (total + len(single) + 1)) for t in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(a, b)) for a, b in zip([b"\n", *tokens], tokens, strict=False)), rel_tol=1e-9)


def test_counts_above_32_bits_are_kept():
    keys, counts, part = np.array([3, 5, 9], np.uint64), np.array([7, (1 << 32) + 5, 3 << 33]), np.array([0, 0, 1])
    blocks = pa.Table.from_batches([language_model._blocks(keys, counts, part)])
    found = [language_model._read(blocks.slice(i, 1)) for i in range(2)]
    assert [(k.tolist(), n.tolist()) for k, n in found] == [([3, 5], [7, (1 << 32) + 5]), ([9], [3 << 33])]


def test_a_pair_seen_once_counts(spark):
    model = language_model.train(documents(spark, ["a b", "c d", "a e", "c e"]))
    seen, new = (r.score for r in language_model.score_texts(documents(spark, ["a b", "c b"]), model).orderBy("doc_id").collect())
    assert seen > new + 0.1


def test_a_model_of_no_texts_scores_texts(spark):
    model = language_model.train(documents(spark, ["a"]).limit(0))
    assert all(r.n_known == 0 and r.score == 0 for r in language_model.score_texts(documents(spark, ["a b", ""]), model).collect())
