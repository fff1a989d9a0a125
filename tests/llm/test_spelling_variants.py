import random
import re
from collections import Counter

from tablelens.llm.spelling_variants import letter_runs, spelling_variants
from tests.llm.corpus import documents, odd_texts


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected_variants(words):
    """Every word compared with every other."""
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= 5 and k >= 3}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def variants_of(spark, words):
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, found.collect()), key=lambda r: r[0])


def test_variants_equal_those_of_comparing_all_words(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    words = [None, None, None, "", "abcd", "abcd", "abcd", *["é" * 5000] * 3, *["é" * 5001] * 9]
    for word in base:
        for _ in range(rng.randint(1, 4)):
            i = rng.randrange(len(word))
            changed = rng.choice([word, word[:i] + word[i + 1 :], word[:i] + rng.choice("abcé") + word[i:], word[:i] + "b" + word[i + 1 :]])
            words += [changed] * rng.choice([1, 2, 3, 4, 7, 15])
    assert variants_of(spark, words) == expected_variants(words)


def test_forms_lead_on_to_the_commonest(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    found = {w: (form, root) for w, form, root, *_ in variants_of(spark, words)}
    assert found == {w: (x, "bbbbb") for w, x in zip(chain, [*chain[1:], None])}


def test_no_words(spark):
    assert variants_of(spark, []) == []


def test_runs_of_letters_in_whole_texts(spark):
    texts = [*odd_texts(), "Don't STOP naïve ÉCOLE x2y_z"]
    found = Counter((r.doc_id, r.word) for r in letter_runs(documents(spark, texts)).collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert found == Counter((i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
