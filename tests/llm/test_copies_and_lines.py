import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tablelens.llm.exact_copies import exact_copies
from tablelens.llm.repeated_lines import repeated_runs, without_repeated_lines
from tests.llm.corpus import documents, odd_texts, sentence


def expected_copies(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    out = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(members), i == keep) for i in members}
    return out


def test_exact_copies_match_grouping_by_text(spark):
    rng = random.Random(1)
    texts = [*odd_texts(), *(sentence(rng, 1) for _ in range(50)), "a b c", "a  b c", "ab c", "abc", "abd"]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(documents(spark, texts)).collect()}
    assert found == expected_copies(texts)


def test_texts_with_one_hash_are_told_apart_by_their_bytes(spark):
    texts = ["a", "b", "c", "b", "a", "long one", "long  one"]
    found = exact_copies(documents(spark, texts), hashed=lambda text: F.substring(F.lit("same").cast("binary"), 1, 4))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected_copies(texts)


def test_exact_copies_of_no_rows(spark):
    assert exact_copies(documents(spark, ["a"]).limit(0)).count() == 0


def test_later_copies_of_a_passage_go_and_the_first_stays(spark):
    rng = random.Random(2)
    passage = [sentence(rng, n) for n in (12, 3, 20, 7, 15)]
    own = [[sentence(rng, 9) for _ in range(4)] for _ in range(4)]
    texts = ["\n".join([*own[0], *passage]), "\n".join([*own[1][:2], *passage, *own[1][2:]]), "\n".join(own[2]), None, "", "\n".join([*passage, *own[3]])]
    found = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2] and found[3].text is None and found[4].text == ""
    assert found[1].text == "\n".join(own[1]) and found[1].removed_lines == 5
    assert found[5].text == "\n".join(own[3])


def test_no_line_is_lost_from_all_documents(spark):
    rng = random.Random(3)
    lines = [sentence(rng, rng.randint(1, 30)) for _ in range(25)]
    texts = [*odd_texts(), *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)), "\n".join(lines[:1] * 40)]
    found = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert {x.strip() for t in texts for x in (t or "").split("\n")} == {x.strip() for t in found.values() for x in (t or "").split("\n")}
    assert sum(len(t or "") for t in found.values()) < sum(len(t or "") for t in texts)


def test_short_repeats_stay(spark):
    assert repeated_runs(documents(spark, ["All rights reserved.\nfirst", "All rights reserved.\nsecond"])).count() == 0
