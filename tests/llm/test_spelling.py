"""Spelling variants against a comparison of all words.  The words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from meridian.llm.spelling import near_words, spelled_words, spelling_forms


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def forms(counts, ratio=10):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_near_words_equal_a_comparison_of_all(spark, letters):
    r = random.Random(letters)
    words = sorted({"".join(r.choices(letters, k=r.randint(0, 9))) for _ in range(500)})
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    wanted = {(a, b) for a in words for b in words if min(len(a), len(b)) > 1 and one_edit(a, b)}
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_forms_and_roots(spark):
    r = random.Random(2)
    counts = Counter({"aaaaaaaa": 1500, "aaaaaaab": 150, "aaaaaabb": 15, "aaaaabbb": 2, "alone": 9, "solitary": 2, "zuerücke": 40, "zurücke": 2, "single-seen": 1})
    counts.update({"".join(r.choices("ab", k=r.randint(7, 10))): r.choice([2, 3, 20, 30, 300]) for _ in range(80)})
    rows = [(w, k) for w, n in counts.items() for k in range(n)] + [(None, 1), (None, 2)]
    got = spelling_forms(spark.createDataFrame(rows, "word string, near int").repartition(6))
    assert {tuple(x) for x in got.collect()} == forms({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})


def test_words_of_odd_texts(spark):
    texts = [None, "", "short x", "Straßen-ÜBUNGEN überübung", "don't CAPITALS1capitals×", "a" * 300_000, "Ελληνικά кириллица wordssss"]
    rows = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "id int, text string, word string")
    capital = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    wanted = [(k, w.translate(capital)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or "")]
    assert sorted(map(tuple, spelled_words(rows).collect())) == sorted(wanted)
    assert spelling_forms(spelled_words(rows.where("false"))).count() == 0
