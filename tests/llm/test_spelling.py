"""Spelling variants against a comparison of all words, and edge cases."""

import random
from collections import Counter

import pytest

from tessera.llm import spelling
from tessera.llm.spelling import near_indexes, near_words, spelling_forms, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary(seed, size, letters="abéz"):
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randint(3, 7))): rng.randint(1, 400) for _ in range(size)}


def expected(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block_letters", [8192, 24])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    counts = vocabulary(1, 700)
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling_forms(words).collect()} == expected(counts)


def test_pairs_come_once(spark):
    counts = vocabulary(2, 300)
    pairs = Counter(frozenset((r.word, r.near)) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect())
    assert pairs == Counter(frozenset((a, b)) for a in counts for b in counts if a < b and one_edit(a, b))


def test_very_long_words():
    long = "a" * 300_000
    x, y = near_indexes([long, "b" * 300_000], [long + "b", "a" * 150_000 + "c" + "a" * 150_000], same=False)
    assert list(zip(x, y)) == [(0, 0), (0, 1)]


def test_runs_of_letters_are_counted(spark):
    texts = [None, "", "Straße STRASSE straße, ÉCOLE École", "école-école 123école", "straße"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in word_counts(docs, shortest=5, least=3).collect()}
    # Only A to Z are lower-cased, so words that start with another capital stay apart.
    assert got == {"straße": 3, "école": 3}
    assert spelling_forms(word_counts(docs.limit(0))).count() == 0
