"""The suffix automaton and the licence scan against brute force."""

import random

import pytest

from tessera.llm.licence_texts import NAMES, NOTICES
from tessera.llm.licences import Scanner, find_licences, words_of
from tessera.llm.queries import document_licences
from tessera.llm.suffix_automaton import SuffixAutomaton


def test_matches_are_the_longest_shared_passages():
    rng = random.Random(3)
    sequences = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(6)]
    automaton = SuffixAutomaton(sequences)
    text = "".join(rng.choice("abcd") for _ in range(400))
    for at, (state, length) in enumerate(automaton.matches(text), 1):
        longest = next(n for n in range(min(at, 12), -1, -1) if any(text[at - n : at] in s for s in sequences))
        assert length == longest
        if length:
            passage = text[at - length : at]
            ends = {(k, e) for k, s in enumerate(sequences) for e in range(length, len(s) + 1) if s[e - length : e] == passage}
            assert set(automaton.ends[state]) == ends


@pytest.mark.parametrize("label", NOTICES)
def test_changed_notices_are_found(label):
    words = words_of(NOTICES[label][0])
    changed = ["before", "it", *words[:10], "new", *words[11:30], *words[32:], "after"]
    scan = Scanner()
    (found,) = [n for n in scan(" ".join(changed))[2] if n["label"] == label]
    assert found["first_word"] == 2 and found["last_word"] == len(changed) - 2 and 0.85 < found["share"] < 1
    twice = " ".join([*words, *words])
    assert [n["share"] for n in scan(twice)[2] if n["label"] == label] == [1.0, 1.0]
    assert scan(" ".join(words[: len(words) // 3]))[2] == []


def test_names_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = [*" ".join(NAMES).split(), "the", "MIT", "License,", "ſ", "CC-BY", "cc\x7fby", "GNU"]
    texts = [None, "", " ", "Apache  License " * 20_000, *(" ".join(rng.choices(parts, k=60)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, names string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_licences(spark, str(tmp_path)).collect():
        words = words_of(texts[row.doc_id] or "")
        places = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        assert tuple(row)[:5] == (row.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1
    assert find_licences(docs.limit(0)).columns == ["doc_id", "text", "n_words", "names", "notices"]
