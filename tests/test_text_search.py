"""Sentences, misspellings and phrase search against plain Python over the same texts."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from tessera.operators.misspellings import misspelt_words
from tessera.operators.phrase_index import find_phrases, write_phrase_index
from tessera.operators.text import words
from tessera.plans import text_queries
from tessera.sources.corpus import scan_corpus

SCHEMA = "shard string, line_no long, text string"


def fold(word):
    return "".join(c.lower() for c in word)


def word_char(c):
    return c in "._-" or unicodedata.category(c)[0] in "LMN"


def token(piece):
    start = next((i for i, c in enumerate(piece) if word_char(c)), len(piece))
    end = next((i for i in range(start, len(piece)) if not word_char(piece[i])), len(piece))
    return piece[start:end]


def split(text):
    return re.split("[ \t\n\x0b\f\r]+", text or "")


def table(spark, texts):
    return spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_dir):
    docs = scan_corpus(spark.read.parquet(f"{data_dir}/{request.param}/wiki_lines.parquet")).select("shard", "line_no", "text")
    return docs, {(r.shard, r.line_no): r.text for r in docs.collect()}, f"{data_dir}/{request.param}"


def one_slip(a, b):
    if len(a) == len(b):
        wrong = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspelt_words(spark, corpus):
    docs, texts, _ = corpus
    counts = Counter(fold(t) for text in texts.values() for p in split(text) if (t := token(p)) and all(unicodedata.category(c)[0] in "LM" for c in t))
    usual, rare = [w for w, n in counts.items() if n > 10 and len(w) >= 5], defaultdict(list)
    for w, n in counts.items():
        if n <= 10:
            rare[len(w)].append(w)
    expected = {(w, v, counts[w], counts[v]) for w in usual for d in (-1, 0, 1) for v in rare[len(w) + d] if one_slip(w, v)}
    rows = misspelt_words(words(docs)).collect()
    assert len(rows) == len(expected) > 0 and {tuple(r) for r in rows} == expected


def test_kinds_of_slips(spark):
    variants = ["hllo", "hello", "helllo", "hallo", "ehllo", "helol", "heoll", "olleh", "hell", "ello", "helloxy"]
    docs = table(spark, ["Hello " * 20, *variants, None, ""])
    slips = ["ehllo", "ello", "hallo", "hell", "helllo", "helol", "hllo"]
    assert sorted(r.variant for r in misspelt_words(words(docs)).collect()) == slips


def places(texts, phrases):
    found = set()
    for key, text in texts.items():
        tokens = [(i, fold(t)) for i, p in enumerate(split(text)) if (t := token(p))]
        for phrase in phrases:
            wanted = [fold(t) for p in split(phrase) if (t := token(p))]
            for at in range(len(tokens) - len(wanted) + 1 if wanted else 0):
                if [w for _, w in tokens[at : at + len(wanted)]] == wanted:
                    found.add((phrase, *key, tokens[at][0]))
    return found


def test_phrase_search(spark, corpus, tmp_path):
    docs, texts, tables = corpus
    assert {tuple(r) for r in text_queries.phrase_search(spark, tables).collect()} == places(texts, text_queries.PHRASES)


def test_one_index_answers_many_searches(spark, tmp_path):
    texts = {("s", i): t for i, t in enumerate(["A a, A (a) b", "a -- b. a b", None, "", "ΟΔΟΣ a"])}
    write_phrase_index(table(spark, [t for t in texts.values()]), f"{tmp_path}/index")
    for phrases in (["a a", "A b", "a a", "b."], ["  ", "(", "missing", "οδοσ A"], []):
        rows = [tuple(r) for r in find_phrases(spark, f"{tmp_path}/index", phrases).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == places(texts, set(phrases))
