"""Token counts per document, length and domain, against the tokenizer's own library."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from tessera.llm.encoder import Encoder, read_vocabulary
from tessera.llm.queries import LANGUAGES, language_mixture, tokens_by_length

# Made-up texts, with the string of a special token among them.
TEXTS = [
    ("en", "one two three"), ("en", "one two three"), ("de", None), ("de", ""), ("de", "Straße " * 40), ("fr", None), ("xx", "other words"),
    (None, "no language"), ("es", "a <|endoftext|> b"), ("es", "x" + "\n" * 900_000 + "y"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, lang, text, "x") for i, (lang, text) in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, lang string, text string, tokens string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def lengths():
    model = Tokenizer.from_str(read_vocabulary())
    plain = Encoder(read_vocabulary()).model
    return [None if t is None else len(plain.encode_ordinary(t)) if "<|" in t else len(model.encode(t, add_special_tokens=False).ids) for _, t in TEXTS]


def test_very_long_white_space():
    encoder, model = Encoder(read_vocabulary()), Tokenizer.from_str(read_vocabulary())
    for text in (" " * 700_000 + "x", "a" + "\n" * 700_000, "<|endoftext|>" + " \t" * 400_000 + " b"):
        assert encoder.ids(text).tolist() == model.encode(text, add_special_tokens=False).ids


def test_tokens_by_length(spark, tables, lengths):
    known = Counter(n for n in lengths if n is not None)
    expected = {(n, c, sum(m * k for m, k in known.items() if m <= n), sum(min(m, n) * k for m, k in known.items())) for n, c in known.items()}
    assert {tuple(r) for r in tokens_by_length(spark, tables).collect()} == expected


def test_languages_get_their_share(spark, tables, lengths):
    rows = {r.doc_id: r for r in language_mixture(spark, tables).select("doc_id", "domain", "tokens", "rate").collect()}
    assert [rows[i].tokens for i in range(len(TEXTS))] == [n or 0 for n in lengths]
    drawn = Counter()
    for r in rows.values():
        drawn[r.domain] += r.rate * r.tokens
    total = sum(drawn.values())
    assert total == pytest.approx(sum(r.tokens for r in rows.values() if r.domain in LANGUAGES))
    # No French text has tokens, so the others share its fifth.
    assert {d: drawn[d] / total for d in ("en", "de", "es")} == {d: pytest.approx(LANGUAGES[d] / 0.8) for d in ("en", "de", "es")}
    assert rows[5].rate == rows[6].rate == rows[7].rate == 0
