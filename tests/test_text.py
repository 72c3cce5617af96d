"""Tokenizer, neighbours and word reports."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import text as tx
from tessera.plans import text_sql
from tessera.plans.text_jobs import corpus_word_report, word_summary
from tessera.sources.corpus import scan_corpus
from tests.compare import assert_same_rows, duck

# Made-up dump lines: Cyrillic abbreviations, initials, a name before "Li.", an
# apostrophe, parentheses, a fourth field, and a line with only url and title.
LINES = [
    "u1\tt1\tКошки, собаки и др. живут тут и т.п.",
    "u2\tt2\tПисал А. С. Пушкин в 1830 г. и т.п.",
    "u3\tt3\tSong Li. saw the U.S. and The l'eau (the) end.",
    "u4\tt4\tЁлка — достопримечательность\tignored",
    "u5\tt5",
]


@pytest.fixture
def docs(spark):
    lines = spark.createDataFrame([("s", i, v) for i, v in enumerate(LINES)], "shard string, line_no long, value string")
    return scan_corpus(lines).select("shard", "line_no", "text")


@pytest.fixture
def toks(docs):
    return tx.tokens(docs)


def test_corpus_scan_fields(spark):
    rows = [("s", 0, "a\tb\tc\td"), ("s", 1, ""), ("s", 2, "only-url"), ("s", 3, "u\tt\ttext\r")]
    got = scan_corpus(spark.createDataFrame(rows, "shard string, line_no long, value string")).orderBy("line_no").collect()
    assert [(r.url, r.title, r.text) for r in got] == [("a", "b", "c"), ("", None, None), ("only-url", None, None), ("u", "t", "text\r")]


def test_token_counts_and_positions(toks):
    per_line = {r.line_no: r["count"] for r in toks.groupBy("line_no").count().collect()}
    assert per_line == {0: 8, 1: 9, 2: 10, 3: 2}
    assert [r.pos for r in toks.where("line_no = 3").orderBy("pos").collect()] == [0, 2]
    words = [r.word for r in toks.where("line_no = 2").orderBy("pos").collect()]
    assert words == ["Song", "Li.", "saw", "the", "U.S.", "and", "The", "l", "the", "end."]


def test_separators(spark):
    # A no-break space does not split; vertical tab and CR do; a leading space makes an empty piece.
    lines = [("s", 0, "u\tt\t a b\x0bc\rd")]
    d = scan_corpus(spark.createDataFrame(lines, "shard string, line_no long, value string")).select("shard", "line_no", "text")
    got = [(r.pos, r.word) for r in tx.tokens(d).orderBy("pos").collect()]
    assert got == [(1, "a"), (2, "c"), (3, "d")]


def test_context(docs):
    ctx = {r.word: r for r in tx.token_context(docs).where("line_no = 3").collect()}
    assert ctx["достопримечательность"].prev == "Ёлка" and ctx["достопримечательность"].next is None
    assert ctx["Ёлка"].prev is None


def test_word_statistics(toks):
    assert [tuple(r) for r in tx.longest_word(toks).collect()] == [("достопримечательность", 21)]
    assert tx.average_word_length(toks).first()[0] == pytest.approx(111 / 29)
    assert [tuple(r) for r in tx.top_latin_word(toks).collect()] == [("the", 3)]
    assert tx.mostly_capitalized(toks).count() == 0 and tx.mostly_capitalized(toks, "legacy").count() == 0


def test_abbreviation_reports(docs, toks):
    short = [tuple(r) for r in tx.short_abbreviations(tx.token_context(docs)).collect()]
    assert short == [("г.", 1, 1), ("др.", 1, 1)]
    assert [tuple(r) for r in tx.dotted_abbreviations(toks).collect()] == [("т.п.", 2, 2)]
    counts = sorted(tuple(r) for r in tx.abbreviation_counts(toks, "short").collect())
    assert counts == sorted([("Li.", 1), ("А.", 1), ("С.", 1), ("г.", 1), ("др.", 1)])
    assert [tuple(r) for r in tx.abbreviation_counts(toks, "dotted").collect()] == [("т.п.", 2), ("U.S.", 1)]


def test_capitalization_thresholds(spark):
    words = ["Москва"] * 6 + ["москва"] * 5 + ["Париж"] * 10 + ["Мир"] * 6 + ["мир"] * 6 + ["Ёлка"] * 11 + ["Émile"] * 11
    t = spark.createDataFrame([("s", 0, i, w) for i, w in enumerate(words)], "shard string, line_no long, pos int, word string")
    uni = {r.word_lower for r in tx.mostly_capitalized(t, "unicode").collect()}
    legacy = {r.word_lower for r in tx.mostly_capitalized(t, "legacy").collect()}
    assert uni == {"москва", "ёлка", "émile"}
    assert legacy == {"москва"}
    diff = {r.word_lower: (r.in_unicode, r.in_legacy) for r in tx.capitalization_rule_diff(t).collect()}
    assert diff == {"ёлка": (True, False), "émile": (True, False)}


def test_document_stats_and_frequencies(docs):
    stats = {r.line_no: r for r in tx.document_word_stats(docs).collect()}
    assert 4 not in stats and stats[3].n_tokens == 2 and stats[3].longest_length == 21
    freq = {r.word_lower: (r["count"], r.docs) for r in tx.word_frequencies(docs).collect()}
    assert freq["the"] == (3, 1) and freq["и"] == (3, 2) and freq["т.п."] == (2, 2)


def test_summary_of_empty_corpus(spark):
    empty = spark.createDataFrame([], "shard string, line_no long, pos int, word string")
    r = word_summary(empty).first()
    assert r.token_count == 0 and r.avg_word_length is None and r.longest_word is None and r.top_latin_word is None


def test_word_report_writes_reports(docs, scratch, spark):
    summary = corpus_word_report(docs, scratch).first()
    assert summary.token_count == 29 and summary.longest_length == 21 and summary.top_latin_count == 3
    assert spark.read.parquet(f"{scratch}/dotted_abbreviations").count() == 1
    assert spark.read.parquet(f"{scratch}/short_abbreviations").count() == 2


def test_frequent_words_find_heavy_hitters(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/wiki_lines.parquet")
    t = tx.tokens(scan_corpus(lines).select("shard", "line_no", "text"))
    exact = {r.w: r.c for r in t.selectExpr("lower(word) AS w").groupBy("w").agg({"*": "count"}).toDF("w", "c").collect()}
    n = sum(exact.values())
    got = {r.word_lower: r.count_approx for r in tx.frequent_words(t).collect()}
    assert {w for w, c in exact.items() if c > n / 100} <= set(got)
    assert all(exact[w] >= n / 200 and abs(exact[w] - c) <= n / 1000 for w, c in got.items())
    est = tx.approx_distinct_words(t).first()
    assert est.token_count == n and abs(est.distinct_words_approx - len(exact)) <= 0.05 * len(exact)


REPORTS = [
    (lambda d: tx.tokens(d), text_sql.TOKENS_SQL, False),
    (lambda d: tx.token_context(d), text_sql.TOKEN_CONTEXT_SQL, False),
    (lambda d: tx.word_frequencies(d), text_sql.WORD_FREQUENCIES_SQL, False),
    (lambda d: tx.document_word_stats(d), text_sql.DOCUMENT_WORD_STATS_SQL, False),
    (lambda d: tx.mostly_capitalized(tx.tokens(d)), text_sql.MOSTLY_CAPITALIZED_SQL, False),
    (lambda d: tx.mostly_capitalized(tx.tokens(d), "legacy"), text_sql.MOSTLY_CAPITALIZED_LEGACY_SQL, False),
    (lambda d: tx.short_abbreviations(tx.token_context(d)), text_sql.SHORT_ABBREVIATIONS_SQL, True),
    (lambda d: tx.dotted_abbreviations(tx.tokens(d)), text_sql.DOTTED_ABBREVIATIONS_SQL, True),
    (lambda d: tx.abbreviation_counts(tx.tokens(d), "short"), text_sql.SHORT_ABBREVIATION_COUNTS_SQL, True),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("i", range(len(REPORTS)))
def test_reports_match_reference_sql(spark, data_dir, sf, i):
    build, sql, ordered = REPORTS[i]
    d = f"{data_dir}/{sf}"
    docs = scan_corpus(spark.read.parquet(f"{d}/wiki_lines.parquet")).select("shard", "line_no", "text")
    assert_same_rows(build(docs), duck(d, sql), ordered=ordered)


def test_duplicate_lines_match_reference_sql(spark, data_dir):
    from tessera.operators.duplicates import duplicate_lines

    d = f"{data_dir}/odd"
    assert_same_rows(duplicate_lines(spark.read.parquet(f"{d}/wiki_lines.parquet")), duck(d, text_sql.DUPLICATE_LINES_SQL))


ALPHABET = "ab Аё.-_'()\t\n\x0b\x0c\r\xa01é́中,"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8))
def test_one_pass_tokens_equal_split_tokens(spark, texts):
    d = spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], "shard string, line_no long, text string")
    a = tx.tokens(d).select("shard", "line_no", "word")
    b = tx.words(d)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = tx.token_context(d).select("shard", "line_no", "prev", "word")
    n = tx.word_neighbours(d)
    assert c.exceptAll(n).count() == 0 and n.exceptAll(c).count() == 0


def test_job_reports_equal_standalone_reports(spark, data_dir, tmp_path):
    from tessera.plans.text_jobs import corpus_word_report_legacy

    docs = scan_corpus(spark.read.parquet(f"{data_dir}/odd/wiki_lines.parquet")).select("shard", "line_no", "text")
    out, legacy = str(tmp_path / "new"), str(tmp_path / "old")
    s1 = corpus_word_report(docs, out).first()
    s2 = corpus_word_report_legacy(docs, legacy).first()
    toks = tx.words(docs)
    expected = {
        f"{out}/mostly_capitalized": tx.mostly_capitalized(toks),
        f"{out}/short_abbreviations": tx.short_abbreviations(tx.word_neighbours(docs)),
        f"{out}/dotted_abbreviations": tx.dotted_abbreviations(toks),
        f"{legacy}/mostly_capitalized_legacy": tx.mostly_capitalized(toks, "legacy"),
        f"{legacy}/short_abbreviation_counts": tx.abbreviation_counts(toks, "short"),
        f"{legacy}/dotted_abbreviation_counts": tx.abbreviation_counts(toks, "dotted"),
    }
    for path, df in expected.items():
        got = spark.read.parquet(path)
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0, path
    ws = word_summary(toks).first()
    for s in (s1, s2):
        assert (s.token_count, s.longest_word, s.longest_length, s.top_latin_word, s.top_latin_count) == (
            ws.token_count, ws.longest_word, ws.longest_length, ws.top_latin_word, ws.top_latin_count)
        assert s.avg_word_length == pytest.approx(ws.avg_word_length)


def test_read_corpus_from_files(spark, tmp_path):
    from tessera.sources.corpus import read_corpus

    (tmp_path / "wiki_00.txt").write_text("u1\tt1\tone two\n\nu3\tt3\tthree\n", encoding="utf-8")
    (tmp_path / "wiki_01.txt").write_text("u4\tt4\tfour", encoding="utf-8")
    rows = sorted((r.shard.rsplit("/", 1)[-1], r.line_no, r.url, r.text) for r in read_corpus(spark, str(tmp_path)).collect())
    assert rows == [
        ("wiki_00.txt", 0, "u1", "one two"), ("wiki_00.txt", 1, "", None), ("wiki_00.txt", 2, "u3", "three"),
        ("wiki_01.txt", 0, "u4", "four"),
    ]


def test_case_folding_is_per_code_point(spark):
    from tessera.functions.text import fold_case

    df = spark.createDataFrame([("ΟΔΟΣ",), ("ΑΣ五",), ("Ёлка",), ("ÉMILE",)], "w string")
    assert [r[0] for r in df.select(fold_case(df.w)).collect()] == ["οδοσ", "ασ五", "ёлка", "émile"]
    d = spark.createDataFrame([("s", 0, "ΟΔΟΣ οδοσ")], "shard string, line_no long, text string")
    assert [tuple(r) for r in tx.word_frequencies(d).collect()] == [("οδοσ", 2, 1)]
