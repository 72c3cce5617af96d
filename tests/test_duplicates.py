"""Duplicate-article clusters against a brute-force union-find."""

from tessera.operators.duplicates import duplicate_article_groups
from tessera.sources.corpus import scan_corpus


def brute_force(rows):
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    firsts = {}
    for i, (_, _, url, _, text) in enumerate(rows):
        for key in ([("u", url)] if url else []) + ([("t", text)] if text else []):
            if key in firsts:
                parent[find(i)] = find(firsts[key])
            else:
                firsts[key] = i
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    out = set()
    for members in groups.values():
        if len(members) < 2:
            continue
        first = min((rows[i][0], rows[i][1]) for i in members)
        for i in members:
            out.add((rows[i][0], rows[i][1], first[0], first[1], len(members)))
    return out


def test_chained_links(spark):
    # Made-up lines: a-b share a url, b-c share a text, d is alone, e-f share a text, g has an empty url and text.
    lines = [
        ("s1", 5, "A\tT\tx"), ("s1", 2, "A\tT2\ty"), ("s0", 9, "B\tT3\ty"), ("s2", 0, "C\tT4\tz"),
        ("s2", 1, "D\tT5\tw"), ("s2", 2, "E\tT6\tw"), ("s3", 0, "\t\t"), ("s3", 1, "\t\t"),
    ]
    df = spark.createDataFrame(lines, "shard string, line_no long, value string")
    docs = scan_corpus(df)
    got = {tuple(r) for r in duplicate_article_groups(docs).collect()}
    rows = [tuple(r) for r in docs.collect()]
    assert got == brute_force(rows)
    assert ("s1", 5, "s0", 9, 3) in got


def test_matches_brute_force_on_dump(spark, data_dir):
    docs = scan_corpus(spark.read.parquet(f"{data_dir}/odd/wiki_lines.parquet"))
    got = {tuple(r) for r in duplicate_article_groups(docs).collect()}
    assert got == brute_force([tuple(r) for r in docs.collect()])


def test_a_long_chain_is_one_cluster(spark):
    # Made-up lines: each shares its url with the one before and its text with the one after.
    lines = [("s", i, f"u{(i + 1) // 2}\tT\tt{i // 2}") for i in range(300)]
    docs = scan_corpus(spark.createDataFrame(lines, "shard string, line_no long, value string"))
    groups = duplicate_article_groups(docs).select("group_line_no", "group_size").distinct().collect()
    assert [tuple(g) for g in groups] == [(0, 300)]
