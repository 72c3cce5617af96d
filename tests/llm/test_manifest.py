"""Merkle manifests of small tables against trees built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import digest, folded, merkle_manifest, proof_digest

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            run, i = nodes[place // 8 * 8 : place // 8 * 8 + 8], place % 8
            paths[k].append(("".join(run[:i]), "".join(run[i + 1 :])))
            places[k] = place // 8
        nodes = [sha(*nodes[b : b + 8]) for b in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [leaf_of(r) for r in sorted(groups[g], key=lambda r: ((r[0] is not None, r[0] or 0), leaf_of(r)))] for g in order}
    subroots = {g: tree(leaves[g]) for g in order}
    root, tops = tree([subroots[g][0] for g in order])
    return sorted(
        (leaf, subroots[g][0], root, path + top)
        for g, top in zip(order, tops)
        for leaf, path in zip(leaves[g], subroots[g][1])
    )


@pytest.mark.parametrize("size", [9, 64, 4700])
def test_proofs_equal_a_tree_built_row_by_row(spark, size):
    rows = [(i * 7 % size, ["en", None, "é", "de"][i % 4] if i % 3 else "en", f"text {i}") for i in range(size)]
    rows += [(None, None, None), (3, "en", "twice"), (3, "en", "twice"), (5, "z", "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, text string, root string")
    found = merkle_manifest(docs, COLUMNS, "lang", "doc_id", keep=["doc_id", "root"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "path"]
    got = found.withColumn("reached", folded(F.col("leaf"), F.col("path"))).withColumn("proof", proof_digest(F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == expected(rows)
    assert all(r.reached == r.root and r.proof == sha(*(a + b for a, b in r.path)) for r in got)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "en", str(i)) for i in range(20)], "doc_id long, lang string, text string")
    copy = docs.withColumn("copied", digest(["doc_id", "lang", F.when(F.col("doc_id") == 7, "x").otherwise(F.col("text"))]))
    found = merkle_manifest(copy, COLUMNS, "lang", "doc_id", keep=["doc_id", "copied"])
    assert [r.doc_id for r in found.where(folded(F.col("copied"), F.col("path")) != F.col("root")).collect()] == [7]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    row = merkle_manifest(docs, COLUMNS, "lang", "doc_id", keep=["doc_id"]).first()
    assert row.leaf == row.subroot == row.root == leaf_of((1, None, "a")) and row.path == []
    assert merkle_manifest(docs.limit(0), COLUMNS, "lang", "doc_id", keep=["doc_id"]).count() == 0
