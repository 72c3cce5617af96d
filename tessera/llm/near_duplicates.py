"""Near-duplicate documents by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import map_batches, utf8, with_outputs
from tessera.operators.components import connected_components
from tessera.session import materialize

#: A fingerprint is read as quarters of 16 bits, and a quarter as pairs of bits.
QUARTERS, PAIRS = 4, 8
#: Leaves of one quarter's tree.
LEAVES = 3**PAIRS
#: A shard with more fingerprints is split by the tree of a further quarter.
LARGEST_SHARD = 1 << 14
#: Parts in which the members of large groups look up their group's smallest id.
SALTS = 16


def simhash(data: bytes, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are separated by ASCII white space, and A-Z count as a-z.  Every shingle of that many
    words votes with its XXH64; a bit is set if more than half of the votes have it.  A shorter
    text is one shingle, and a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = data.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[len(words) - n :]
    votes = np.zeros(64, "int64")
    for first in range(0, n, 1 << 16):
        spans = zip(starts[first : min(n, first + (1 << 16))].tolist(), ends[first : first + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(text[a:b], seed) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the whole text as a long.  Null texts count as empty."""

    def start():
        return lambda data: (simhash(data, shingle),)

    return with_outputs(docs, [utf8(text_col)], start, [T.StructField("fingerprint", T.LongType())], keep)


def _leaves(values: np.ndarray, quarter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each fingerprint lives in a quarter's tree, and which leaves it visits: row, leaf, whether a visit."""
    vantage = np.uint64(0x9E3779B97F4A7C15)
    levels = 3 ** np.arange(PAIRS)
    part = ((values.view("u8") ^ vantage) >> np.uint64(16 * quarter)).astype("<u2")
    bits = np.unpackbits(part.view("u1").reshape(-1, 2), axis=1)
    rings = bits.reshape(-1, PAIRS, 2).sum(axis=2, dtype="int64")
    home = rings @ levels
    row, level = np.nonzero(rings < 2)
    rows = np.concatenate([np.arange(len(values)), row])
    return rows, np.concatenate([home, home[row] + levels[level]]), np.arange(len(rows)) >= len(values)


def links(prints: DataFrame, max_bits: int, largest_shard: int = LARGEST_SHARD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``max_bits`` (up to 7) apart.

    Each quarter has a vantage-point tree of its own.  At every level a value's Hamming distance from
    the vantage point over one pair of bits, 0, 1 or 2, names its branch, and the leaves are the
    shards.  By the triangle inequality a value one bit away is in the same leaf or one ring off at a
    single level, so each value also visits, as a query, the leaves one ring further out; all other
    branches are pruned.

    Two bits in each of some quarters use up ``max_bits``, so at least ``4 - max_bits // 2`` quarters
    differ by one bit or none.  The first of them is where a pair meets, which leaves out the last
    trees.  Where such a shard has more than ``largest_shard`` members, the next of them splits it, with
    the same rule; so the data decide how deep the trees go, and up to 5 bits each shard can be split.
    In a shard full fingerprints are compared, and each group found there is linked to one member,
    so a group of any size gives no more links than it has members in each shard.
    """
    if not 0 <= max_bits < 2 * QUARTERS:
        raise ValueError(f"max_bits must be from 0 to {2 * QUARTERS - 1}, not {max_bits}")
    close = QUARTERS - max_bits // 2
    first = range(QUARTERS - close + 1)

    def spread(large: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy(zero_copy_only=False)
                for quarter in first:
                    row, leaf, visits = _leaves(values, quarter)
                    leaf += quarter * LEAVES
                    split = np.isin(leaf, large)
                    yield _placed(leaf[~split], visits[~split], values[row[~split]])
                    if split.any():
                        leaf, visits, members = leaf[split], visits[split], values[row[split]]
                        for further in range(quarter + 1, len(first) + 1):
                            row, inner, also = _leaves(members, further)
                            inner += (leaf[row] + 1) * (QUARTERS * LEAVES) + further * LEAVES
                            yield _placed(inner, visits[row] & also, members[row])

        return run

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, "int64"), np.zeros(0, "bool"), np.zeros(0, "int64")]
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns, strict=True)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last leaf may go on
            if last:
                yield _found([h[:last] for h in held], max_bits)
                held = [h[last:] for h in held]
        yield _found(held, max_bits)

    schema = "leaf long, visits boolean, fingerprint long"
    distinct = prints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
    large = np.zeros(0, "int64")
    if close > 1:
        distinct = materialize(distinct, "distinct-fingerprints")
        sizes = map_batches(distinct, spread(large), schema).groupBy("leaf").count()
        large = np.array([r.leaf for r in sizes.where(F.col("count") > largest_shard).collect()], "int64")  # at most every leaf of the trees
    shards = map_batches(distinct, spread(large), schema).repartition("leaf").sortWithinPartitions("leaf", "visits")
    return map_batches(shards, search, "a long, b long")


def _placed(leaf: np.ndarray, visits: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(visits), pa.array(values)], ["leaf", "visits", "fingerprint"])


def _found(rows: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    """Links within leaves that lie one after the other, residents before visitors."""
    leaf, visits, values = rows
    edges = np.flatnonzero(np.diff(leaf)) + 1
    a, b = [], []
    for start, end in zip([0, *edges], [*edges, len(leaf)], strict=True):
        own, residents = values[start:end].view("u8"), int((~visits[start:end]).sum())
        group = np.arange(len(own))
        for first in range(0, residents, 256):
            near = np.bitwise_count(own[first : min(residents, first + 256), None] ^ own) <= max_bits
            for i in np.flatnonzero(near.sum(axis=1) > 1):
                joined = np.unique(group[near[i]])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        linked = np.flatnonzero(group != np.arange(len(own)))
        a.append(own[linked].view("i8"))
        b.append(own[group[linked]].view("i8"))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([*x, np.zeros(0, "int64")])) for x in (a, b)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a component is
    the smallest id that can be reached through links.  Documents with equal fingerprints are one
    node of the graph, so copies are never paired.  Null ids keep their row but name no component.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _grouped(source, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(source: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``source`` without its texts, with the fingerprint, ``component_id`` and ``root`` (a fingerprint that names the component)."""
    kept = [c for c in source.columns if c != "text"]
    prints = materialize(fingerprints(source, shingle, keep=kept), "fingerprints")
    groups = connected_components(links(prints, max_bits)).withColumnsRenamed({"node": "fingerprint", "component": "root"})
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
    nodes = materialize(nodes, "fingerprint-groups")
    alone = nodes.where("root is null").select("fingerprint", F.col("first").alias("component_id"), F.col("fingerprint").alias("root"))
    linked = nodes.where("root is not null").withColumn("salt", F.pmod(F.xxhash64("fingerprint"), F.lit(SALTS)))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    named = linked.join(smallest, ["root", "salt"]).select("fingerprint", "component_id", "root")
    return prints.join(alone.union(named), "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, less all but the one with the smallest id of each near-duplicate group.

    Rows that share an id are told apart by their texts.  Documents without an id all stay.
    """
    content = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    named = docs.where(F.col(id_col).isNotNull())
    source = named.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), content.alias("__content"))
    first = _grouped(source, shingle, max_bits).groupBy("root").agg(F.min(F.struct("doc_id", "__content")).alias("first"))
    first = first.select(F.col("first.doc_id").alias(id_col), "first.__content")
    kept = named.withColumn("__content", content).join(first, [id_col, "__content"], "left_semi")
    return kept.dropDuplicates([id_col, "__content"]).select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
