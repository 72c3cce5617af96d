"""Packing examples into training sequences under several limits at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow import map_batches
from tessera.llm.encoder import Encoder

#: Pieces that a task hands on at a time: 2 MB of full sequences, held by the Python worker and by the executor.
BATCH = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold.  ``waiting`` pieces at most are kept in a task before they are packed."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    waiting: int = 8192


def dot_product_bins(sizes, capacity):
    """Vector bin packing: the bin and the place in it of every item.

    ``sizes`` is an item by dimension array, ``capacity`` the limit of each dimension.  One bin
    is open at a time.  Of the items that still fit, it takes the one whose sizes have the
    largest dot product with the room left, both as shares of the capacity, so items that need
    what the bin has most of go first.  Every item must fit an empty bin.
    """
    import numpy as np

    sizes, capacity = np.asarray(sizes, "int64"), np.asarray(capacity, "int64")
    shares = sizes / capacity
    bins, places = np.zeros(len(sizes), "int64"), np.zeros(len(sizes), "int64")
    left = np.arange(len(sizes))
    for bin_no in range(len(sizes)):
        if not len(left):
            break
        room, open_to, inside = capacity.copy(), left, []
        while len(open_to := open_to[(sizes[open_to] <= room).all(axis=1)]):
            best = open_to[np.argmax(shares[open_to] @ (room / capacity))]
            bins[best], places[best] = bin_no, len(inside)
            inside.append(best)
            room = room - sizes[best]
            open_to = open_to[open_to != best]
        left = left[~np.isin(left, inside)]
    return bins, places


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    loss_from: str | None = None,
) -> DataFrame:
    """Cut documents into pieces and place each piece in a sequence.

    A document is its token ids and an end id of 0.  Stretches of a full sequence are cut off
    from its start; what is left is one more piece, packed with others by ``dot_product_bins``.
    ``loss_from`` names a column with the number of leading tokens (a prompt) that bear no loss;
    null or no column means that all bear loss.  With a ``loss_tokens`` limit below ``tokens``,
    full stretches are cut at the lower of both.

    Returns a row per piece: the id, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Null texts are
    empty, so they hold the end id alone.  Rows with a null or repeated id are documents of their
    own.  Each task packs what it reads, so nothing is shuffled and memory is bounded by
    ``limits.waiting`` pieces.
    """
    full = min(limits.tokens, limits.loss_tokens)
    prompt = F.coalesce(F.col(loss_from).cast("long"), F.lit(0)) if loss_from else F.lit(0).cast("long")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    schema = T.StructType(
        [
            source.schema["doc_id"],
            *(T.StructField(n, T.LongType()) for n in ("start", "length")),
            T.StructField("ids", T.BinaryType()),
            *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, out_schema = Encoder(vocabulary), to_arrow_schema(schema)
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        bearing: list[int] = []

        def placed() -> Iterator[tuple]:
            nonlocal next_id
            lengths = [piece[2] for piece in waiting]
            sizes = np.column_stack([lengths, np.ones(len(waiting), "int64"), bearing])
            bins, places = dot_product_bins(sizes, [limits.tokens, limits.segments, limits.loss_tokens])
            offset, last = 0, -1
            for i in np.lexsort((places, bins)):
                offset = offset if bins[i] == last else 0
                last = bins[i]
                yield *waiting[i], next_id + int(last), offset
                offset += lengths[i]
            next_id += int(bins.max()) + 1
            waiting.clear()
            bearing.clear()

        def packed() -> Iterator[tuple]:
            nonlocal next_id
            for doc_id, text, prompt in ((x.as_py() for x in row) for batch in batches for row in zip(*batch.columns, strict=True)):
                ids = np.append(encoder.ids(text or ""), np.uint32(0)).astype("<u4", copy=False)
                for start in range(0, len(ids), full):
                    part = ids[start : start + full]
                    piece = (doc_id, start, len(part), part.tobytes(), len(ids))
                    if len(part) == limits.tokens:
                        yield *piece, next_id, 0
                        next_id += 1
                    else:
                        waiting.append(piece)
                        bearing.append(min(len(part), max(0, start + len(part) - max(0, prompt))))
                if len(waiting) >= limits.waiting:
                    yield from placed()
            if waiting:
                yield from placed()

        rows = packed()
        while some := list(islice(rows, BATCH)):
            columns = zip(zip(*some, strict=True), out_schema, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=out_schema)

    return map_batches(source, pack, schema)
