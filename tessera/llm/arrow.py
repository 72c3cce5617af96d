"""Running a Python function over Arrow batches next to the columns it reads."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.executor import ship_by_value


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with this package's code sent along to the workers."""
    ship_by_value()
    return df.mapInArrow(function, schema)


def by_value(thing: object) -> bytes:
    """``thing`` pickled with this package's code, so that workers without the package can load it."""
    ship_by_value()
    return cloudpickle.dumps(thing)


def utf8(column: Column | str) -> Column:
    """Text as its UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def with_outputs(
    df: DataFrame,
    inputs: list[Column],
    start: Callable[[], Callable[..., tuple]],
    fields: list[T.StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add output columns computed in Python from each row's inputs, next to every column or those named in ``keep``.

    ``start()`` runs once a task and returns the function of one row's inputs, which returns
    one value per field.  A column of ``df`` whose name equals an output's is replaced.
    """
    taken = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = [f"__in{i}" for i in range(len(inputs))]
    source = df.select(*(c.alias(n) for c, n in zip(inputs, names, strict=True)), *(df[_quoted(f.name)] for f in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        one = start()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            columns = [batch.column(i) for i in range(len(names))]
            rows = [one(*(c[i].as_py() for c in columns)) for i in range(batch.num_rows)]
            added = [pa.array([r[k] for r in rows], types[k]) for k in range(len(fields))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[len(names) :], *added], [*(f.name for f in kept), *(f.name for f in fields)]
            )

    return map_batches(source, run, T.StructType([*kept, *fields]))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
