"""Python steps over Arrow batches: row by row in slices, or group by group.

Both helpers hold one slice or one group in memory, never a whole partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def python_values(column: pa.Array) -> list:
    """``column.to_pylist()`` in a fraction of the time, as numbers, texts and nested values are converted column by column."""
    kind, empty = column.type, np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)) if column.null_count else ()
    if pa.types.is_list(kind):
        flat = python_values(column.flatten())
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
        values = [flat[first:last] for first, last in zip([0, *ends], ends)]
    elif pa.types.is_struct(kind) and kind.num_fields:
        names = [field.name for field in kind]
        values = [dict(zip(names, row)) for row in zip(*map(python_values, column.flatten()), strict=True)]
    elif pa.types.is_integer(kind):
        values = (column.fill_null(0) if len(empty) else column).to_numpy().tolist()
    elif pa.types.is_string(kind) or pa.types.is_binary(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    else:
        return column.to_pylist()
    for at in empty:
        values[at] = None
    return values


def map_slices(df: DataFrame, function: Callable[..., list[tuple]], schema: str, rows: int = 256) -> DataFrame:
    """Rows made from slices of the input.

    ``function`` gets one list per column of ``df`` for at most ``rows`` rows and returns
    the output rows as tuples.  No shuffle; order within a partition is kept.
    """
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                made = function(*map(python_values, batch.slice(start, rows).columns))
                if made:
                    yield _record_batch(made, arrow)

    return df.mapInArrow(run, out)


def map_groups(df: DataFrame, keys: Sequence[str], function: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Rows made from each group of equal ``keys`` (non-null integers).

    ``function`` gets the Arrow columns of one group, keys included, in the order of
    ``df``.  Many small groups share a batch, so a group costs microseconds; callers keep
    groups bounded.
    """
    out = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out)
    at = [df.columns.index(k) for k in keys]

    def run(batches):
        held: list[pa.RecordBatch] = []
        made: list[tuple] = []

        def key_of(batch, row):
            return tuple(batch.column(i)[row].as_py() for i in at)

        def close():
            if held:
                group = pa.Table.from_batches(held).combine_chunks()
                made.extend(function(*(c.combine_chunks() for c in group.columns)))
                held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            codes = [batch.column(i).to_numpy(zero_copy_only=False) for i in at]
            cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in codes])) + 1
            edges = [0, *cuts.tolist(), batch.num_rows]
            if held and key_of(held[-1], 0) != key_of(batch, 0):
                close()
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                if first:
                    close()
                held.append(batch.slice(first, last - first))
                if len(made) >= 4096:
                    yield _record_batch(made, arrow)
                    made.clear()
        close()
        if made:
            yield _record_batch(made, arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, out)
