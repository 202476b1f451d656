"""Running a Python function over a text column, one bounded slice at a time.

Spark deals the rows out; each task receives Arrow batches, cuts them into
slices of a few megabytes of text, and adds the columns that the function
computes. Nothing larger than one slice (or one text, if a single text is
longer) is held in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 4_000_000

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``SLICE_BYTES`` of text at most."""
    start, held = 0, 0
    values = batch.column(column)
    lengths = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    for row, length in enumerate(lengths(values).to_pylist()):
        length = length or 0
        if held and held + length > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def record_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """An Arrow batch of rows given as tuples."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names
    )


def with_computed(
    df: DataFrame,
    text: str,
    fields: Sequence[tuple[str, str]],
    compute: Callable[[], Callable[..., Sequence[Sequence]]],
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``fields`` (name, type) computed from the column ``text``.

    ``compute`` is called once per task and returns the function that turns a
    list of texts (a null text arrives as the empty string) into one list of
    values per field; the values of the columns ``also`` go to the function as
    further lists. ``keep`` names the columns carried along, all by default. A
    kept column whose name clashes with a new one gives way to it.
    """
    new = {name.lower() for name, _ in fields}
    wanted = dict.fromkeys(df.columns if keep is None else keep)
    kept = [c for c in wanted if c.lower() not in new]
    carried = list(dict.fromkeys([*kept, text, *also]))
    source = df.select(*(df[c] for c in carried))
    schema = StructType(
        [source.schema[c] for c in kept]
        + [StructField(name, _parse_datatype_string(kind)) for name, kind in fields]
    )
    at, arrow = carried.index(text), [ARROW_TYPES[kind] for _, kind in fields]
    names = [*kept, *(name for name, _ in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in text_slices(batch, at):
                values = function(
                    [t or "" for t in part.column(at).to_pylist()],
                    *(part.column(carried.index(c)).to_pylist() for c in also),
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))]
                    + [pa.array(v, type=t) for v, t in zip(values, arrow, strict=True)],
                    names=names,
                )

    return source.mapInArrow(run, schema)
