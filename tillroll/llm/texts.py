"""Apply a Python function to the texts of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handed to the function at once, about, so that only these exist as Python objects.
SLICE_BYTES = 1 << 20

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<binary>": pa.list_(pa.binary()),
}


def fresh_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(rows: DataFrame, text: str,
              prepare: Callable[[], Callable[[list[bytes]], Iterable[tuple]]],
              columns: Sequence[tuple[str, str]],
              keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of ``rows`` and the values computed from each text.

    ``prepare`` runs once per task and returns the function that turns a few
    texts, as UTF-8 bytes (null: empty), into one tuple each in the order of
    ``columns``, pairs of name and SQL type. The names must not be in ``keep``.
    """
    kept = [rows.schema[c] for c in keep]
    schema = T.StructType([*kept, *(
        T.StructField(name, T._parse_datatype_string(kind)) for name, kind in columns)])
    source = fresh_name(rows, "text_bytes")
    names = [f.name for f in schema]
    kinds = [_ARROW[kind] for _, kind in columns]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(0)), 0), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes.cumsum() // SLICE_BYTES)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                if part.num_rows:
                    # Handed on at once, since results can be larger than the texts.
                    values = zip(*measure([data or b"" for data in part.column(0).to_pylist()]))
                    made = [pa.array(list(v), type=kind) for v, kind in zip(values, kinds)]
                    yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=names)

    data = F.col(f"`{text}`").cast("binary").alias(source)
    return rows.select(data, *(F.col(f"`{c}`") for c in keep)).mapInArrow(run, schema)
