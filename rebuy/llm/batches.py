"""Apply a Python generator to DataFrame rows in small batches to limit memory usage."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rebuy.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

_ROWS_IN = 256
_ROWS_OUT = 10_000
_BYTES_OUT = 4 << 20


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
    buffers: bool = False,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, serializing input and output as Arrow batches.

    If ``buffers`` is set, input columns must be string or binary, and values are passed as zero-copy Arrow buffers.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches, buffers)), arrow_schema
        ),
        schema,
    )


def _batches_to_tuples(
    batches: Iterable[pa.RecordBatch], buffers: bool
) -> Iterator[tuple]:
    def to_list(column: pa.Array) -> list:
        return (
            [scalar.as_buffer() for scalar in column] if buffers else column.to_pylist()
        )

    for batch in batches:
        for start in range(0, len(batch), _ROWS_IN):
            yield from zip(*map(to_list, batch.slice(start, _ROWS_IN).columns))


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch_rows, approx_bytes = [], 0
    for row in rows:
        batch_rows.append(row)
        approx_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(batch_rows) == _ROWS_OUT or approx_bytes >= _BYTES_OUT:
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
            batch_rows, approx_bytes = [], 0
    if batch_rows:
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
