"""Process each partition's rows sequentially (e.g. to write a file), using Arrow batches for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_CHUNK = 256


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's row iterator. Only a few hundred rows are Python objects at a time."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(transform(_iter_tuples(batches)))
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(transform_batches, schema)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_CHUNK).columns
                ),
                strict=True,
            )
