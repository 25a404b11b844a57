"""NumPy interop via Arrow, for the few steps that Spark's built-in functions cannot express.

Spark groups the data into rows with bounded-size arrays; a vectorised kernel then processes those rows in batches.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ROWS_PER_CALL = 512


def map_arrays(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    input_cols: Sequence[str],
    output_schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to replace ``input_cols`` with the ``output_schema`` columns, one output row per input row.

    ``kernel`` takes one Arrow array per input column and returns one sequence per output column, with NaN for
    null. It is pickled by value, so the executors need NumPy and PyArrow but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_cols = passthrough_cols + output_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_CALL):
                chunk = batch.slice(start, _ROWS_PER_CALL)
                results = kernel(*(chunk[name] for name in input_cols))
                arrays = [
                    (
                        values.cast(arrow_type)
                        if isinstance(values, pa.Array)
                        else pa.array(values, arrow_type, from_pandas=True)
                    )
                    for values, arrow_type in zip(results, arrow_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    [chunk[name] for name in passthrough_cols] + arrays, result_cols
                )

    return df.mapInArrow(
        apply_kernel, StructType(passthrough_fields + output_schema.fields)
    )


def flatten(list_array: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Return the length of each list of structs, followed by one flattened array for each of ``fields``."""
    structs = list_array.flatten()
    return list_array.value_lengths().to_numpy(), *(
        structs.field(name).to_numpy() for name in fields
    )
