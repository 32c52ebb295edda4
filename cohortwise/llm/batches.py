"""Helpers for applying vectorized functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectorized code uses tens of times the input size in memory, and is fastest within the CPU cache.
CHUNK_BYTES = 1 << 19

TextFunction = Callable[
    [Iterator[pa.Array]], Iterator[dict[str, pa.Array | np.ndarray]]
]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``; an oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        )
        stop = max(start + 1, stop_at_limit)
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` using each string's byte length as its size."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark allows in strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in as_bytes(texts)], pa.string()
        )
    return texts.cast(pa.string())


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts as size-bounded chunks of valid UTF-8, preserving order."""
    for texts in batches:
        for row_slice in slice_by_bytes(texts, max_bytes):
            yield sanitize_utf8(texts[row_slice])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_pylist()


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's data buffer and the offsets into it."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing columns of the same names.

    The struct is wrapped in ``explode_outer`` so that filtering on a field does not recompute it.
    """
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, F.explode_outer(F.array(struct)))
    fields = df.schema[temp_column].dataType.fieldNames()
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def map_text_chunks(
    function: TextFunction,
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from a text column with an Arrow UDF, treating nulls as empty.

    ``function`` is called once per task with an iterator over text chunks. For each chunk it
    yields one array per field of ``schema``. Only the text column is sent to the Python worker.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fields in function(iter_text_chunks(batches, max_bytes)):
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(process_batches, schema)(text_or_empty(column))
