"""Arrow and NumPy helpers for use inside Spark tasks. Each task holds a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.frames import sanitized_text
from wattloom.session import set_arrow_byte_limit

MAX_BATCH_BYTES = 2 << 20
WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``limit``."""
    boundaries = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1, append=-1)
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def slice_by_bytes(values: pa.Array, limit: int = MAX_BATCH_BYTES) -> list[slice]:
    """Split a non-null string or binary array into slices by byte size. See :func:`runs`."""
    return runs(pc.binary_length(values).to_numpy() + 1, limit)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def build_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and offsets. Inverse of :func:`flatten_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as dictionary-encoded words. Text i has ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each word occurrence in the batch."""
        sums = np.zeros(len(self.bounds) - 1)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII separators and lowercase ASCII letters. ``separators`` must include a space."""
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    word_mask = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    words = build_string_array(
        data.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. By default, the JVM and worker can each hold 64 MB or more."""
    set_arrow_byte_limit(spark, 2 * MAX_BATCH_BYTES)


def map_texts(batch_fn: Callable[[pa.Array], Mapping[str, Any]], ddl: str) -> Column:
    """Compute a struct per document. ``batch_fn`` takes a batch of complete texts and returns one array per field."""
    _limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(ddl)
    schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.record_batch(batch_fn(texts[row_slice])).select(
                    schema.names
                ).cast(schema).to_struct_array()

    return arrow_udf(process_batches, return_type)(sanitized_text())


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size vectors that ``batch_fn`` returns per batch, first within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(size))
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    set_arrow_byte_limit(df.sparkSession)
    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size).astype(np.float64)
