"""Process groups of bounded size, such as one week of a series, as Arrow tables.

Consecutive rows of a series repeat their keys and many of their values. Packing them into one compressed row per
group before the shuffle greatly reduces both the shuffle size and the number of rows Spark has to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from wattloom.functions.sql import assign, quoted
from wattloom.functions.times import MICROSECOND
from wattloom.session import disable_arrow_byte_limit, pickle_module_by_value
from wattloom.settings import WEEK

pickle_module_by_value(__name__)

_BUFFER_BYTES = 32 << 20
_DECIMAL_SCALES = np.array([1.0, 10.0, 100.0, 1000.0, 10_000.0])
_PROBED_VALUES, _FEWEST_DECIMALS = 64, 256

Columns = Mapping[str, pa.Array | pa.ChunkedArray]


class TimeBucket(NamedTuple):
    """A derived grouping key, ``name``, that buckets the ``time`` column into intervals of ``width`` microseconds.

    It is computed on whole batches because timestamp arithmetic in SQL allocates several calendar objects per row.
    """

    name: str
    time: str
    width: int


def integers(column: pa.ChunkedArray) -> np.ndarray:
    """Convert integers or microsecond timestamps to an int64 array, replacing nulls with 0."""
    return column.cast(pa.int64()).fill_null(0).to_numpy()


def in_order(rows: pa.Table, *order: str) -> pa.Table:
    """Sort rows in ascending order with nulls first, matching Spark."""
    if _is_delta_encodable(rows[order[0]]):
        sort_key = integers(rows[order[0]])
        if (sort_key[1:] > sort_key[:-1]).all():
            return rows
        if len(order) == 1:
            # Unlike Arrow's sort, NumPy's stable sort takes advantage of already sorted runs.
            return rows.take(np.argsort(sort_key, kind="stable"))
    return rows.sort_by(
        [(name, "ascending") for name in order], null_placement="at_start"
    )


def columns_of(rows: pa.Table) -> Columns:
    return dict(zip(rows.column_names, rows.columns))


def _nullable(fields: Iterable[StructField]) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in fields])


def _with_positional_names(df: DataFrame, keys: Sequence[StructField]) -> DataFrame:
    """Rename columns by position, because Arrow functions reject names containing periods.

    Keys come first and are cast so that they hash consistently across tables.
    """
    key_exprs = {
        key.name: f"cast({quoted(key.name)} AS {key.dataType.simpleString()})"
        for key in keys
    }
    columns = [
        *key_exprs.values(),
        *(quoted(column) for column in df.columns if column not in key_exprs),
    ]
    return df.selectExpr(*(f"{column} AS _{i}" for i, column in enumerate(columns)))


def _repartition_by_keys(df: DataFrame, keys: int) -> DataFrame:
    """Repartition by the first ``keys`` columns into the configured number of shuffle partitions, or one per core.

    Without an explicit count, Spark would coalesce partitions based on their compressed size.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(int(num_partitions), *df.columns[:keys])


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _is_delta_encodable(column: pa.Array) -> bool:
    return (
        pa.types.is_int64(column.type) or pa.types.is_timestamp(column.type)
    ) and not column.null_count


def _encode_doubles(column: pa.Array) -> pa.Array:
    """Losslessly encode doubles as integers at the best-fitting decimal scale, plus XOR residuals.

    Prices and readings have few decimal digits, but their 64-bit representations look random and compress poorly.
    """
    values = column.fill_null(0).to_numpy()
    scales = _DECIMAL_SCALES[:, None]
    sample = values[:: len(values) // _PROBED_VALUES]
    with np.errstate(all="ignore"):
        match_rates = (
            np.rint(sample * scales).astype(np.int32) / scales == sample
        ).mean(axis=1)
        if match_rates.max() < 0.5:
            return column
        scale = _DECIMAL_SCALES[match_rates.argmax()]
        scaled = np.rint(values * scale).astype(np.int32)
    # Zigzag encoding followed by a byte stream split produces long runs of zeros.
    byte_streams = (
        ((scaled << 1) ^ (scaled >> 31))
        .view(np.uint8)
        .reshape(-1, 4)
        .T.ravel()
        .view(np.uint32)
    )
    residuals = values.view(np.int64) ^ (scaled / scale).view(np.int64)
    arrays = [
        np.full(len(values), match_rates.argmax(), np.uint8),
        byte_streams,
        residuals,
    ]
    return pa.StructArray.from_arrays(
        arrays, ["places", "ranked", "rest"], mask=column.is_null()
    )


def _decode_doubles(encoded: pa.StructArray) -> pa.Array:
    """Decode the output of :func:`_encode_doubles`."""
    decimal_places, byte_streams, residuals = (
        encoded.field(i).to_numpy() for i in range(3)
    )
    zigzag = (
        np.stack(byte_streams.view(np.uint8).reshape(4, -1), axis=1)
        .ravel()
        .view(np.uint32)
    )
    scaled = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int32)
    bits = (scaled / _DECIMAL_SCALES[decimal_places[0]]).view(np.int64) ^ residuals
    return pa.array(
        bits.view(float),
        mask=np.asarray(encoded.is_null()) if encoded.null_count else None,
    )


def _encode_column(column: pa.Array) -> pa.Array:
    """Encode a column so that it compresses well.

    Uses dictionary encoding for strings, delta encoding for timestamps and int64, and scaled integers for doubles.
    """
    if _is_delta_encodable(column):
        return pa.array(np.diff(column.view(pa.int64()).to_numpy(), prepend=0))
    if pa.types.is_float64(column.type) and len(column) >= _FEWEST_DECIMALS:
        return _encode_doubles(column)
    return column.dictionary_encode() if pa.types.is_string(column.type) else column


def _serialize_rows(rows: pa.RecordBatch) -> pa.Buffer:
    encoded = pa.record_batch(
        list(map(_encode_column, rows.columns)), [""] * rows.num_columns
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, encoded.schema) as stream:
        stream.write_batch(encoded)
    return sink.getvalue()


def _decode_column(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """Decode the output of :func:`_encode_column`."""
    if _is_delta_encodable(column):
        return pa.array(column.to_numpy().cumsum()).view(kind)
    if pa.types.is_float64(kind) and pa.types.is_struct(column.type):
        return _decode_doubles(column)
    return column.dictionary_decode() if pa.types.is_dictionary(column.type) else column


def _group_by_keys(
    keys: pa.Table, rows: pa.Table
) -> tuple[pa.Table, list[pa.RecordBatch]]:
    """Return the distinct keys and one record batch per key."""
    numbered = keys.append_column("_row", pa.array(np.arange(len(rows))))
    groups = numbered.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "list")]
    )
    row_indices = groups["_row_list"].combine_chunks()
    (grouped,) = rows.take(row_indices.values).combine_chunks().to_batches()
    group_batches = [
        grouped[start:end] for start, end in pairwise(row_indices.offsets.to_pylist())
    ]
    return groups.select(keys.column_names), group_batches


def _pack(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    schema: pa.Schema,
    cut: TimeBucket | None,
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for rows in _buffer_batches(batches):
        key_table = rows.select(keys)
        values = rows.drop_columns(keys).rename_columns(schema.names).cast(schema)
        if cut:
            timestamps = values[cut.time]
            bucket_ids = integers(timestamps.cast(pa.timestamp("us"))) // cut.width
            key_table = key_table.append_column(
                cut.name, pa.array(bucket_ids, mask=timestamps.is_null().to_numpy())
            )
        group_keys, group_batches = _group_by_keys(key_table, values)
        serialized = list(map(_serialize_rows, group_batches))
        compressed = pa.array(
            [codec.compress(buffer, asbytes=True) for buffer in serialized], pa.binary()
        )
        sizes = pa.array([buffer.size for buffer in serialized], pa.int64())
        yield from group_keys.append_column("_pack", compressed).append_column(
            "_size", sizes
        ).to_batches()


def _unpack(packed_rows: pa.Table, schemas: Sequence[pa.Schema]) -> list[pa.Table]:
    codec = pa.Codec("zstd")
    batches = [[] for _ in schemas]
    for table_index, payload, size in zip(
        *(packed_rows[name].to_pylist() for name in ("_table", "_pack", "_size"))
    ):
        encoded, schema = (
            pa.ipc.open_stream(codec.decompress(payload, size)).read_next_batch(),
            schemas[table_index],
        )
        batches[table_index].append(
            pa.record_batch(
                list(map(_decode_column, encoded.columns, schema.types)), schema=schema
            )
        )
    return [
        pa.Table.from_batches(table_batches, schema).combine_chunks()
        for table_batches, schema in zip(batches, schemas)
    ]


@dataclass(frozen=True)
class Groups:
    """Rows from one or more tables, partitioned by their shared keys. Multiple operations reuse the same shuffle."""

    packs: DataFrame
    keys: list[StructField]
    schemas: list[pa.Schema]

    @classmethod
    def of(
        cls,
        tables: Sequence[DataFrame],
        keys: Sequence[str],
        cut: TimeBucket | None = None,
    ) -> Groups:
        disable_arrow_byte_limit(tables[0].sparkSession)
        key_fields = [tables[0].schema[key] for key in keys]
        schemas = []
        packed_dfs = []
        bucket_fields = [StructField(cut.name, LongType())] if cut else []
        for table_index, table in enumerate(tables):
            schemas.append(
                to_arrow_schema(
                    _nullable(field for field in table.schema if field.name not in keys)
                )
            )
            rows = _with_positional_names(table, key_fields)
            packed_schema = (
                _nullable([*rows.schema[: len(keys)], *bucket_fields])
                .add("_pack", "binary")
                .add("_size", "long")
            )
            pack_batches = partial(
                _pack, keys=rows.columns[: len(keys)], schema=schemas[-1], cut=cut
            )
            packed_dfs.append(
                assign(
                    rows.mapInArrow(pack_batches, packed_schema),
                    _table=str(table_index),
                )
            )
        key_fields += bucket_fields
        return cls(
            _repartition_by_keys(
                reduce(lambda left, right: left.union(right), packed_dfs),
                len(key_fields),
            ),
            key_fields,
            schemas,
        )

    @classmethod
    def by_week(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time: str,
        *others: DataFrame,
        weeks: int = 1,
    ) -> Groups:
        """Group one or more tables by ``time`` in buckets of ``weeks`` weeks, and by the remaining keys."""
        bucket = TimeBucket("_week", time, weeks * WEEK // MICROSECOND)
        return cls.of([df, *others], [key for key in keys if key != time], bucket)

    def apply(
        self,
        function: Callable[..., Columns],
        fields: Iterable[StructField],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``function`` to each group and return the keys plus the output ``fields``.

        The function receives the group's tables without their key columns. ``side_input`` is cogrouped by the same
        keys and its rows are passed last. Keys that appear only in ``side_input`` also form groups.
        """
        keys = [key.name for key in self.keys]
        schemas = self.schemas
        output_schema = _nullable([*self.keys, *fields])
        arrow_schema = to_arrow_schema(output_schema)

        def process_group(key: tuple, *tables: pa.Table) -> pa.Table:
            result = pa.table(function(*tables))
            for name, value in zip(keys, key):
                result = result.append_column(name, pa.repeat(value, len(result)))
            return result.select(arrow_schema.names).cast(arrow_schema)

        groups = self.packs.groupBy(self.packs.columns[: len(keys)])
        if side_input is None:
            return groups.applyInArrow(
                lambda key, packed_rows: process_group(
                    key, *_unpack(packed_rows, schemas)
                ),
                output_schema,
            )
        side_columns = [
            *keys,
            *(column for column in side_input.columns if column not in keys),
        ]
        side_df = _repartition_by_keys(
            _with_positional_names(side_input, self.keys), len(keys)
        )
        return groups.cogroup(
            side_df.groupBy(side_df.columns[: len(keys)])
        ).applyInArrow(
            lambda key, packed_rows, rows: process_group(
                key, *_unpack(packed_rows, schemas), rows.rename_columns(side_columns)
            ),
            output_schema,
        )


def apply_to_parts(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    fields: Iterable[StructField],
) -> DataFrame:
    """Like :meth:`Groups.apply`, but without a shuffle, so a group may be split across several bounded batches."""
    disable_arrow_byte_limit(df.sparkSession)
    keys, value_columns = list(keys), [
        column for column in df.columns if column not in keys
    ]
    output_schema = _nullable([*(df.schema[key] for key in keys), *fields])
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buffer_batches(batches):
            rows = rows.rename_columns([*keys, *value_columns])
            key_table = (
                rows.select(keys)
                if keys
                else pa.table({"_all": pa.repeat(0, len(rows))})
            )
            group_keys, group_batches = _group_by_keys(
                key_table, rows.select(value_columns)
            )
            for group_index, batch in enumerate(group_batches):
                result = pa.table(function(pa.table(batch)))
                for key in keys:
                    result = result.append_column(
                        key, pa.repeat(group_keys[key][group_index], len(result))
                    )
                yield from result.select(arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    return _with_positional_names(df, output_schema[: len(keys)]).mapInArrow(
        process_batches, output_schema
    )
