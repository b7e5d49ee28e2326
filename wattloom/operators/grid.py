"""Align tables with different timestamps on one regular grid, in a single shuffle.

Resampling each table and joining the results would shuffle every table at full grid resolution. Instead, input rows
are shuffled in compressed batches by grid chunk. Each chunk then generates its steps and looks up the nearest rows
of every table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from wattloom.functions.numbers import floor_div
from wattloom.functions.sql import aggregate, assign, listed, quoted
from wattloom.functions.times import MICROSECOND, to_micros
from wattloom.operators.groups import Columns, TimeBucket, Groups, in_order, integers
from wattloom.operators.reshape import union_by_name
from wattloom.operators.sampling import SamplingStrategy, sample
from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Track:
    """A table to resample, with keys, a unique ``ts`` and double columns. Rows are used as is, so fill nulls first.

    A step with no matching row is left null (``exact``), forward-filled (``forward``) or linearly interpolated
    (``linear``). Steps before the first row are null unless ``leading`` fills them from that row, and steps after
    the last row are null unless ``trailing`` does the same.
    """

    rows: DataFrame
    method: Literal["exact", "forward", "linear"]
    leading: bool = False
    trailing: bool = False


def _get_boundary_points(*tracks: pa.Table) -> Columns:
    """Return the first and last point of each track in a chunk."""
    boundaries = {"_track": [], "_point": []}
    for track_index, rows in enumerate(tracks):
        timestamps = integers(rows["_at"])
        for row_index in (
            {timestamps.argmin(), timestamps.argmax()} if len(timestamps) else ()
        ):
            boundaries["_track"].append(track_index)
            boundaries["_point"].append(
                {
                    "at": timestamps[row_index],
                    "values": [
                        column[row_index].as_py() for column in rows.columns[1:]
                    ],
                }
            )
    return boundaries


def _sample_chunk(
    *tables: pa.Table, samplings: Sequence[SamplingStrategy], width: int
) -> Columns:
    """Resample one chunk. ``tables`` has one table per track, followed by one with the spans and cross-chunk points."""
    *tracks, side_input = tables
    spans = side_input.filter(side_input["_span"].is_valid())
    steps = [
        np.arange(first, last + 1, width)
        for first, last in zip(integers(spans["_from"]), integers(spans["_to"]))
    ]
    timestamps = np.concatenate([np.empty(0, np.int64), *steps])
    repeated_spans = spans["_span"].take(
        np.repeat(np.arange(len(steps)), [len(span_steps) for span_steps in steps])
    )
    grid = {
        field.name: values
        for field, values in zip(repeated_spans.type, repeated_spans.flatten())
    }
    grid["ts"] = pa.array(timestamps, pa.timestamp("us"))
    cross_chunk_points = (
        side_input.select(["_track", "_point"]).drop_null().to_pylist()
        if "_point" in side_input.column_names
        else []
    )
    for track_index, (rows, strategy) in enumerate(zip(tracks, samplings)):
        if adjacent_rows := [
            [row["_point"]["at"], *row["_point"]["values"]]
            for row in cross_chunk_points
            if row["_track"] == track_index
        ]:
            rows = pa.concat_tables(
                [rows, pa.table(list(zip(*adjacent_rows)), schema=rows.schema)]
            ).combine_chunks()
        point_times, *columns = in_order(rows, "_at").columns
        grid.update(
            zip(
                rows.column_names[1:],
                sample(integers(point_times), columns, timestamps, strategy),
            )
        )
    return grid


def _find_adjacent_chunk_points(
    points: DataFrame, chunks: DataFrame, keys: Sequence[str], tracks: Sequence[int]
) -> DataFrame:
    """Find the nearest points in earlier and later chunks for each grid chunk and track."""
    track_ids = ", ".join(map(str, tracks))
    lookup_rows = chunks.selectExpr(
        *map(quoted, keys), "_chunk", f"explode(array({track_ids})) AS _track"
    )
    boundaries = aggregate(
        points.filter(f"_track IN ({track_ids})").unionByName(
            lookup_rows, allowMissingColumns=True
        ),
        [*keys, "_chunk", "_track"],
        _first="min_by(_point, _point.at)",
        _last="max_by(_point, _point.at)",
        _asks="bool_or(_point IS NULL)",
    )
    window_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {listed([*keys, '_track'])} ORDER BY _chunk)"
    )
    neighbours = assign(
        boundaries,
        _far=f"array(lag(_last) {window_clause}, lead(_first) {window_clause})",
    ).filter("_asks")
    return neighbours.selectExpr(
        *map(quoted, keys), "_chunk", "_track", "explode(_far) AS _point"
    ).dropna(subset="_point")


def sample_on_grid(
    spans: DataFrame,
    tracks: Sequence[Track],
    keys: Sequence[str],
    step: timedelta,
    chunk_steps: int = 16_128,
) -> DataFrame:
    """Return one row per span and step from ``span_start`` to ``span_end``, with ``ts`` and all track columns.

    Span bounds must align with the grid. Other span columns are preserved. Rows are sorted by time within each chunk.
    """
    step_micros = step // MICROSECOND
    chunk_micros = step_micros * chunk_steps
    columns = [
        [column for column in track.rows.columns if column not in (*keys, "ts")]
        for track in tracks
    ]
    track_dfs = [
        track.rows.selectExpr(
            *map(quoted, keys), "cast(ts AS timestamp_ntz) AS _at", *map(quoted, names)
        )
        for track, names in zip(tracks, columns)
    ]
    groups = Groups.of(track_dfs, keys, TimeBucket("_chunk", "_at", chunk_micros))
    first_chunk, last_chunk = (
        floor_div(to_micros(bound), chunk_micros)
        for bound in ("span_start", "span_end")
    )
    chunks = spans.selectExpr(
        *map(quoted, keys),
        f"explode(sequence({first_chunk}, {last_chunk})) AS _chunk",
        f"struct({listed(column for column in spans.columns if column not in keys)}) AS _span",
    )
    side_input = assign(
        chunks,
        _from=f"greatest({to_micros('_span.span_start')}, _chunk * {chunk_micros}L)",
        _to=f"least({to_micros('_span.span_end')}, _chunk * {chunk_micros}L + {chunk_micros - step_micros}L)",
    )
    if cross_chunk_tracks := [
        i
        for i, track in enumerate(tracks)
        if track.method != "exact" or track.leading or track.trailing
    ]:
        boundary_schema = StructType.fromDDL(
            "_track int, _point struct<at: bigint, values: array<double>>"
        )
        side_input = union_by_name(
            [
                side_input,
                _find_adjacent_chunk_points(
                    groups.apply(_get_boundary_points, boundary_schema),
                    chunks,
                    keys,
                    cross_chunk_tracks,
                ),
            ]
        )
    fields = [
        *(field for field in spans.schema if field.name not in keys),
        StructField("ts", TimestampNTZType()),
        *(
            track.rows.schema[name]
            for track, names in zip(tracks, columns)
            for name in names
        ),
    ]
    samplings = [
        SamplingStrategy(track.method, track.leading, track.trailing)
        for track in tracks
    ]
    return groups.apply(
        partial(_sample_chunk, samplings=samplings, width=step_micros),
        fields,
        side_input,
    ).drop("_chunk")
