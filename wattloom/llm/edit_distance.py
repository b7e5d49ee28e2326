"""Banded bit-parallel edit distance as a Spark expression.

Each edit matrix column is stored as two bit vectors of +1 and -1 deltas, covering only the diagonals within the edit
limit (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    encode,
    getbit,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
)

from wattloom.llm.frames import let

MAX_EDITS = 30


def _utf32_substring(utf32: Column, start: Column, count: Column | int = 1) -> Column:
    """Return ``count`` characters from the zero-based ``start``. UTF-32 is fixed-width, so no scan is needed."""
    return substring(utf32, start * 4 + 1, lit(count) * 4)


def _common_run_length(
    limit: Column, segments_match: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of a common prefix or suffix, up to ``limit``, by binary search.

    ``segments_match(offset, length)`` compares the next segment of the two strings.
    """
    strides = lit([1 << power for power in range(28, -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda offset, stride: when(offset + stride > limit, offset)
        .when(segments_match(offset, stride), offset + stride)
        .otherwise(offset),
    )


def _band_scan(
    a: Column,
    b: Column,
    start: Column,
    stop: Column,
    length_diff: Column,
    max_edits: int,
) -> Column:
    """Return the distance after scanning the matrix columns for characters ``start`` to ``stop`` of ``a``.

    ``length_diff`` is the length of ``b`` minus that of ``a``. Bit k of column j represents row j + k - max_edits.
    The score tracks the diagonal that ends in the last cell. It never decreases along that diagonal, so the
    remaining columns are skipped once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_diagonal_mask = (1 << max_edits) - 1

    def build_state(
        vertical_pos: Column, vertical_neg: Column, score: Column
    ) -> Column:
        return struct(
            vertical_pos.cast("long").alias("up"),
            vertical_neg.cast("long").alias("down"),
            score.alias("score"),
        )

    def advance(state: Column, position: Column) -> Column:
        vertical_pos = state["up"]
        vertical_neg = state["down"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos)
                .bitwiseXOR(vertical_pos)
                .bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_diagonal = shiftright(diagonal_zero, 1)
            return build_state(
                horizontal_neg.bitwiseOR(
                    bitwise_not(shifted_diagonal.bitwiseOR(horizontal_pos))
                ).bitwiseAND(band_mask),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state["score"] + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        match_mask = sum(
            shiftleft(
                (
                    _utf32_substring(b, position + (bit - max_edits))
                    == _utf32_substring(a, position)
                ).cast("long"),
                bit,
            )
            for bit in range(2 * max_edits + 1)
        )
        return when(state["score"] > max_edits, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), compute_next_state)
        )

    initial_state = build_state(
        lit(band_mask - above_diagonal_mask),
        lit(above_diagonal_mask),
        F.abs(length_diff),
    )
    return when(
        start < stop, aggregate(sequence(start, stop - 1), initial_state, advance)
    ).otherwise(initial_state)["score"]


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance between two strings, capped at ``max_edits + 1``.

    The common prefix and suffix are skipped first. The result is null if either string is null.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds from 0 to {MAX_EDITS} edits, not {max_edits}")

    def compute_distance(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        n = shiftright(F.length(a), 2)
        m = shiftright(F.length(b), 2)

        def prefixes_match(offset: Column, length: Column) -> Column:
            return _utf32_substring(a, offset, length) == _utf32_substring(
                b, offset, length
            )

        def suffixes_match(offset: Column, length: Column) -> Column:
            return _utf32_substring(a, n - offset - length, length) == _utf32_substring(
                b, m - offset - length, length
            )

        def scan_after_prefix(prefix_length: Column) -> Column:
            stop = n - _common_run_length(least(n, m) - prefix_length, suffixes_match)
            return let(
                stop, lambda end: _band_scan(a, b, prefix_length, end, m - n, max_edits)
            )

        abs_length_diff = F.abs(m - n)
        return when(abs_length_diff > max_edits, max_edits + 1).when(
            abs_length_diff <= max_edits,
            let(_common_run_length(least(n, m), prefixes_match), scan_after_prefix),
        )

    return let(array(encode(left, "UTF-32"), encode(right, "UTF-32")), compute_distance)
