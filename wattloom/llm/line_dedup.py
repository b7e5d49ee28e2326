"""Remove exact and near-duplicate lines by edit distance, using only DataFrame functions.

If a line is split into t + 1 segments, t edits leave at least one segment intact and near its original offset (Li et
al., "Pass-Join", 2011). Each distinct line is indexed by its segments and, for each possible match length, probes the
substrings where those segments could appear. Lines that share a bucket are verified with banded bit-parallel edit
distance.

For most lines, only digests and keys are shuffled. Text is joined back only for lines that share a bucket.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wattloom.llm.edit_distance import bounded_edit_distance
from wattloom.llm.frames import (
    broadcast_if_small,
    document_key,
    join_by_document,
    selective_join,
    let,
    bloom_prefilter,
    union_all,
    sanitized_text,
)
from wattloom.sources.scratch import materialize, working_tables

_LINE_COLUMNS = ("place", "line", "parities")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per trimmed ``line``, with its position (document key and line number) in ``place``."""
    # Compute the key before the explode; in the same select it would hash the full text once per line.
    keyed = documents.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    return keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    ).select(
        struct("document", "line_no").alias("place"),
        btrim("line", lit(" \t\r")).alias("line"),
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return length / segment count, truncated to four significant bits so that similar lengths share an index."""
    width = greatest((length / (max_edits + 1)).cast("int"), lit(1))
    return width - width % F.pow(2, greatest(floor(log2(width)) - 3, lit(0))).cast(
        "int"
    )


def _segment_keys(width: Column, max_edits: int) -> Column:
    """Build the bucket keys for one segment width: the line's own segments first, then the shifted probe substrings.

    At least one intact segment has no more edits than segments on either side of it. Each segment is therefore
    anchored to the nearer end of the line and shifts by at most the number of segments between it and that end.
    """
    max_shift = {
        segment: min(segment, max_edits - segment) for segment in range(max_edits + 1)
    }
    probes = [
        (segment, shift)
        for segment in max_shift
        for shift in range(-max_shift[segment], max_shift[segment] + 1)
    ]

    def hash_segment(segment: int, shift: int) -> Column:
        start = (
            width * segment
            if segment == max_shift[segment]
            else col("length") - width * (max_shift[segment] + 1)
        )
        return xxhash64(
            lit(segment), width, substring("line", start + (shift + 1), width)
        )

    return array(
        *(
            hash_segment(*probe)
            for probe in sorted(probes, key=lambda probe: probe[1] != 0)
        )
    )


def _build_line_keys(documents: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return ``place``, ``digest`` and bucket ``keys`` for each non-blank line. The first t + 1 are index keys."""
    lines = _explode_lines(documents).withColumn("length", F.length("line"))
    deltas = {"own": 0, "shorter": -max_edits, "longer": max_edits}
    lines = lines.withColumns(
        {
            name: _segment_width(col("length") + delta, max_edits)
            for name, delta in deltas.items()
        }
    )
    keys = _segment_keys(col("own"), max_edits)
    for width in (col("shorter"), col("longer")):
        keys = concat(
            keys,
            when(width != col("own"), _segment_keys(width, max_edits)).otherwise(
                array()
            ),
        )
    return lines.filter("line <> ''").select(
        "place",
        unhex(md5("line")).alias("digest"),
        when(col("length") >= min_chars, keys).alias("keys"),
    )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose bucket has an indexed line and at least one other line, and add the bucket ``size``."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), bool_or("indexed").alias("filled")
    )
    candidate_buckets = materialize(
        buckets.filter("size > 1 AND filled").drop("filled"), "line-buckets"
    )
    return materialize(
        selective_join(entries, candidate_buckets, "bucket", 2), "line-entries"
    )


def _parity_signature(line: Column) -> Column:
    """Compute one parity bit for each of 64 character classes, set if its count is odd. An edit flips at most two."""

    def flip_bit(signature: Column, character: Column) -> Column:
        return signature.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(character) % 64)
        )

    return aggregate(split(line, ""), lit(0).cast("long"), flip_bit)


def _with_line_text(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each entry to its ``line`` text and parity signature (``parities``)."""
    lines = (
        bloom_prefilter(_explode_lines(documents), entries, "place")
        .join(entries, "place", "left_semi")
        .distinct()
    )
    return materialize(
        entries.join(
            lines.withColumn("parities", _parity_signature(col("line"))), "place"
        ),
        "line-texts",
    )


def _split_by_character_class(
    entries: DataFrame, max_edits: int, iteration: int
) -> DataFrame:
    """Split buckets with a second pigeonhole filter that is effective when lines share most of their text.

    An edit affects at most two characters, so near-duplicates have an identical subsequence in at least one of 2t + 1
    character classes. Characters are reassigned to classes on each iteration.
    """
    num_classes = 2 * max_edits + 1

    def encode_with_class(character: Column) -> Column:
        code = F.ascii(character)
        return (
            code * num_classes
            + (code + (code / num_classes).cast("int") * iteration) % num_classes
        )

    def hash_by_class(codes: Column) -> Column:
        class_ids = lit(list(range(num_classes)))
        return transform(
            class_ids,
            lambda i: xxhash64(
                i, F.filter(codes, lambda code: code % num_classes == i)
            ),
        )

    # Scanning the characters is expensive, so do it once per line rather than once per bucket entry.
    lines = entries.groupBy(*_LINE_COLUMNS).agg(
        collect_list(struct("bucket", "indexed")).alias("buckets")
    )
    keys = let(transform(split("line", ""), encode_with_class), hash_by_class)
    keyed = materialize(lines.withColumn("keys", keys), "line-letters")
    exploded = keyed.withColumn("letters", explode("keys")).select(
        *_LINE_COLUMNS, "letters", inline("buckets")
    )
    return exploded.select(
        xxhash64("bucket", "letters").alias("bucket"), "indexed", *_LINE_COLUMNS
    )


def _split_large_buckets(
    entries: DataFrame, max_edits: int, bucket_lines: int
) -> DataFrame:
    """Repeatedly split buckets larger than ``bucket_lines`` while each pass at least halves their comparison count."""

    def count_comparisons(df: DataFrame) -> float:
        return df.agg(F.sum(col("size").cast("double"))).first()[0] or 0

    is_oversized = col("size") > bucket_lines
    finalized = []
    for iteration in count():
        if not (comparisons_before := count_comparisons(entries.filter(is_oversized))):
            break
        refined = _filter_candidate_buckets(
            _split_by_character_class(
                entries.filter(is_oversized), max_edits, iteration
            )
        )
        if 2 * count_comparisons(refined) > comparisons_before:
            break
        finalized.append(entries.filter(~is_oversized))
        entries = refined
    return union_all([*finalized, entries])


def _find_near_duplicate_positions(
    entries: DataFrame, max_edits: int, bucket_lines: int
) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line.

    The semi-join stops at the first match and emits no pairs. Buckets that are still oversized are salted on the
    probe side, with the index side replicated for every salt.
    """
    num_salts = ceil(col("size") / bucket_lines)
    entries = entries.withColumn("length", F.length("line"))
    probes = entries.withColumn("slice", pmod(xxhash64("place"), num_salts))
    index = entries.filter("indexed").withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    index = index.toDF(*(f"other_{name}" for name in index.columns))
    keys_match = expr("bucket = other_bucket AND slice = other_slice")
    is_candidate = expr(
        f"abs(length - other_length) <= {max_edits} AND bit_count(parities ^ other_parities) <= {2 * max_edits} "
        "AND other_place < place"
    )
    is_similar = when(
        is_candidate,
        bounded_edit_distance(col("line"), col("other_line"), max_edits) <= max_edits,
    )
    return probes.join(index, keys_match & is_similar, "left_semi").select("place")


def _find_duplicate_positions(
    documents: DataFrame, max_edits: int, min_chars: int, bucket_lines: int
) -> DataFrame:
    lines = materialize(_build_line_keys(documents, max_edits, min_chars), "lines")
    distinct_lines = lines.groupBy("digest").agg(
        F.min(struct("place", "keys")).alias("first"), F.count("*").alias("copies")
    )
    distinct_lines = materialize(
        distinct_lines.select("digest", "copies", "first.*"), "distinct-lines"
    )
    duplicate_digests = distinct_lines.filter("copies > 1").select(
        "digest", col("place").alias("first")
    )
    exact_duplicates = (
        selective_join(lines, duplicate_digests, "digest", 5)
        .filter("place <> first")
        .select("place")
    )

    keys = distinct_lines.select(
        "place", posexplode(array_distinct("keys")).alias("at", "bucket")
    )
    entries = _filter_candidate_buckets(
        keys.select("bucket", "place", (col("at") <= max_edits).alias("indexed"))
    )
    entries = _split_large_buckets(
        _with_line_text(entries, documents), max_edits, bucket_lines
    )
    return exact_duplicates.unionByName(
        _find_near_duplicate_positions(entries, max_edits, bucket_lines)
    )


def remove_duplicate_lines(
    documents: DataFrame,
    *,
    max_edits: int = 2,
    min_chars: int = 16,
    bucket_lines: int = 256,
    removed: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based line numbers as the column named by ``removed``.

    A line is removed if any earlier line, ordered by id and then line number, is within ``max_edits`` character
    edits, even if that line is itself removed. Lines are split on line feeds and compared after trimming spaces, tabs
    and carriage returns. Lines shorter than ``min_chars`` must match exactly, since any two short lines are only a few
    edits apart. Blank lines are kept, as is every row, even if its text becomes empty. Null text stays null.

    Null ids sort first, and a hash of the text breaks ties between documents with the same id. Rows with the same id
    and text are treated as one document and get the same result. ``bucket_lines`` is the size threshold for splitting
    a bucket and does not affect the result.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, so that no segment is empty")
    with working_tables() as materialize_result:
        positions = _find_duplicate_positions(
            documents, max_edits, min_chars, bucket_lines
        ).groupBy("place.document")
        duplicates = materialize_result(
            positions.agg(sort_array(collect_set("place.line_no")).alias(removed)),
            "repeated-lines",
        )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    text = when(isnull(removed), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    joined = join_by_document(
        documents.drop(removed),
        broadcast_if_small(duplicates, size(removed) / 2 + 2),
        "left",
    )
    return joined.withColumns({"text": text, removed: coalesce(removed, array())})
