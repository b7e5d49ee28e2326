"""Benchmark decontamination using suffix arrays over the training documents.

Each task builds a suffix array over a shard of whole documents and binary-searches it for every suffix of every
benchmark item. This finds the length and position of each verbatim match without shuffling the document text.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wattloom.llm.batches import (
    TokenizedTexts,
    build_list_array,
    map_texts,
    lengths_to_parent_indices,
    ranges,
    runs,
    split_words,
)
from wattloom.llm.frames import (
    broadcast_if_small,
    document_key,
    join_by_document,
    union_all,
    sanitized_text,
)
from wattloom.llm.suffix_array import ABSENT, SuffixArray
from wattloom.sources.scratch import materialize

WINDOW_WORDS = 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_POSITIONS_PER_BATCH = 1 << 19


def _group_by_document(
    doc_idx: np.ndarray, n_docs: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into one list of structs per document. The records must be sorted by document."""
    return build_list_array(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(doc_idx, np.arange(n_docs + 1)),
    )


def _longest(matches: np.ndarray) -> np.ndarray:
    """Return the longest match per document and item, breaking ties by earliest position.

    Each column of ``matches`` is (document, item, length, position, item start).
    """
    doc_idx, item_idx, length, position, item_start = matches
    matches = matches[:, np.lexsort((item_start, position, -length, item_idx, doc_idx))]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark texts. Text i belongs to the item ``item_ids[item_of[i]]``."""

    words: TokenizedTexts
    item_of: np.ndarray
    item_ids: pa.Array
    window: int

    @staticmethod
    def of(items: pa.Table, window: int) -> _BenchmarkBlock:
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode("encode")
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        return _BenchmarkBlock(
            words, encoded_ids.indices.to_numpy(), encoded_ids.dictionary, window
        )

    def find_in(self, texts: pa.Array) -> dict:
        shard = split_words(texts, _SEPARATORS)
        n_docs = len(texts)
        item_lengths = self.words.lengths
        # Terminate document i with the sentinel symbol i so that matches cannot cross document boundaries.
        suffix_array = SuffixArray(
            np.insert(shard.ids + n_docs, shard.bounds[1:], np.arange(n_docs)),
            item_lengths.max(initial=0),
        )
        doc_offsets = shard.bounds + np.arange(n_docs + 1)
        symbols = (
            pc.add(pc.index_in(self.words.vocabulary, shard.vocabulary), n_docs)
            .fill_null(ABSENT)
            .to_numpy()
        )

        suffix_to_text = lengths_to_parent_indices(item_lengths)
        suffix_ends = self.words.bounds[1:][suffix_to_text]
        min_lengths = np.minimum(item_lengths, self.window)[suffix_to_text]
        match_ends = np.zeros(doc_offsets[-1], np.int64)
        candidates = [np.empty((5, 0), np.int64)]
        for hits in suffix_array.search(
            symbols[self.words.ids],
            np.arange(len(suffix_to_text)),
            suffix_ends,
            min_lengths,
        ):
            for rows in runs(hits.counts, _POSITIONS_PER_BATCH):
                position = suffix_array.order[
                    ranges(hits.firsts[rows], hits.counts[rows])
                ]
                suffix = np.repeat(hits.patterns[rows], hits.counts[rows])
                match_ends[position] = position + hits.length
                doc_idx = np.searchsorted(doc_offsets, position, "right") - 1
                text_idx = suffix_to_text[suffix]
                length = np.full(len(position), hits.length)
                item_start = suffix - self.words.bounds[text_idx]
                candidates.append(
                    _longest(
                        np.stack(
                            [
                                doc_idx,
                                self.item_of[text_idx],
                                length,
                                position,
                                item_start,
                            ]
                        )
                    )
                )

        doc_idx, item_idx, length, position, item_start = _longest(
            np.hstack(candidates)
        )
        is_covered = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        starts, stops = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        span_doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        match_fields = {
            "item_id": self.item_ids.take(item_idx),
            "start": position - doc_offsets[doc_idx],
            "item_start": item_start,
        }
        return {
            "n_words": shard.lengths,
            "spans": _group_by_document(
                span_doc_idx,
                n_docs,
                start=starts - doc_offsets[span_doc_idx],
                stop=stops - doc_offsets[span_doc_idx],
            ),
            "matches": _group_by_document(
                doc_idx, n_docs, **match_fields, length=length
            ),
        }


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        n_words = acc["words"] + stop - greatest(acc["stop"], span["start"])
        return struct(n_words.alias("words"), stop.alias("stop"))

    return aggregate(spans, expr("named_struct('words', 0L, 'stop', 0L)"), merge_span)[
        "words"
    ]


def _search_benchmark_blocks(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return one row per document and benchmark block. Only one block at a time is collected or held by a task."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    n_blocks = max(
        ceil(
            (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0) / block_bytes
        ),
        1,
    )
    result_schema = (
        "n_words long, spans array<struct<start: long, stop: long>>, matches array<struct<"
        f"item_id: {dict(items.dtypes)['item_id']}, start: long, item_start: long, length: long>>"
    )

    def search_block(block_idx: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        result = map_texts(
            _BenchmarkBlock.of(block_items.toArrow(), window).find_in, result_schema
        )
        return documents.select(
            document_key().alias("document"), result.alias("found")
        ).select("document", "found.*")

    return union_all(map(search_block, range(n_blocks)))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match is at least
    ``window`` consecutive words from an item in ``benchmark`` (``item_id``, ``text``), or the whole item if shorter.
    ``n_hit`` counts the words covered by any match, and ``spans`` gives their zero-based word offsets. ``matches``
    holds each item's longest match (earliest on ties) as ``item_id``, ``start``, ``item_start`` and ``length``.

    The benchmark is searched in blocks of about ``block_bytes``, with one pass over the documents per block. Null
    texts have no words, and items without words match nothing. Null ids are treated as ordinary ids. Both tables are
    deduplicated on id and text; an id with several texts may have a match for each.
    """
    grouped = _search_benchmark_blocks(
        documents, benchmark, window, block_bytes
    ).groupBy("document")
    array_aggs = (
        sort_array(flatten(collect_set(name))).alias(name)
        for name in ("spans", "matches")
    )
    return grouped.agg(F.max("n_words").alias("n_words"), *array_aggs).select(
        "document.doc_id",
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        "spans",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the rows for which :func:`find_benchmark_matches` finds no match, with their columns unchanged."""
    results = _search_benchmark_blocks(documents, benchmark, window, block_bytes)
    contaminated_keys = materialize(
        results.filter(size("matches") > 0).select("document"), "contaminated"
    )
    return join_by_document(
        documents, broadcast_if_small(contaminated_keys, 2), "left_anti"
    )
