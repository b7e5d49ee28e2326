"""DataFrame helpers shared by the corpus operators. All of them execute in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

BROADCAST_VALUES = 1_000_000

_BLOOM_MAX_WORDS = 500_000
_BLOOM_BITS_PER_KEY = 3


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8("text"), lit(""))


def document_key() -> Column:
    """Return a sortable document key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _is_small(df: DataFrame, values: Column | int) -> bool:
    return (df.agg(F.sum(lit(values))).first()[0] or 0) <= BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, values: Column | int = 1) -> DataFrame:
    """Add a broadcast hint if a materialised table has at most a million fixed-width values, at ``values`` per row.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return broadcast(df) if _is_small(df, values) else df


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows``, without shuffling them, to those whose join key may be in ``lookup_df``.

    Broadcasts a Bloom filter of at most half a million 64-bit words. There are no false negatives. The false
    positive rate is about 10% at six million keys and keeps rising beyond that.
    """
    word_idx = pmod(xxhash64(key), _BLOOM_MAX_WORDS)
    key_hash = F.hash(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOOM_BITS_PER_KEY)
    )
    key_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bloom_filter = lookup_df.groupBy(word_idx.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_idx == col(word_col)) & (col(bits_col).bitwiseAND(key_mask) == key_mask),
        "left_semi",
    )


def selective_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, values: int
) -> DataFrame:
    """Perform an inner join in which few rows are expected to match.

    Broadcasts ``lookup_df`` if it is small (see :func:`broadcast_if_small`), and otherwise applies
    :func:`bloom_prefilter` before joining.
    """
    if _is_small(lookup_df, values):
        return rows.join(broadcast(lookup_df), key)
    return bloom_prefilter(rows, lookup_df, key).join(lookup_df, key)


def join_by_document(documents: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents with a table whose ``document`` column holds their :func:`document_key`."""
    name = unique_column_name(documents, "document")
    return documents.join(
        lookup_df.withColumnRenamed("document", name), document_key() == col(name), how
    ).drop(name)
