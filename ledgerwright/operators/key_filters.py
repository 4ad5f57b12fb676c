"""Keeping rows out of a shuffle when the keys that matter are too many to broadcast.

A Bloom filter of the keys is broadcast in their place. It grows with the keys up to 2^28 bits, and beyond some fifty
million keys becomes less selective. But it never loses a row, and an exact join or grouping always follows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, when

from ledgerwright.operators.joins import estimate_size_in_bytes, will_be_broadcast

# Below this size, shuffling the table is faster than building a Bloom filter.
MIN_FILTERED_BYTES = 4 * 1024 * 1024

_CELLS = 2**20
_MAX_WORDS_PER_CELL = 4
# A 64-bit word holds about four keys, and each key takes at least four bytes in Parquet.
_KEY_BYTES_PER_WORD = 16


def _bloom_position(key: Sequence[str], words: int) -> tuple[Column, Column, Column]:
    """Return a key's Bloom filter cell, its word index in that cell, and its three-bit mask in that 64-bit word."""
    hash_sql = f"xxhash64({', '.join(key)})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return (
        expr(f"{hash_sql} & {_CELLS - 1}"),
        expr(f"int(shiftright({hash_sql}, 24) & 65535) % {words}"),
        expr(mask),
    )


def build_bloom_filter(
    lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of the keys in ``lookup`` and return its cells and the join condition that probes them."""
    words = min(
        _MAX_WORDS_PER_CELL,
        1
        + estimate_size_in_bytes(lookup.select(*key)) // (_KEY_BYTES_PER_WORD * _CELLS),
    )
    cell, word_index, mask = _bloom_position(key, words)
    cells = lookup.groupBy(cell.alias("_cell")).agg(
        *(
            bit_or(when(word_index == index, mask).otherwise(0)).alias(f"_word_{index}")
            for index in range(words)
        )
    )
    stored_word = coalesce(
        *(when(word_index == index, col(f"_word_{index}")) for index in range(words))
    )
    return cells, (col("_cell") == cell) & (stored_word.bitwiseAND(mask) == mask)


def _probe_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    cells, might_contain = build_bloom_filter(lookup, key)
    return rows.join(broadcast(cells), might_contain, how)


def should_prefilter(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the join would shuffle a large table and the key types match, so both sides hash identically."""
    keys = lookup.select(*key)
    is_large = estimate_size_in_bytes(rows) > MIN_FILTERED_BYTES
    return (
        is_large
        and not will_be_broadcast(keys)
        and keys.dtypes == rows.select(*key).dtypes
    )


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose ``key`` is in ``lookup``, without shuffling them. Matching is null-safe."""
    return (
        _probe_bloom_filter(rows, lookup, key, "left_semi")
        if should_prefilter(rows, lookup, key)
        else rows
    )


def transform_matching_rows(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``transform(rows)``, given that ``transform`` is a no-op for rows whose ``key`` is not in ``lookup``."""
    if not should_prefilter(rows, lookup, key):
        return transform(rows)
    return _probe_bloom_filter(rows, lookup, key, "left_anti").unionByName(
        transform(_probe_bloom_filter(rows, lookup, key, "left_semi"))
    )
