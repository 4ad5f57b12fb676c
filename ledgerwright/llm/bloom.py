"""Bounded-size Bloom filters for pruning non-matching rows before an exact join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerwright.operators.joins import will_be_broadcast

_BITS_PER_KEY = 12
_MIN_LOG_BITS, _MAX_LOG_BITS = 26, 30


def _build_filter_cells(df: DataFrame, bit_expr: str) -> DataFrame:
    """Aggregate the bit positions from ``bit_expr`` into a 64-bit mask (``bits``) per non-empty ``cell``."""
    return (
        df.selectExpr(f"{bit_expr} AS bit")
        .groupBy(expr("shiftright(bit, 6) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets two bits per 64-bit hash, one from each 32-bit half.

    Adding too many keys raises the false positive rate but never causes false negatives.
    """

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, column: str, log_bits: int = _MIN_LOG_BITS) -> Self:
        """Build a filter from a hash column. Its size of ``2 ** log_bits`` bits bounds the collect and broadcast."""
        mask = 2**log_bits - 1
        nonzero_cells = _build_filter_cells(
            df, f"explode(array({column} & {mask}, shiftright({column}, 32) & {mask}))"
        ).toArrow()
        cells = np.zeros(2 ** (log_bits - 6), np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    @classmethod
    def sized_for(cls, df: DataFrame, column: str) -> Self:
        """Like :meth:`of`, but grow the filter, up to 128 MB, to fit the row count of a materialized DataFrame."""
        log_bits = min((_BITS_PER_KEY * df.count()).bit_length(), _MAX_LOG_BITS)
        return (
            cls.of(df, column, log_bits)
            if log_bits > _MIN_LOG_BITS
            else cls.of(df, column)
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        cells = self.cells.value

        def is_set(bits: np.ndarray) -> np.ndarray:
            return (cells[(bits >> 6) & (len(cells) - 1)] >> (bits & 63)) & 1 == 1

        candidates = np.flatnonzero(is_set(hashes))
        return candidates[is_set(hashes[candidates] >> 32)]


def anti_join_hashes(
    rows: DataFrame, excluded: DataFrame, column: str, log_bits: int = 28
) -> DataFrame:
    """Anti-join ``rows`` with the materialized DataFrame ``excluded`` on ``column``, a non-null 64-bit hash.

    If ``excluded`` is too large to broadcast, a Bloom filter of ``2 ** log_bits`` bits is broadcast instead. ``rows``
    is then scanned twice, and only possible matches are shuffled for the exact join.
    """
    if will_be_broadcast(excluded):
        return rows.join(excluded, column, "left_anti")
    bit_expr = f"({column} & {2**log_bits - 1})"
    probed = rows.join(
        broadcast(_build_filter_cells(excluded, bit_expr)),
        expr(f"cell = shiftright({bit_expr}, 6)"),
        "left",
    )
    might_match = expr(f"bit_get(coalesce(bits, 0L), int({bit_expr} & 63)) = 1")
    false_positives = probed.where(might_match).join(excluded, column, "left_anti")
    return probed.where(~might_match).unionByName(false_positives).drop("cell", "bits")
