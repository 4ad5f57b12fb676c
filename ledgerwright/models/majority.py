"""Majority-vote classifier for categorical data: predict the most frequent label among matching training rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, struct, to_json

from ledgerwright.operators.joins import broadcast_if_small
from ledgerwright.sources.workspace import materialize


def _context(columns: Sequence[str]) -> Column:
    """Serialise column names and values into a null-safe JSON key."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class MajorityModel:
    """Majority label per context, with backoff. ``levels`` lists each context's columns, most specific first.

    Each row is predicted from its most specific context with enough support, falling back to the global
    majority label. Fitting is a single aggregation, and model size scales with the number of distinct
    codes rather than with the ledger.
    """

    levels: Sequence[Sequence[str]]
    votes: DataFrame

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        levels: Sequence[Sequence[str]],
        label_col: str,
        weight: Column,
        min_support: int = 10,
    ) -> Self:
        levels = [*levels, []]
        features = sorted({name for level in levels for name in level})
        votes = (
            training.groupBy(*features, col(label_col).alias("label"))
            .agg(F.sum(weight).alias("votes"))
            .withColumn("context", explode(array(*map(_context, levels))))
            .groupBy("context", "label")
            .agg(expr("sum(votes) AS votes"))
            .groupBy("context")
            .agg(
                expr("min_by(label, struct(-votes, label)) AS label"),
                expr("max(votes) / sum(votes) AS confidence"),
                expr("sum(votes) AS support"),
            )
            .where((col("support") >= min_support) | (col("context") == _context([])))
        )
        return cls(levels, materialize(votes, "majority-model"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence``, which are null only if there were no training rows."""
        scored = df
        candidate_cols = [f"_guess_{index}" for index in range(len(self.levels))]
        for level, candidate_col in zip(self.levels, candidate_cols):
            votes = self.votes.selectExpr(
                "context AS _context", f"struct(label, confidence) AS {candidate_col}"
            )
            scored = scored.withColumn("_context", _context(level)).join(
                broadcast_if_small(votes), "_context", "left"
            )
        best = coalesce(*candidate_cols)
        return scored.select(
            *df.columns,
            best["label"].alias("prediction"),
            best["confidence"].alias("confidence"),
        )
